"""Readers for manually maintained files: key lists, weights and mappings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count, regexp_replace, when
from pyspark.sql.types import StringType, StructField, StructType

from fieldgauge.frames import union_all
from fieldgauge.functions.keys import KEY
from fieldgauge.session import glob_paths

# RFC 4180 quoting with whitespace preserved, used for both reads and writes.
VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The expected header of a weights file.
WEIGHT_COLUMNS = (
    "Field",
    "Status",
    "Region",
    "Trial",
    "Indication",
    "Weight",
    "Exception",
    "Section",
)


def read_key_list(
    spark: SparkSession, path: str, columns: Sequence[str] = (KEY,)
) -> DataFrame:
    """Read the distinct values of ``columns`` from a CSV file or folder with a header, dropping null or empty keys.

    Files can be split across tasks unless a quoted value contains a line break.
    """
    header = spark.read.options(**VERBATIM_CSV_OPTIONS).csv(path, header=True).columns
    missing_columns = [name for name in columns if name not in header]
    if missing_columns:
        raise ValueError(
            f"{path} has no column {', '.join(missing_columns)}; its header is {header}"
        )
    unbalanced_quotes_df = spark.read.text(path).filter(
        regexp_count("value", lit('"')) % 2 == 1
    )
    df = _read_csv_with_header(
        spark, path, header, multi_line=unbalanced_quotes_df.count() > 0
    )
    return df.filter(col(KEY) != "").select(*columns).distinct()


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read the weights at ``path``, stored as ``version=<name>`` partitions or ``<name>.csv`` files.

    The ``defect`` column gives the reason a row is invalid, and ``source`` holds the row's CSV text.
    """
    if glob_paths(spark, f"{path}/version=*"):
        raw_df = _read_csv_with_header(
            spark, path, [*WEIGHT_COLUMNS, "unparsed", "version"]
        )
    else:
        version = regexp_replace("_metadata.file_name", r"\.csv$", "")
        raw_df = _read_csv_with_header(
            spark, path, [*WEIGHT_COLUMNS, "unparsed"]
        ).withColumn("version", version)
    return raw_df.selectExpr(
        "version",
        "Field AS field",
        "try_cast(Status AS int) AS status",
        "Region AS region",
        "Trial AS trial",
        "Indication AS indication",
        "try_cast(Weight AS int) AS weight",
        "nullif(Exception, '') AS exception",
        "Section AS section",
        """CASE WHEN unparsed IS NOT NULL THEN 'wrong_number_of_columns'
                WHEN try_cast(Status AS int) IS NULL THEN 'status_not_whole'
                WHEN try_cast(Weight AS int) IS NULL THEN 'weight_not_whole'
                WHEN try_cast(Weight AS int) < 0 THEN 'weight_negative' END AS defect""",
        f"ifnull(unparsed, to_csv(struct({', '.join(WEIGHT_COLUMNS)}))) AS source",
    ).fillna("", ["field", "region", "trial", "indication", "section"])


def with_mapping_files(
    registry_df: DataFrame, path_by_rule: Mapping[str, str]
) -> DataFrame:
    """Override the registry's attribute mappings for the given rules with the contents of JSON files."""
    overrides_df = union_all(
        registry_df.sparkSession.read.text(path, wholetext=True).withColumn(
            "rule_name", lit(rule_name)
        )
        for rule_name, path in path_by_rule.items()
    )
    mapping = when(col("rule_name").isin(*path_by_rule), col("value")).otherwise(
        col("attribute_mapping")
    )
    return (
        registry_df.join(overrides_df, "rule_name", "left")
        .withColumn("attribute_mapping", mapping)
        .drop("value")
    )


def _read_csv_with_header(
    spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Read all columns as strings, failing if a file's header does not match the schema."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = (
        spark.read.schema(schema)
        .options(**VERBATIM_CSV_OPTIONS)
        .option("multiLine", multi_line)
    )
    return reader.csv(
        path, header=True, enforceSchema=False, columnNameOfCorruptRecord="unparsed"
    )
