"""Read document service exports: files with one ``{"data": {ROOT: [documents]}}`` response per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, inline, lit
from pyspark.sql.types import ArrayType, StructField, StructType

from fieldgauge.frames import spread, with_column_evaluated_once
from fieldgauge.functions.json_text import read_json
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.sql_text import sql_array, identifier, literal, type_to_ddl
from fieldgauge.scoring.slots import FIELD_TRIALS
from fieldgauge.sources.schemas import DOCUMENT_SCHEMA_BY_ROOT


def read_lines(spark: SparkSession, path: str, roots: Sequence[str]) -> DataFrame:
    """Return one row per line of the files under ``path``, with its source ``file`` and validation ``verdict``.

    Usable lines have parsed ``documents``, one array per root; only ``roots`` affect the verdict. All other lines keep
    the raw ``line``. The files are read as text because Spark's JSON source accepts lines with trailing garbage and
    discards a whole line if a single field has the wrong type.
    """
    root_fields = [
        StructField(root, ArrayType(StructType.fromDDL(schema)))
        for root, schema in DOCUMENT_SCHEMA_BY_ROOT.items()
    ]
    envelope = expr(
        read_json("line", f"struct<data: {type_to_ddl(StructType(root_fields))}>")
    )
    n_documents = f"array_max({sql_array(f'array_size(envelope.data.{identifier(root)})' for root in roots)})"
    verdict = f"""
        CASE WHEN envelope IS NULL THEN 'malformed'
             WHEN envelope.data IS NULL THEN 'no_data'
             WHEN {n_documents} IS NULL THEN 'no_root'
             WHEN {n_documents} = 0 THEN 'empty'
             ELSE 'usable' END
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = spread(
        raw_df.selectExpr("_metadata.file_path AS file", "value AS line"),
        "line",
        scan=raw_df,
    )
    return with_column_evaluated_once(lines_df, "envelope", envelope).selectExpr(
        "file",
        f"{verdict} AS verdict",
        "IF(verdict = 'usable', NULL, line) AS line",
        "IF(verdict = 'usable', envelope.data, NULL) AS documents",
    )


def explode_documents(lines_df: DataFrame, root: str) -> DataFrame:
    """Return one row per document under the given root, with a ``root`` column added."""
    return lines_df.select(
        inline(f"documents.{identifier(root)}"), lit(root).alias("root")
    )


def count_lines(lines_df: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Count lines as ``n_lines`` by verdict, key and root. Unusable lines are counted under an empty key and root."""
    key_root_exprs = (
        f"transform(array_distinct(documents.{identifier(root)}.{FIELD_TRIALS.key_member}),"
        f" key -> struct(key AS {KEY}, {literal(root)} AS root))"
        for root in roots
    )
    key_roots = f"flatten(array_compact({sql_array(key_root_exprs)}))"
    placeholder = f"array(struct('' AS {KEY}, '' AS root))"
    exploded_df = lines_df.selectExpr(
        "verdict", f"inline(IF(verdict = 'usable', {key_roots}, {placeholder}))"
    )
    return exploded_df.groupBy("verdict", KEY, "root").agg(count("*").alias("n_lines"))
