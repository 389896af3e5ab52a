"""Read and write the five audit lists of each run as headerless CSV sorted by key.

On every file system, a list is stored under ``folder=run_<MMddyyyy_HHmmss>/run_id=<id>/list_name=<name>``. A large
list is split across several files, ordered by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit, row_number

from fieldgauge.frames import union_all
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.timestamps import run_folder_name
from fieldgauge.operators.accounts import build_audit_lines
from fieldgauge.session import run_concurrently
from fieldgauge.sinks.files import range_sort, partition_overwrite_writer
from fieldgauge.sizing import broadcast_if_small
from fieldgauge.sources.csv_files import VERBATIM_CSV_OPTIONS

LIST_NAMES = ("no_document", "no_score", "no_result", "write_flags", "timings")

_LIST_KEY_COLUMNS = ("folder", "run_id", "list_name")


def write_audit_lists(
    accounts_df: DataFrame, runs_df: DataFrame, path: str, many_runs: bool = False
) -> None:
    """Overwrite all lists for the runs in ``runs_df`` (run_id, started_at). An empty list produces an empty file."""
    folders_df = runs_df.select("run_id", run_folder_name("started_at").alias("folder"))
    lines_df = broadcast_if_small(folders_df).join(
        build_audit_lines(accounts_df), "run_id"
    )
    all_lists_df = folders_df.withColumn("list_name", explode(lit(list(LIST_NAMES))))
    # The CSV writer skips a row that consists of a single null, but still creates the file.
    empty_lists_df = all_lists_df.join(
        lines_df.select(*_LIST_KEY_COLUMNS).distinct(),
        list(_LIST_KEY_COLUMNS),
        "left_anti",
    )

    def write_csv(df: DataFrame, *columns: str) -> None:
        sorted_df = range_sort(
            df.select(*_LIST_KEY_COLUMNS, *columns),
            [*_LIST_KEY_COLUMNS, *columns],
            all_cores=many_runs,
        )
        partition_overwrite_writer(sorted_df, _LIST_KEY_COLUMNS).options(
            **VERBATIM_CSV_OPTIONS
        ).csv(path)

    run_concurrently(
        accounts_df.sparkSession,
        lambda: write_csv(lines_df.filter("detail IS NOT NULL"), KEY, "detail"),
        lambda: write_csv(
            union_all([lines_df.filter("detail IS NULL"), empty_lists_df]), KEY
        ),
    )


def read_audit_lists(
    spark: SparkSession, path: str, run_id_type: str = "string"
) -> DataFrame:
    """Read all audit list lines, unquoted, each with its ``line_no``.

    Lines are numbered per file and then offset by the line counts of the preceding files, so
    that no task has to process an entire list.
    """
    schema = f"{KEY} string, detail string, folder string, run_id {run_id_type}, list_name string"
    raw_df = spark.read.schema(schema).options(**VERBATIM_CSV_OPTIONS).csv(path)
    file_window = Window.partitionBy(*_LIST_KEY_COLUMNS, "file")
    numbered_df = (
        raw_df.withColumn("file", col("_metadata.file_name"))
        .fillna({KEY: ""})
        .withColumn("place", row_number().over(file_window.orderBy(KEY, "detail")))
        .select(
            *_LIST_KEY_COLUMNS,
            "file",
            "place",
            concat_ws(",", KEY, "detail").alias("line"),
        )
    )
    offsets_df = (
        numbered_df.groupBy(*_LIST_KEY_COLUMNS, "file")
        .agg(F.max("place").alias("n_lines"))
        .withColumn(
            "offset",
            F.sum("n_lines").over(
                Window.partitionBy(*_LIST_KEY_COLUMNS).orderBy("file")
            )
            - col("n_lines"),
        )
    )
    return numbered_df.join(offsets_df, [*_LIST_KEY_COLUMNS, "file"]).selectExpr(
        "run_id", "folder", "list_name", "offset + place AS line_no", "line"
    )
