"""Idempotent Parquet writes: a rerun overwrites its previous output and nothing else.

Jobs write only to their own subdirectories of the given output directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fieldgauge.frames import create_literal_df
from fieldgauge.session import glob_paths

# Make Spark write a _SUCCESS marker once all files are committed, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if glob_paths(spark, path)
        else create_literal_df(spark, [], schema)
    )


def write_by_run(df: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
    """Overwrite only the ``run_id`` partitions that are present in ``df``."""
    partition_overwrite_writer(
        range_sort(df, ["run_id", *sort_columns], all_cores=True), ["run_id"]
    ).parquet(path)


def range_sort(
    df: DataFrame, sort_columns: Sequence[str], all_cores: bool = False
) -> DataFrame:
    """Range-partition and sort ``df`` so that a large run is spread evenly across consecutive files.

    Spark normally coalesces a small output into a few tasks. ``all_cores`` prevents this, which is faster
    when the output spans many partition directories.
    """
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned_df = (
        df.repartitionByRange(n_partitions, *sort_columns)
        if all_cores
        else df.repartitionByRange(*sort_columns)
    )
    return partitioned_df.sortWithinPartitions(*sort_columns)


def partition_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )
