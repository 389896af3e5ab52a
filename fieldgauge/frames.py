"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def unique_column_names(existing_names: Iterable[str], *base_names: str) -> list[str]:
    """Return temporary column names, appending underscores until none collides with ``existing_names``."""
    reserved_names = {name.lower() for name in existing_names}
    names = list(base_names)
    while reserved_names.intersection(names):
        names = [f"{name}_" for name in names]
    return names


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter that it pushes down, which would parse
    the same JSON body several times. A generator's output blocks this pushdown.
    """
    return df.select("*", explode(array(expr)).alias(name))


def with_optimizer_barrier(df: DataFrame, column: str) -> DataFrame:
    """Return the same rows, blocking Catalyst's pushdown of projections and of filters or joins on ``column``."""
    [temp_col] = unique_column_names(df.columns, "inner")
    return with_column_evaluated_once(
        df.withColumnRenamed(column, temp_col), column, col(temp_col)
    ).select(df.columns)


def spread(df: DataFrame, *keys: str, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a freshly read table by ``keys`` if it has too few input splits to use half the cores.

    Nested and JSON data compress so well that one split can be a lot of work. A large table has
    enough splits and is not shuffled. If ``df`` is not a plain scan, pass its underlying ``scan``.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = (df if scan is None else scan).select().rdd.getNumPartitions()
    return df.repartition(n_cores, *keys) if 2 * n_splits < n_cores else df
