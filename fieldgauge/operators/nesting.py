"""Combine a parent table and its child table into nested documents for the scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    expr,
    spark_partition_id,
    struct,
)


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    array_col: str,
    list_size: int = 10_000,
) -> DataFrame:
    """Add ``array_col`` to each parent, holding the children that match on ``join_key``, or null if there are none.

    A parent with more than ``list_size`` children is split into several documents, with its children hash-distributed
    among them. The scorer aggregates all documents for a key, so the split does not affect the score.
    """
    oversized_keys = (
        children.groupBy(join_key)
        .agg(ceil(count("*") / list_size).alias("_n_lists"))
        .filter("_n_lists > 1")
    )
    child_struct = struct(*[name for name in children.columns if name != join_key])
    child_arrays = (
        children.select(
            join_key, child_struct.alias("_child"), spark_partition_id().alias("_split")
        )
        .join(oversized_keys, join_key, "left")
        .groupBy(join_key, expr("pmod(xxhash64(_child, _split), _n_lists) AS _list"))
        .agg(collect_list("_child").alias(array_col))
    )
    return parents.join(child_arrays.drop("_list"), join_key, "left")
