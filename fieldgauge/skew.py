"""Salted joins for skewed data, where a few hot keys account for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fieldgauge.frames import unique_column_names
from fieldgauge.functions.sql_text import sql_array
from fieldgauge.session import shuffle_partitions

SKETCH_KEYS = 1000
MIN_HOT_ROWS = 32

_KEYS_PER_MAP = 16


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Run ``skewed_df.join(lookup_df, on, how)`` with salting on hot keys.

    Supports inner, left and semi joins where ``lookup_df`` has few rows per key. One pass over the join keys of
    ``skewed_df`` detects the hot keys. Their rows are salted by the hash of ``spread_by``, and the matching rows of
    ``lookup_df`` are replicated for each salt value. The skew estimate affects only the plan, never the result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    n_salt_buckets = _salt_bucket_count(skewed_df, join_keys)
    if n_salt_buckets is None:
        return skewed_df.join(lookup_df, join_keys, how)
    [salt_name] = unique_column_names([*skewed_df.columns, *lookup_df.columns], "share")
    salted_df = skewed_df.withColumn(salt_name, pmod(F.hash(spread_by), n_salt_buckets))
    replicated_df = lookup_df.withColumn(
        salt_name, explode(sequence(lit(0), n_salt_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_name], how).drop(salt_name)


def salt_column(frame: DataFrame, key: str, spread_by: str | Column) -> Column:
    """Return a salt that distributes each hot key's rows by the hash of ``spread_by``, and is 0 for other keys."""
    n_salt_buckets = _salt_bucket_count(frame, [key])
    return lit(0) if n_salt_buckets is None else pmod(F.hash(spread_by), n_salt_buckets)


def _salt_bucket_count(frame: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets for each row's key, or None if there are no hot keys.

    Each bucket holds about a quarter of a task's rows.
    """
    key_hash = xxhash64(*keys)
    hashes_df = frame.select(key_hash.alias("key"))
    n_rows, top_keys = hashes_df.selectExpr(
        "count(*)", f"approx_top_k(key, {SKETCH_KEYS}, {4 * SKETCH_KEYS})"
    ).first()
    rows_per_bucket = max(
        MIN_HOT_ROWS, n_rows / (4 * shuffle_partitions(frame.sparkSession))
    )
    if 2 * rows_per_bucket < n_rows / SKETCH_KEYS:
        # With this many tasks, the hot key threshold is below the sketch's resolution, so use exact counts.
        # There are at most two hot keys per task to collect.
        top_keys = (
            hashes_df.groupBy("key")
            .count()
            .filter(col("count") > 2 * rows_per_bucket)
            .collect()
        )
    buckets_by_hot_key = {
        key: math.ceil(n / rows_per_bucket)
        for key, n in top_keys or ()
        if n > 2 * rows_per_bucket
    }
    return (
        coalesce(_bucketed_map_lookup(key_hash, buckets_by_hot_key), lit(1))
        if buckets_by_hot_key
        else None
    )


def _bucketed_map_lookup(key: Column, mapping: Mapping[int, int]) -> Column:
    """Look up ``key`` in ``mapping``. Spark map lookups are linear, so the entries are split into many small maps."""
    buckets = [[] for _ in range(1 + len(mapping) // _KEYS_PER_MAP)]
    for entry_key, value in mapping.items():
        buckets[entry_key % len(buckets)].append(f"{entry_key}L, {value}")
    return expr(sql_array(f"map({', '.join(entries)})" for entries in buckets))[
        pmod(key, len(buckets)).cast("int")
    ][key]
