"""Skew-resistant window operations over each key's ordered history.

A window partitioned by key sorts the key's entire history in one task. These operations split each
history into time buckets, process each bucket separately, and then pass only the boundary rows to a
second window that merges the buckets. A task thus handles one hour of a key, or two rows per hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from fieldgauge.frames import union_all
from fieldgauge.functions.timestamps import time_bucket

TIME_BUCKET = timedelta(hours=1)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the preceding row within ``keys`` as a struct, or null for the first row.

    ``order_cols`` must start with a timestamp column and uniquely order the rows within a key.
    """
    row_struct = struct(*[name for name in df.columns if name not in keys])
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    bucketed = df.withColumn(
        "_slice", time_bucket(order_cols[0], TIME_BUCKET)
    ).withColumns(
        {
            "previous": lag(row_struct).over(window),
            "_next": lead(order_cols[0]).over(window),
        }
    )
    return (
        bucketed.withColumn(
            "_slice", expr("IF(previous IS NULL OR _next IS NULL, NULL, _slice)")
        )
        .withColumn("previous", coalesce("previous", lag(row_struct).over(window)))
        .drop("_slice", "_next")
    )


def collapse_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    state: Column,
    tag: Column | None = None,
) -> DataFrame:
    """Collapse consecutive rows with the same ``state`` within ``keys`` into streaks (gaps and islands).

    Each streak has its ``state``, ``n_rows``, ``tags`` (the distinct values of ``tag``, a low-cardinality
    string column), and three structs of ``order_cols``: ``first``, ``last``, and ``following``, which is
    the first row of the next streak or null.
    """
    sort_key = struct(*order_cols)
    partial_streaks = df.select(
        *keys,
        time_bucket(order_cols[0], TIME_BUCKET).alias("_slice"),
        state.alias("state"),
        sort_key.alias("first"),
        sort_key.alias("last"),
        when(lit(False), sort_key).alias("following"),
        lit(1).alias("n_rows"),
        (array() if tag is None else array(tag)).cast("array<string>").alias("tags"),
    )
    is_boundary = "_stretch = 1 OR following IS NULL"
    bucket_streaks = _merge_partial_streaks(partial_streaks, keys).withColumn(
        "_slice", expr(f"IF({is_boundary}, NULL, _slice)")
    )
    return _merge_partial_streaks(bucket_streaks, keys).drop("_slice", "_stretch")


def _merge_partial_streaks(
    partial_streaks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge adjacent partial streaks with the same state, unless the earlier one already has ``following`` set."""
    window = Window.partitionBy(*keys, "_slice").orderBy("first")
    previous_open_state = lag(expr("IF(following IS NULL, struct(state), NULL)")).over(
        window
    )
    with_start_flags = partial_streaks.withColumns(
        {
            "_starts": ~previous_open_state.eqNullSafe(struct("state")),
            "following": coalesce("following", lead("first").over(window)),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        with_start_flags.withColumn(
            "_stretch", count_if("_starts").over(cumulative_window)
        )
        .groupBy(*keys, "_slice", "_stretch", "state")
        .agg(
            expr("min(first) AS first"),
            expr("max(last) AS last"),
            expr("max_by(following, first) AS following"),
            expr("sum(n_rows) AS n_rows"),
            expr("sort_array(array_distinct(flatten(collect_set(tags)))) AS tags"),
        )
    )


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    join_key: str,
    time_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Forward as-of join: match each row to the first event with the same key at or after ``time_col``.

    ``order_cols`` lists the event columns, timestamp first. They are returned in the ``event`` struct,
    which is null if no event follows. Rows whose key has no events at all are dropped.
    """
    timestamped_events = events.select(
        join_key, col(order_cols[0]).alias("_at"), struct(*order_cols).alias("event")
    )
    combined = union_all(
        [df.withColumn("_at", col(time_col)), timestamped_events.distinct()]
    )
    combined = combined.withColumn("_slice", time_bucket("_at", TIME_BUCKET))

    descending_window = Window.partitionBy(join_key).orderBy(desc("_slice"))
    buckets = (
        combined.groupBy(join_key, "_slice")
        .agg(F.min("event").alias("event"))
        .select(
            join_key,
            "_slice",
            F.min("event")
            .over(descending_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_later"),
            count("event").over(Window.partitionBy(join_key)).alias("_n_events"),
        )
        .filter("_n_events > 0")
    )
    rest_of_bucket_window = Window.partitionBy(join_key, "_slice").orderBy(desc("_at"))
    return (
        combined.join(buckets, [join_key, "_slice"])
        .withColumn(
            "_match", coalesce(F.min("event").over(rest_of_bucket_window), "_later")
        )
        .filter("event IS NULL")
        .select(*df.columns, col("_match").alias("event"))
    )
