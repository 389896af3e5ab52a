"""Streaming jobs over the change log: deduplication, sliding window aggregation and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    when,
    window,
)

from fieldgauge.frames import union_all
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.timestamps import (
    to_micros,
    micros_between,
    add_duration,
    time_bucket,
    utc_date,
)
from fieldgauge.operators import changes
from fieldgauge.session import checkpoint, run_concurrently
from fieldgauge.sinks.files import read_table, write_table
from fieldgauge.sinks.upsert_table import UpsertTable
from fieldgauge.sizing import KeySet
from fieldgauge.sources import schemas
from fieldgauge.streaming.job import StreamJob, build_history_filter, get_time_bounds


class CleanChangesJob(StreamJob):
    """Deduplicates changes and quarantines rows that are invalid or arrive too late.

    Input must be ordered by arrival time. The watermark lags event time by ``max_delay``, so a
    change is evicted from state as soon as no duplicate of it can still arrive on time.
    """

    source_schema = schemas.CHANGE_LOG_SCHEMA
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_delay: timedelta = changes.LOOK_BACK,
    ) -> None:
        super().__init__(spark, output_dir)
        self.max_delay = max_delay

    def prepare(self, source: DataFrame) -> DataFrame:
        is_late = micros_between("create_date", "arrived_at") > to_micros(
            self.max_delay
        )
        flagged_df = source.withColumn(
            "reason", coalesce(changes.invalid_reason(), when(is_late, "too_late"))
        )
        valid_df = flagged_df.filter("reason IS NULL")
        # A row dated after its own arrival must not advance the watermark past rows that can still arrive on time.
        # The extra second keeps a row that is exactly on the boundary.
        watermark_delay = f"{int(self.max_delay.total_seconds()) + 1} seconds"
        watermarked_df = valid_df.filter("create_date <= arrived_at").withWatermark(
            "create_date", watermark_delay
        )
        # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
        deduplicated_df = (
            watermarked_df.union(valid_df.filter("create_date > arrived_at"))
            .withColumn("seen_at", current_timestamp())
            .groupBy(KEY, "create_date")
            .agg(
                F.min("arrived_at").alias("arrived_at"),
                expr("min(seen_at) = max(seen_at) AS is_new"),
            )
            .filter("is_new")
            .drop("is_new")
        )
        return union_all([deduplicated_df, flagged_df.filter("reason IS NOT NULL")])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        classified_df = batch.withColumn(
            "state", expr("IF(reason IS NULL, 'clean', 'quarantined')")
        )
        write_table(
            classified_df,
            f"{self.output_dir}/changes/batch_id={batch_id}",
            partition_by=["state"],
        )

    def result(self) -> DataFrame:
        return self._rows("clean").select(KEY, "create_date")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their ``reason``: 'no_key', 'no_time' or 'too_late'."""
        return self._rows("quarantined")

    def _rows(self, state: str) -> DataFrame:
        schema = f"{self.source_schema}, reason string, batch_id bigint, state string"
        df = read_table(self.spark, f"{self.output_dir}/changes", schema)
        return df.filter(col("state") == state).drop("state")


class ChangeWindowsJob(StreamJob):
    """Counts change log rows per key in sliding windows.

    Late rows are always counted, so windows never close and streaming state would grow without bound.
    Windows are stored in a table instead, from which each batch reads only the days and keys it affects.
    """

    source_schema = schemas.CHANGE_LOG_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        length: str = "390 minutes",
        step: str = "300 minutes",
    ) -> None:
        super().__init__(spark, output_dir)
        self.length, self.step = length, step
        schema = """
            window_start timestamp, window_end timestamp, tpt_id_key string,
            n_rows bigint, first_change timestamp, last_change timestamp, day date
        """
        self.windows = UpsertTable(
            spark,
            f"{output_dir}/windows",
            schema,
            ["window_start", KEY],
            partition_by=["day"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        windowed_df = changes.filter_valid_changes(source).withColumn(
            "window", window("create_date", self.length, self.step)
        )
        return windowed_df.selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            KEY,
            "1L AS n_rows",
            "create_date AS first_change",
            "create_date AS last_change",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        merged_df = (
            union_all(
                [
                    batch,
                    self.windows.read(
                        before=batch_id,
                        only=build_history_filter(batch, "window_start"),
                    ),
                ]
            )
            .groupBy("window_start", "window_end", KEY)
            .agg(
                expr("sum(n_rows) AS n_rows"),
                expr("min(first_change) AS first_change"),
                expr("max(last_change) AS last_change"),
                expr("bool_or(batch_id IS NULL) AS has_news"),
            )
        )
        updates_df = merged_df.filter("has_news").drop("has_news")
        self.windows.upsert(
            batch_id, updates_df.withColumn("day", utc_date("window_start"))
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("batch_id", "day")


class EditSessionsJob(StreamJob):
    """Sessionizes each key's edits with ``pause`` as the inactivity gap, accepting arbitrarily late rows.

    Sessions are partitioned by end date. Each batch reads only the partitions it can affect, and shuffles only the
    sessions of its own keys.
    """

    source_schema = schemas.CHANGE_LOG_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        pause: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, output_dir)
        self.pause = pause
        schema = "tpt_id_key string, first_change timestamp, last_change timestamp, n_rows bigint, day date"
        key_columns = [KEY, "first_change"]
        self.sessions = UpsertTable(
            spark, f"{output_dir}/sessions", schema, key_columns, partition_by=["day"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return changes.filter_valid_changes(source).select(KEY, "create_date")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Rows in the same gap-sized time bucket share a session, so a hot key pre-aggregates to one row per bucket.
        partial_sessions_df = checkpoint(
            batch.groupBy(KEY, time_bucket("create_date", self.pause).alias("slice"))
            .agg(
                F.min("create_date").alias("first_change"),
                F.max("create_date").alias("last_change"),
                count("*").alias("n_rows"),
            )
            .drop("slice")
        )
        bounds_df = partial_sessions_df.select(
            KEY, explode(array("first_change", "last_change")).alias("create_date")
        )
        merged_df = self._merged(
            union_all([partial_sessions_df, self.within_reach(bounds_df, batch_id)])
        )
        self.sessions.upsert(
            batch_id, merged_df.withColumn("day", utc_date("last_change"))
        )

    def within_reach(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions that a batch might extend or merge."""
        if not batch_id:
            return self.sessions.read(before=0)
        keys, (lower_bound, upper_bound) = run_concurrently(
            self.spark,
            lambda: KeySet(batch.select(KEY).distinct()),
            lambda: get_time_bounds(batch, "create_date", self.pause),
        )
        meets_lower_bound = (col("day") >= utc_date(lower_bound)) & (
            col("last_change") >= lower_bound
        )
        overlaps_range = meets_lower_bound & (col("first_change") <= upper_bound)
        return self.sessions.read(
            before=batch_id, only=lambda df: keys.prefilter(df.filter(overlaps_range))
        )

    def result(self) -> DataFrame:
        due_at = add_duration("last_change", self.pause)
        return self.sessions.read().select(
            KEY, "first_change", "last_change", "n_rows", due_at.alias("score_due_at")
        )

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        """Return the sessions that contain new intervals, plus a tombstone for each stored session merged into them."""
        key_window = Window.partitionBy(KEY).orderBy("first_change", "batch_id")
        previous_end = F.max("last_change").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            micros_between(previous_end, "first_change") > to_micros(self.pause),
            lit(True),
        )
        session_window = Window.partitionBy(KEY, "session")
        return (
            intervals_df.withColumn("opens", is_session_start)
            .withColumn(
                "session",
                F.max(when(col("opens"), col("first_change"))).over(key_window),
            )
            .withColumns(
                {
                    "last_change": F.max("last_change").over(session_window),
                    "n_rows": F.sum("n_rows").over(session_window),
                    "has_news": bool_or(col("batch_id").isNull()).over(session_window),
                }
            )
            .filter(
                "has_news AND (opens OR batch_id IS NOT NULL AND first_change > session)"
            )
            .selectExpr(
                KEY, "first_change", "last_change", "n_rows", "NOT opens AS removed"
            )
        )
