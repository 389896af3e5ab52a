"""Select the keys to process from the change log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from fieldgauge.functions.keys import KEY
from fieldgauge.functions.timestamps import to_utc, parse_record_timestamp, time_bucket
from fieldgauge.operators.sequences import TIME_BUCKET
from fieldgauge.session import checkpoint

# Each run reads the changes made 18 to 11.5 hours earlier; the lag allows for late-arriving rows.
LOOK_BACK = timedelta(hours=18)
LAG = timedelta(hours=11.5)


def get_poll_window(run_time: datetime) -> tuple[datetime, datetime]:
    """Return the start and end of a scheduled run's polling window, truncated to whole seconds."""
    run_time_utc = to_utc(run_time).replace(microsecond=0)
    return run_time_utc - LOOK_BACK, run_time_utc - LAG


def invalid_reason() -> Column:
    """Return the reason a change log row is invalid, or null if it is valid."""
    return expr(
        f"CASE WHEN {KEY} IS NULL THEN 'no_key' WHEN create_date IS NULL THEN 'no_time' END"
    )


def filter_valid_changes(change_log: DataFrame) -> DataFrame:
    return change_log.filter(f"{KEY} IS NOT NULL AND create_date IS NOT NULL")


def deduplicate_changes(change_log: DataFrame) -> DataFrame:
    return filter_valid_changes(change_log).select(KEY, "create_date").distinct()


def get_changed_keys(change_log: DataFrame) -> DataFrame:
    return filter_valid_changes(change_log).select(KEY).distinct()


def get_recently_changed_keys(change_log: DataFrame, n_changes: int) -> DataFrame:
    """Return the keys of the ``n_changes`` most recent changes, breaking ties by ascending key.

    The most recent rows almost always contain enough distinct changes and can be selected without a
    shuffle. The full log is deduplicated only as a fallback, when those rows have too many duplicates.
    """

    def get_latest_rows(df: DataFrame, n_rows: int) -> DataFrame:
        return df.orderBy(desc("create_date"), KEY).limit(n_rows)

    recent_changes = checkpoint(
        get_latest_rows(
            deduplicate_changes(
                get_latest_rows(filter_valid_changes(change_log), 100 * n_changes)
            ),
            n_changes,
        )
    )
    if recent_changes.count() < n_changes:
        recent_changes = get_latest_rows(deduplicate_changes(change_log), n_changes)
    return recent_changes.select(KEY).distinct()


def count_changes_per_key(change_log: DataFrame) -> DataFrame:
    return (
        deduplicate_changes(change_log)
        .groupBy(KEY)
        .agg(count("*").alias("n_changes"), F.max("create_date").alias("last_change"))
    )


def compute_freshness(change_log: DataFrame, records: DataFrame) -> DataFrame:
    """Return every stored key with an ``is_stale`` flag, true if the key changed after its latest record."""
    last_stored = records.groupBy(KEY).agg(
        F.max(parse_record_timestamp()).alias("last_stored")
    )
    last_changed = (
        filter_valid_changes(change_log)
        .groupBy(KEY)
        .agg(F.max("create_date").alias("last_change"))
    )
    return last_stored.join(last_changed, KEY, "left").selectExpr(
        KEY, "(last_stored < last_change) IS TRUE AS is_stale"
    )


def find_unprocessed_changes(change_log: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize the changes made after each key's latest stored record.

    Joining changes to records by key alone would cause skew by sending a hot key to a single task.
    Only the time bucket containing the latest record needs a row-level comparison; all other buckets
    are pre-aggregated and then kept or dropped as a whole.
    """
    last_stored = records.groupBy(KEY).agg(
        F.max(parse_record_timestamp()).alias("last_stored")
    )
    bucket_stats = (
        deduplicate_changes(change_log)
        .withColumn("slice", time_bucket("create_date", TIME_BUCKET))
        .join(
            last_stored.withColumn("slice", time_bucket("last_stored", TIME_BUCKET)),
            [KEY, "slice"],
            "left",
        )
        .filter("last_stored IS NULL OR last_stored < create_date")
        .groupBy(KEY, "slice")
        .agg(
            count("*").alias("n"),
            F.min("create_date").alias("first"),
            F.max("create_date").alias("last"),
        )
    )
    return (
        bucket_stats.join(last_stored, KEY, "left")
        .filter("last_stored IS NULL OR last_stored < first")
        .groupBy(
            KEY,
            expr("IF(last_stored IS NULL, 'never_stored', 'stale') AS state"),
            "last_stored",
        )
        .agg(
            F.sum("n").alias("n_unserved"),
            F.min("first").alias("first_unserved"),
            F.max("last").alias("last_change"),
        )
    )
