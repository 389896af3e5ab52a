"""Replay the scheduler's overlapping polling windows over the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    sequence,
    size,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fieldgauge.functions.keys import KEY
from fieldgauge.functions.timestamps import (
    to_micros,
    micros_between,
    add_duration,
    time_bucket,
)
from fieldgauge.operators import changes
from fieldgauge.operators.sequences import TIME_BUCKET, join_next_event
from fieldgauge.sizing import KeySet, broadcast_if_small


def get_run_windows(poll_runs: DataFrame) -> DataFrame:
    """Return the successful runs with the inclusive bounds of their polling windows."""
    truncated_start = timestamp_seconds(unix_seconds("started_at"))
    return poll_runs.filter("state = 'success'").select(
        "started_at",
        "run_id",
        add_duration(truncated_start, -changes.LOOK_BACK).alias("window_start"),
        add_duration(truncated_start, -changes.LAG).alias("window_end"),
    )


def replay_polling(change_log: DataFrame, poll_runs: DataFrame) -> DataFrame:
    """Return each change with the number of runs that read it, the first such run and its polling status (``fate``).

    A change that no run read is 'pending' if it is newer than the latest window, 'late' if it arrived
    after every run whose window covers it, and 'uncovered' if it fell between windows.
    """
    windows = get_run_windows(poll_runs)
    is_within_polled_range = (
        col("create_date") <= windows.select(F.max("window_end")).scalar()
    )
    polling_status = (
        when(size("seen_by") > 1, "repeated")
        .when(size("seen_by") == 1, "once")
        .when(size("held_by") > 0, "late")
        .when(is_within_polled_range, "uncovered")
        .otherwise("pending")
    )
    return _join_changes_to_runs(change_log, windows).select(
        KEY,
        "create_date",
        size("seen_by").cast("long").alias("n_runs"),
        get("seen_by", 0).alias("first_run_id"),
        polling_status.alias("fate"),
    )


def find_keys_with_missed_changes(
    change_log: DataFrame, poll_runs: DataFrame
) -> DataFrame:
    """Return the keys with late or uncovered changes, which no past or future run reads."""
    return (
        replay_polling(change_log, poll_runs)
        .filter("fate IN ('late', 'uncovered')")
        .groupBy(KEY)
        .agg(count("*").alias("n_lost"), F.min("create_date").alias("first_lost"))
    )


def compute_run_workload(change_log: DataFrame, poll_runs: DataFrame) -> DataFrame:
    """Count the changes and keys each successful run read, including new changes and repeated keys."""
    windows = get_run_windows(poll_runs)
    key_counts = (
        _join_changes_to_runs(change_log, windows)
        .select(KEY, "seen_by", explode_outer("held_by").alias("run_id"))
        .groupBy("run_id", KEY)
        .agg(
            expr("count(*) AS n_held"),
            expr("count_if(array_contains(seen_by, run_id)) AS n_seen"),
            expr("count_if(get(seen_by, 0) = run_id) AS n_new"),
        )
    )
    aggregations = {
        "n_changes": "sum(n_seen)",
        "n_keys": "count_if(n_seen > 0)",
        "n_new_changes": "sum(n_new)",
        "n_repeat_keys": "count_if(n_seen > 0 AND n_new = 0)",
        "n_not_arrived": "sum(n_held - n_seen)",
    }
    run_counts = key_counts.groupBy("run_id").agg(
        *[expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregations.items()]
    )
    return (
        windows.drop("started_at")
        .join(run_counts, "run_id", "left")
        .fillna(0, list(aggregations))
    )


def compute_fetch_latency(change_log: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the latency from each change to its key's next fetch, for keys fetched at least once."""
    fetches = calls.filter("service = 'fetch'")
    candidate_changes = KeySet(fetches.select(KEY).distinct()).prefilter(change_log)
    matched = join_next_event(
        changes.deduplicate_changes(candidate_changes),
        fetches,
        KEY,
        "create_date",
        ["started_at", "run_id"],
    )
    return matched.select(
        KEY,
        "create_date",
        "event.run_id",
        col("event.started_at").alias("fetched_at"),
        micros_between("create_date", "event.started_at").alias("wait_micros"),
    )


def _join_changes_to_runs(change_log: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each change with the ids of the runs whose window covers it (``held_by``) and that read it (``seen_by``).

    Both arrays are ordered by run start time. The range join is rewritten as an equi-join on hourly buckets: each
    bucket holds an array of the few windows that overlap it, which is then filtered per change. The join does not
    fan out, so no further aggregation is needed.
    """
    hours = sequence(
        time_bucket("window_start", TIME_BUCKET),
        time_bucket("window_end", TIME_BUCKET),
        lit(to_micros(TIME_BUCKET)),
    )
    windows_by_hour = (
        windows.select(
            explode(hours).alias("hour"), struct(*windows.columns).alias("run")
        )
        .groupBy("hour")
        .agg(expr("sort_array(collect_list(run)) AS runs"))
    )
    return (
        changes.filter_valid_changes(change_log)
        .groupBy(KEY, "create_date")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .withColumn("hour", time_bucket("create_date", TIME_BUCKET))
        .join(broadcast_if_small(windows_by_hour), "hour", "left")
        .withColumn(
            "runs",
            expr(
                "filter(ifnull(runs, array()), r -> create_date BETWEEN r.window_start AND r.window_end)"
            ),
        )
        .selectExpr(
            KEY,
            "create_date",
            "runs.run_id AS held_by",
            "filter(runs, r -> arrived_at <= r.started_at).run_id AS seen_by",
        )
    )
