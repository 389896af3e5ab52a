"""Result status per key: whether the stored result is up to date, and how its scores changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from fieldgauge.frames import union_all
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.timestamps import parse_record_timestamp
from fieldgauge.operators.changes import find_unprocessed_changes
from fieldgauge.operators.history import SERIES, scored_entries
from fieldgauge.operators.records import rescore
from fieldgauge.scoring.rules import Rule
from fieldgauge.session import checkpoint


def build_result_status(
    records: DataFrame,
    change_log: DataFrame,
    rules: Sequence[Rule],
    latest_records: DataFrame | None = None,
    latest_timestamps: DataFrame | None = None,
) -> DataFrame:
    """Return one row per entry of each key's latest record, plus one for each changed key with no record.

    ``state`` is 'current', 'stale' or 'never_stored'. Each entry has its stored ``score``, the ``previous_score`` for
    its rule, and ``rescored``, the score recomputed under ``rules``. Only the inputs of the latest records are parsed.
    If the store can supply ``latest_records`` without a shuffle, pass them to avoid reading the inputs of ``records``.
    If ``latest_timestamps`` (their key and ``timestamp``) is also given, ``records`` is scanned only once.
    """
    join_keys = [KEY, "recorded_at"]
    if latest_timestamps is None:
        latest_timestamps = checkpoint(
            records.groupBy(KEY).agg(
                max_by("timestamp", parse_record_timestamp()).alias("timestamp")
            )
        )
    latest_record_keys = latest_timestamps.select(
        KEY, parse_record_timestamp().alias("recorded_at")
    )
    unprocessed = checkpoint(
        find_unprocessed_changes(change_log, latest_timestamps).select(
            KEY, "state", "n_unserved"
        )
    )
    earlier_entries = scored_entries(records).join(
        latest_record_keys, join_keys, "left_anti"
    )
    previous_scores = earlier_entries.groupBy(*SERIES).agg(
        max_by("score", "recorded_at").alias("previous_score")
    )
    if latest_records is None:
        latest_records = records.withColumn(
            "recorded_at", parse_record_timestamp()
        ).join(latest_record_keys, join_keys, "left_semi")
    entries = rescore(latest_records, rules).select(
        *SERIES,
        parse_record_timestamp().alias("last_stored"),
        expr("stored_score AS score"),
        expr("score AS rescored"),
    )
    stored_status = entries.join(previous_scores, list(SERIES), "left").join(
        unprocessed, KEY, "left"
    )
    return (
        union_all([stored_status, unprocessed.filter("state = 'never_stored'")])
        .fillna({"rule_name": "none", "state": "current", "n_unserved": 0})
        .select(
            *SERIES,
            "state",
            "last_stored",
            "n_unserved",
            "score",
            "previous_score",
            "rescored",
        )
    )
