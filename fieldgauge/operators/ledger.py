"""Reconstruct the outcomes, records and timings of past runs from the call log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import SEPARATOR, join_labels
from fieldgauge.functions.timestamps import micros_between, format_record_timestamp
from fieldgauge.operators.outside_scorer import with_reply
from fieldgauge.operators.records import MAX_RECORD_BYTES
from fieldgauge.operators.responses import (
    CALL_KEY_COLUMNS,
    build_envelope_reader,
    with_verdict,
)
from fieldgauge.operators.sequences import collapse_streaks
from fieldgauge.scoring.rules import Rule


def pair_calls(
    calls: DataFrame, rules: Sequence[Rule], keep_input: bool = False
) -> DataFrame:
    """Return one row per run, key and rule, with the ``outcome`` of its fetch and score calls.

    A single aggregation both pairs and deduplicates the calls. A score call without a fetch has a null
    outcome, but its timestamps still count towards the key's timings. With ``keep_input``, rows are
    partitioned by run and key so that ``build_result_records`` avoids another shuffle.
    """
    parsed_calls = with_reply(
        with_verdict(calls, build_envelope_reader(rules).count("body")), keep_input
    ).selectExpr(
        *CALL_KEY_COLUMNS,
        "service",
        "started_at",
        "ended_at",
        "verdict",
        "reply",
        "octet_length(body) AS body_bytes",
    )
    paired_calls = (
        (parsed_calls.repartition("run_id", KEY) if keep_input else parsed_calls)
        .groupBy(*CALL_KEY_COLUMNS)
        .agg(
            expr("max(verdict) AS verdict"),
            expr("first(reply, true) AS reply"),
            expr("bool_or(service = 'score') AS was_sent"),
            expr("max(body_bytes) FILTER (WHERE service = 'score') AS reply_bytes"),
            expr("max(started_at) FILTER (WHERE service = 'fetch') AS fetched_at"),
            expr("min(started_at) AS first_moment"),
            expr("max(greatest(started_at, ended_at)) AS last_moment"),
        )
    )
    return paired_calls.selectExpr(
        "*",
        """CASE WHEN verdict != 'usable' THEN 'no_document'
                WHEN verdict = 'usable' THEN IF(reply IS NULL, 'no_score', 'scored') END AS outcome""",
        """CASE WHEN outcome = 'no_document' THEN verdict
                WHEN outcome = 'no_score' THEN IF(was_sent, 'bad_reply', 'no_call') END AS reason""",
        "IF(outcome = 'scored', reply, NULL) AS result",
    ).drop("verdict", "reply", "was_sent")


def outcomes(paired_calls: DataFrame) -> DataFrame:
    """Return each fetch's outcome ('scored', 'no_score' or 'no_document'), failure reason and score."""
    return paired_calls.filter("outcome IS NOT NULL").select(
        *CALL_KEY_COLUMNS, "outcome", "reason", "result.score"
    )


def build_key_accounts(paired_calls: DataFrame) -> DataFrame:
    """Aggregate calls to one row per run and key, in the schema expected by the ``accounts`` module."""
    return (
        paired_calls.groupBy("run_id", KEY)
        .agg(
            expr(
                "collect_list(struct(rule_name, outcome)) FILTER (WHERE outcome IS NOT NULL) AS outcomes"
            ),
            expr("sum(IF(outcome = 'scored', reply_bytes, 0)) AS record_bytes"),
            micros_between(F.min("first_moment"), F.max("last_moment")).alias("micros"),
        )
        .filter("size(outcomes) > 0")
        .selectExpr(
            "run_id",
            KEY,
            "outcomes",
            f"record_bytes > {MAX_RECORD_BYTES} AS compressed",
            "micros",
        )
    )


def build_result_records(paired_calls: DataFrame) -> DataFrame:
    """Rebuild the record each run stored for a key, with one entry per fetched rule (empty if scoring failed).

    ``paired_calls`` must come from ``pair_calls`` with ``keep_input=True``.
    """
    entry_sql = "struct(rule_name, result.version, result.score, result.missing_fields, result.input)"
    return (
        paired_calls.groupBy("run_id", KEY)
        .agg(
            format_record_timestamp(F.max("last_moment")).alias("timestamp"),
            expr(
                f"sort_array(collect_list({entry_sql}) FILTER (WHERE outcome != 'no_document')) AS rule_results"
            ),
        )
        .filter("size(rule_results) > 0")
    )


def summarize_records(records: DataFrame) -> DataFrame:
    """Return one summary row per record, with its entries formatted as ``rule=score``."""
    entries_sql = (
        "transform(rule_results, e -> concat_ws('', e.rule_name, '=', e.score))"
    )
    return records.selectExpr(
        *("run_id", KEY, "trial_year", "timestamp", "doc_type"),
        "size(rule_results) AS n_entries",
        "size(filter(rule_results, e -> e.score IS NULL)) AS n_empty",
        f"array_join({entries_sql}, '{SEPARATOR}') AS results",
    )


def get_top_failure_reasons(paired_calls: DataFrame) -> DataFrame:
    """Return the most frequent failure reason per run, breaking ties alphabetically."""
    return (
        paired_calls.filter("reason IS NOT NULL")
        .groupBy("run_id", "reason")
        .count()
        .groupBy("run_id")
        .agg(expr("min_by(reason, struct(-count, reason)) AS top_reason"))
    )


def find_failure_streaks(paired_calls: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive unscored fetches for each key and rule."""
    attempts = paired_calls.filter("outcome IS NOT NULL")
    is_failure = col("outcome") != "scored"
    return (
        collapse_streaks(
            attempts,
            [KEY, "rule_name"],
            ["fetched_at", "run_id"],
            is_failure,
            tag=col("reason"),
        )
        .filter(col("state") & (col("n_rows") >= min_failures))
        .select(
            KEY,
            "rule_name",
            expr("first.run_id AS first_run_id"),
            expr("last.run_id AS last_run_id"),
            expr("first.fetched_at AS first_at"),
            expr("last.fetched_at AS last_at"),
            expr("n_rows AS n_failures"),
            join_labels("tags").alias("reasons"),
            expr("following.run_id AS recovered_run_id"),
        )
    )


def compute_run_timings(calls: DataFrame) -> DataFrame:
    """Compute each run's wall-clock time, time per key and wait time per service, in microseconds."""
    spans = calls.selectExpr(
        *CALL_KEY_COLUMNS,
        "service",
        "unix_micros(started_at) AS start",
        "unix_micros(greatest(started_at, ended_at)) AS stop",
        "ended_at IS NULL AS unanswered",
    ).distinct()
    key_timings = spans.groupBy("run_id", KEY).agg(
        expr("min(start) AS first_start"),
        expr("max(stop) AS last_stop"),
        expr("sum(IF(service = 'fetch', stop - start, 0)) AS fetching"),
        expr("sum(IF(service = 'score', stop - start, 0)) AS scoring"),
        expr("count_if(unanswered) AS unanswered"),
    )
    return key_timings.groupBy("run_id").agg(
        expr("count(*) AS n_keys"),
        expr("sum(last_stop - first_start) AS key_micros"),
        expr("max(last_stop - first_start) AS max_key_micros"),
        expr(f"min_by({KEY}, struct(first_start - last_stop, {KEY})) AS slowest_key"),
        expr("max(last_stop) - min(first_start) AS wall_micros"),
        expr("sum(fetching) AS fetch_micros"),
        expr("sum(scoring) AS score_micros"),
        expr("sum(unanswered) AS n_unanswered"),
    )
