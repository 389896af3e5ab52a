"""Build audit lines, alert messages and run summaries.

All three are derived from the per-key outcomes (``accounts``) provided by both live runs and the call
log. The input has one row per ``run_id`` and key, with ``outcomes`` (an array of rule_name and outcome,
empty for an unrouted key), whether the key's record was ``compressed``, and its processing time in ``micros``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from fieldgauge.frames import union_all
from fieldgauge.functions.keys import KEY

_IS_STORED = "arrays_overlap(outcomes.outcome, array('scored', 'no_score'))"
_FAILURES = "filter(outcomes, o -> o.outcome != 'scored')"

_SUMMARY_COUNTS = {
    "n_keys": "count(*)",
    "n_scored": "sum(size(filter(outcomes, o -> o.outcome = 'scored')))",
    "n_no_score": "sum(size(filter(outcomes, o -> o.outcome = 'no_score')))",
    "n_no_document": "sum(size(filter(outcomes, o -> o.outcome = 'no_document')))",
    "n_stored": f"count_if({_IS_STORED})",
    "n_no_result": f"count_if(NOT {_IS_STORED})",
}


def build_audit_lines(accounts: DataFrame) -> DataFrame:
    """Return the lines of the five audit lists, each with ``list_name``, the key and a nullable ``detail``."""
    lines_sql = f"""
        concat(
            transform({_FAILURES}, o -> struct(o.outcome AS list_name, o.rule_name AS detail)),
            array(
                struct(
                    IF({_IS_STORED}, 'write_flags', 'no_result') AS list_name,
                    IF({_IS_STORED}, IF(compressed, '1', '0'), NULL) AS detail),
                struct('timings' AS list_name, string(micros * 0.000001) AS detail)))
    """
    return accounts.selectExpr("run_id", KEY, f"inline({lines_sql})")


def summarize_runs(accounts: DataFrame, runs: DataFrame) -> DataFrame:
    """Add key and outcome counts to every row of ``runs``, using zero for runs with no work items."""
    count_exprs = [
        expr(f"{count_sql} AS {name}") for name, count_sql in _SUMMARY_COUNTS.items()
    ]
    return runs.join(
        accounts.groupBy("run_id").agg(*count_exprs), "run_id", "left"
    ).fillna(0, list(_SUMMARY_COUNTS))


def alerts(accounts: DataFrame) -> DataFrame:
    """Build alert messages for the team's channel: one per rule, failure, key and run."""
    events_sql = f"""
        concat(
            transform(outcomes, o -> struct('rule_done' AS kind, o.rule_name AS rule_name)),
            transform({_FAILURES}, o -> struct(o.outcome AS kind, o.rule_name AS rule_name)),
            array(struct(IF({_IS_STORED}, 'stored', 'no_result') AS kind, '' AS rule_name)))
    """
    key_events = accounts.selectExpr("run_id", KEY, f"inline({events_sql})")
    run_events = (
        accounts.groupBy("run_id")
        .agg(count("*").alias("n_keys"))
        .selectExpr("*", "'run_end' AS kind", f"'' AS {KEY}", "'' AS rule_name")
    )
    message_sql = f"""
        CASE kind WHEN 'rule_done' THEN concat('finished ', rule_name, ' for ', {KEY})
                  WHEN 'no_score' THEN concat(rule_name, ' could not score ', {KEY})
                  WHEN 'no_document' THEN concat(rule_name, ' found no document for ', {KEY})
                  WHEN 'stored' THEN concat('saved the result of ', {KEY})
                  WHEN 'no_result' THEN concat('nothing to save for ', {KEY})
                  ELSE concat('run ', run_id, ' worked on ', n_keys, ' keys') END
    """
    return union_all([key_events, run_events]).selectExpr(
        "run_id",
        "kind",
        KEY,
        "rule_name",
        """CASE WHEN kind = 'no_result' THEN 'error'
                WHEN kind IN ('no_score', 'no_document') THEN 'warning'
                ELSE 'info' END AS severity""",
        "n_keys",
        rf"regexp_replace(concat('[', kind, '] ', {message_sql}), r'\R', ' ') AS message",
    )
