"""Queries on past runs, based on the log of calls to the document service and the external scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr

from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import SEPARATOR
from fieldgauge.operators import accounts, catalog, ledger, outside_scorer, responses
from fieldgauge.operators.responses import CALL_KEY_COLUMNS
from fieldgauge.session import checkpoint, scratch_dir
from fieldgauge.sinks.audit_lists import read_audit_lists, write_audit_lists
from fieldgauge.sinks.files import write_by_run, write_table
from fieldgauge.sizing import KeySet
from fieldgauge.sources.tables import Tables


def response_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every response from the document service.

    Writes the responses, with their raw bodies, to ``responses/state=usable`` or ``state=quarantined``.
    """
    output_dir = output_dir or scratch_dir(spark, "triage")
    tables = Tables(spark, data_dir)
    classified = responses.triage(tables.service_calls(to_parse=True), tables.rules())
    written = _write_with_quarantine(
        classified, "verdict = 'usable'", f"{output_dir}/responses"
    )
    return written.select(*CALL_KEY_COLUMNS, "verdict", "n_documents", "body_bytes")


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that the document service returns even though they were not selected."""
    tables = Tables(spark, data_dir)
    return responses.detect_schema_drift(
        tables.service_calls(to_parse=True), tables.rules()
    )


def fetch_to_fetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch was redundant, and which paths were populated or emptied since the previous one."""
    tables = Tables(spark, data_dir)
    return responses.detect_fetch_changes(
        tables.service_calls(to_parse=True), tables.rules()
    )


def score_raw_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score raw responses for comparison with the external scorer. Quarantines unusable responses."""
    output_dir = output_dir or scratch_dir(spark, "raw-scores")
    tables = Tables(spark, data_dir)
    scored = outside_scorer.score_responses(
        tables.service_calls(to_parse=True), tables.weighted_rules()
    )
    written = _write_with_quarantine(
        scored, "verdict = 'usable'", f"{output_dir}/response_scores"
    )
    return written.filter("state = 'usable'").drop("state", "verdict", "rejected_body")


def scorer_reply_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the external scorer's replies into typed results. Quarantines invalid replies with their raw body."""
    output_dir = output_dir or scratch_dir(spark, "replies")
    parsed = outside_scorer.parse_replies(
        Tables(spark, data_dir).service_calls(to_parse=True)
    )
    return _write_with_quarantine(parsed, "ok", f"{output_dir}/replies").select(
        *CALL_KEY_COLUMNS,
        "ok",
        "version",
        "score",
        array_join("missing_fields", SEPARATOR).alias("missing_fields"),
    )


def result_records_from_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each run's result records, write them in full to a history table by run, and summarise each."""
    output_dir = output_dir or scratch_dir(spark, "records")
    tables = Tables(spark, data_dir)
    typed_records = checkpoint(_build_typed_records(tables))
    write_by_run(typed_records, f"{output_dir}/record_history", [KEY])
    return ledger.summarize_records(typed_records)


def outcome_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the outcome and reason for every key and rule that past runs processed, and write them by run."""
    output_dir = output_dir or scratch_dir(spark, "ledger")
    outcomes = checkpoint(ledger.outcomes(_load_paired_calls(Tables(spark, data_dir))))
    write_by_run(outcomes, f"{output_dir}/ledger", [KEY, "rule_name"])
    return outcomes


def audit_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five audit lists for every past run, then read them back and return their lines."""
    output_dir = output_dir or scratch_dir(spark, "audit")
    tables = Tables(spark, data_dir)
    key_outcomes = checkpoint(ledger.build_key_accounts(_load_paired_calls(tables)))
    write_audit_lists(
        key_outcomes, tables.poll_runs(), f"{output_dir}/past_audit", many_runs=True
    )
    return read_audit_lists(spark, f"{output_dir}/past_audit", run_id_type="bigint")


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the processed, stored and failed keys for each scheduler attempt."""
    tables = Tables(spark, data_dir)
    attempts = tables.poll_runs().select("run_id", "attempt", "state")
    paired_calls = checkpoint(_load_paired_calls(tables).drop("result"))
    counts = accounts.summarize_runs(ledger.build_key_accounts(paired_calls), attempts)
    return counts.join(ledger.get_top_failure_reasons(paired_calls), "run_id", "left")


def run_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's elapsed time, slowest key and wait time per service."""
    return ledger.compute_run_timings(Tables(spark, data_dir).service_calls())


def alert_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build chat alerts for past runs and write them to an outbox by run. No messages are sent."""
    output_dir = output_dir or scratch_dir(spark, "alerts")
    messages = accounts.alerts(
        checkpoint(
            ledger.build_key_accounts(_load_paired_calls(Tables(spark, data_dir)))
        )
    )
    write_by_run(messages, f"{output_dir}/outbox", [KEY, "rule_name", "kind"])
    return messages


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that failed in consecutive runs, to distinguish persistent failures from transient outages."""
    return ledger.find_failure_streaks(_load_paired_calls(Tables(spark, data_dir)))


def _load_paired_calls(tables: Tables, keep_input: bool = False) -> DataFrame:
    return ledger.pair_calls(
        tables.service_calls(to_parse=True), tables.rules(), keep_input
    )


def _build_typed_records(tables: Tables) -> DataFrame:
    """Enrich result records with catalog entries, looked up using only the call keys and then joined to the records."""
    call_keys = tables.service_calls().select("run_id", KEY).distinct()
    filtered_catalog = KeySet(call_keys.select(KEY).distinct()).prefilter(
        tables.catalog()
    )
    catalog_entries = catalog.with_catalog_entry(
        call_keys, filtered_catalog, tables.codes()
    ).drop("n_catalog_rows")
    return ledger.build_result_records(
        _load_paired_calls(tables, keep_input=True)
    ).join(catalog_entries, ["run_id", KEY], "left")


def _write_with_quarantine(
    rows: DataFrame, usable_condition: str, path: str
) -> DataFrame:
    """Write usable and quarantined rows in one pass, as two partitions of the same table."""
    return write_table(
        rows.withColumn(
            "state", expr(f"IF({usable_condition}, 'usable', 'quarantined')")
        ),
        path,
        ["state"],
    )
