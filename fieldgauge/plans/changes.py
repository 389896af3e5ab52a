"""Queries on the change log, the catalog, and polling coverage and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.frames import union_all
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import join_labels
from fieldgauge.operators import catalog, changes, duplicates, estimates, polling
from fieldgauge.session import scratch_dir
from fieldgauge.sinks.files import write_table
from fieldgauge.sources.tables import Tables


def work_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the full change log to one work item per key, with its type, year and rules, and write in key order."""
    output_dir = output_dir or scratch_dir(spark, "work")
    tables = Tables(spark, data_dir)
    items = catalog.with_catalog_entry(
        changes.count_changes_per_key(tables.change_log()),
        tables.catalog(),
        tables.codes(),
    )
    routed_items = items.select(
        *(KEY, "n_changes", "last_change", "n_catalog_rows", "doc_type", "trial_year"),
        join_labels(catalog.matching_rule_names(tables.rules())).alias("rule_names"),
    )
    return write_table(routed_items.orderBy(KEY), f"{output_dir}/work_items")


def unrouted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changed keys that no run will score, with the reason and the likely intended catalog key."""
    tables = Tables(spark, data_dir)
    items = changes.count_changes_per_key(tables.change_log())
    return catalog.find_unrouted_items(
        items, tables.catalog(), tables.codes(), tables.rules()
    )


def catalog_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the codes and keys of the full catalog, and flag whether each row can be routed."""
    tables = Tables(spark, data_dir)
    return catalog.decode(tables.catalog(), tables.codes(), tables.rules())


def catalog_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog, documents and stored results, reporting missing or duplicate rows per key."""
    tables = Tables(spark, data_dir)
    document_tables = (tables.plan_documents(), tables.trial_documents())
    document_keys = union_all(
        table.selectExpr(f"tptIdKey AS {KEY}") for table in document_tables
    )
    return catalog.reconcile_coverage(
        tables.catalog(), document_keys, tables.stored_results()
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple documents, and the fields in which those documents differ."""
    tables = Tables(spark, data_dir)
    return union_all(
        map(duplicates.differences, (tables.plan_documents(), tables.trial_documents()))
    )


def stale_results(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find documents that were edited after their latest stored result, or that have no result."""
    tables = Tables(spark, data_dir, store_dir=store_dir)
    return changes.find_unprocessed_changes(
        tables.change_log(), tables.stored_results()
    )


def poll_window_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which changes the scheduled runs picked up once, multiple times or never."""
    tables = Tables(spark, data_dir)
    return polling.replay_polling(tables.change_log(), tables.poll_runs())


def poll_run_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scheduled run's workload and its overlap with earlier runs."""
    tables = Tables(spark, data_dir)
    return polling.compute_run_workload(tables.change_log(), tables.poll_runs())


def change_to_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each edit to the next fetch of its document."""
    tables = Tables(spark, data_dir)
    return polling.compute_fetch_latency(tables.change_log(), tables.service_calls())


def approx_changed_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compact sketch of each day's keys, and use it to estimate distinct keys per day and trailing week."""
    output_dir = output_dir or scratch_dir(spark, "sketches")
    sketches = estimates.daily_key_sketches(Tables(spark, data_dir).change_log())
    return estimates.estimate_daily_and_weekly_keys(
        write_table(sketches, f"{output_dir}/daily_key_sketches")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the change log without computing a count for every key."""
    return estimates.find_hot_keys(Tables(spark, data_dir).change_log())


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delay of each day's changes, to check that the polling window's lag is long enough."""
    return estimates.estimate_arrival_delays(Tables(spark, data_dir).change_log())
