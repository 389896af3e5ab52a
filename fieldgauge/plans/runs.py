"""Entry points for scoring runs, with defaults for a snapshot of the tables taken at ``SNAPSHOT_TIME``.

A run returns one row per key and rule; see ``jobs.runs`` for the outputs it writes.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldgauge.jobs.loads import lay_out_by_key
from fieldgauge.jobs.runs import SCHEDULED, Run
from fieldgauge.operators.lineage import Cohort
from fieldgauge.plans.lineage import DEFAULT_COHORT
from fieldgauge.plans.store import result_standing
from fieldgauge.scoring.rules import TD_STATUS_0, TD_STATUS_1
from fieldgauge.session import scratch_dir, run_concurrently
from fieldgauge.sources.tables import Tables

SNAPSHOT_TIME = datetime(2024, 1, 30, 20, tzinfo=timezone.utc)
WINDOW_START = datetime(2024, 1, 17, 0, tzinfo=timezone.utc)
WINDOW_END = datetime(2024, 1, 17, 16, tzinfo=timezone.utc)


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Score documents changed 18 to 11.5 hours before the run, store the results and report each key's outcome."""
    return _create_run(spark, data_dir, run_time, output_dir).scheduled()


def manual_window_run(
    spark: SparkSession,
    data_dir: str,
    start: datetime = WINDOW_START,
    end: datetime = WINDOW_END,
    rule_names: Collection[str] = (TD_STATUS_0, TD_STATUS_1),
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Score documents changed between ``start`` and ``end``, with only ``rule_names`` enabled."""
    return _create_run(spark, data_dir, run_time, output_dir).window(
        start, end, rule_names
    )


def explicit_items_run(
    spark: SparkSession,
    data_dir: str,
    year: int = 2021,
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Score an operator-supplied list of keys, using the types specified in the list."""
    run = _create_run(spark, data_dir, run_time, output_dir)
    return run.explicit_items(run.tables.key_list(), year)


def quick_check_run(
    spark: SparkSession,
    data_dir: str,
    n_changes: int = 10,
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Smoke test the full job on the latest ``n_changes`` entries of the change log."""
    return _create_run(spark, data_dir, run_time, output_dir).quick_check(n_changes)


def cohort_backfill_run(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill scores for all trials that descend from a cohort of trial descriptions."""
    return _create_run(spark, data_dir, run_time, output_dir).cohort_backfill(cohort)


def catch_up_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Score documents whose changes were missed because they arrived late or fell between run windows."""
    return _create_run(spark, data_dir, run_time, output_dir).catch_up()


def post_run_report(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Import the stored results, run the scheduled job on the same store, and return the ``result_standing`` report."""
    run = _create_run(spark, data_dir, run_time, output_dir)
    run_concurrently(
        spark,
        lambda: run.store.import_records(run.tables.stored_results()),
        run.scheduled,
    )
    return result_standing(spark, data_dir, store_dir=run.output_dir)


def keyed_tables_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the scheduled job on copies of the catalog and documents organized by key, so it can skip unneeded data."""
    run = _create_run(spark, data_dir, run_time, output_dir)
    keyed_tables_dir = scratch_dir(spark, "keyed-tables")
    lay_out_by_key(run.tables, keyed_tables_dir)
    return replace(
        run, tables=replace(run.tables, overlay_dir=keyed_tables_dir)
    ).scheduled()


def run_phase_timings(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the scheduled job and return its duration and Spark task metrics, per phase and overall."""
    run = _create_run(spark, data_dir, run_time, output_dir)
    run.scheduled()
    return run.phase_timings().filter(col("run_id") == run.id_for(SCHEDULED))


def _create_run(
    spark: SparkSession, data_dir: str, run_time: datetime, output_dir: str | None
) -> Run:
    return Run(
        Tables(spark, data_dir), run_time, output_dir or scratch_dir(spark, "run")
    )
