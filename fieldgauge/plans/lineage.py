"""Queries on document lineage: parents, ancestors and families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.operators import changes, lineage
from fieldgauge.scoring.rules import TD_STATUS_1, TRIAL
from fieldgauge.scoring.scorer import score
from fieldgauge.session import scratch_dir
from fieldgauge.sources.csv_files import VERBATIM_CSV_OPTIONS
from fieldgauge.sources.tables import Tables

DEFAULT_COHORT = lineage.Cohort(suffixes=("ADR",), years=(2022,))


def cohort_parents(
    spark: SparkSession, data_dir: str, cohort: lineage.Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return a cohort's trial descriptions with their status, to validate its criteria before a backfill."""
    tables = Tables(spark, data_dir)
    return lineage.get_cohort_members(tables.catalog(), tables.codes(), cohort)


def cohort_child_trials(
    spark: SparkSession, data_dir: str, cohort: lineage.Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return the child trials of a cohort of trial descriptions selected by key suffix, year and status."""
    tables = Tables(spark, data_dir)
    return lineage.get_cohort_trials(
        tables.catalog(), tables.codes(), tables.parent_links(), cohort
    )


def cohort_backfill_plan(
    spark: SparkSession,
    data_dir: str,
    cohort: lineage.Cohort = lineage.Cohort(),
    output_dir: str | None = None,
) -> DataFrame:
    """Count trials without an up-to-date result per suffix and year, and write their keys to CSV for a backfill."""
    output_dir = output_dir or scratch_dir(spark, "backfill-plan")
    tables = Tables(spark, data_dir)
    freshness = changes.compute_freshness(tables.change_log(), tables.stored_results())
    plan = lineage.build_backfill_plan(
        tables.catalog(), tables.codes(), tables.parent_links(), cohort, freshness
    )
    plan.due_keys.write.mode("overwrite").options(**VERBATIM_CSV_OPTIONS).csv(
        f"{output_dir}/due_trials", header=True
    )
    return plan.counts


def parent_child_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trial description's completeness with that of its child trials."""
    tables = Tables(spark, data_dir)
    scores_by_rule = {
        rule.name: score(tables.corpus([rule]))
        for rule in tables.weighted_rules([TD_STATUS_1, TRIAL])
    }
    return lineage.compare_parent_and_trial_scores(
        tables.catalog(),
        tables.parent_links(),
        scores_by_rule[TD_STATUS_1],
        scores_by_rule[TRIAL],
    )


def broken_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent links that are dangling, reference the wrong document type or point back to their child."""
    tables = Tables(spark, data_dir)
    return lineage.find_broken_links(tables.catalog(), tables.parent_links())


def lineage_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ancestor trial descriptions, at any depth."""
    tables = Tables(spark, data_dir)
    return lineage.find_ancestors(tables.catalog(), tables.parent_links())


def family_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each family of linked trial descriptions, protocols and trials."""
    tables = Tables(spark, data_dir)
    return lineage.compute_family_scores(
        tables.catalog(), tables.parent_links(), score(tables.corpus())
    )
