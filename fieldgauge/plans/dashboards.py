"""Dashboard reports over the current documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.operators import catalog, dashboards, estimates, gap_patterns
from fieldgauge.scoring.rules import TD_STATUS_0, TD_STATUS_1
from fieldgauge.scoring.scorer import score
from fieldgauge.sources.schemas import TRIAL_ROOT
from fieldgauge.sources.tables import Tables


def completeness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completeness per rule by indication, year and country, including all subtotals."""
    return dashboards.build_completeness_rollup(_compute_all_scores(spark, data_dir))


def costliest_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each rule's fields by points lost."""
    return dashboards.rank_fields_by_points_lost(_compute_all_scores(spark, data_dir))


def worst_documents(
    spark: SparkSession, data_dir: str, n_documents: int = 10
) -> DataFrame:
    """Return the least complete documents per rule and country."""
    return dashboards.find_least_complete_documents(
        _compute_all_scores(spark, data_dir), n_documents
    )


def td_status_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trial description's two scores, its catalog status, and what blocks the next status."""
    tables = Tables(spark, data_dir)
    scores = score(tables.corpus(tables.weighted_rules([TD_STATUS_0, TD_STATUS_1])))
    return dashboards.compute_status_readiness(
        scores, catalog.get_latest_status(tables.catalog(), tables.codes())
    )


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the completeness of trial descriptions and protocols per responsible site."""
    tables = Tables(spark, data_dir)
    scores = score(
        tables.corpus(
            [rule for rule in tables.weighted_rules() if rule.root != TRIAL_ROOT]
        )
    )
    return dashboards.build_site_scorecard(
        scores, dashboards.extract_responsible_sites(tables.plan_documents())
    )


def greedy_fix_plan(spark: SparkSession, data_dir: str, n_steps: int = 5) -> DataFrame:
    """Build a clean-up plan by greedily selecting the fields that complete the most documents when populated."""
    return gap_patterns.build_fix_plan(_compute_all_scores(spark, data_dir), n_steps)


def frequent_gap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of fields that are frequently missing together."""
    return gap_patterns.find_frequent_itemsets(_compute_all_scores(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per rule and indication, as a basis for pass thresholds."""
    return estimates.estimate_score_quantiles(_compute_all_scores(spark, data_dir))


def sampled_completeness(
    spark: SparkSession, data_dir: str, sample_size: int = 1000
) -> DataFrame:
    """Estimate each rule's mean score from a reproducible random sample of keys."""
    return estimates.estimate_mean_scores(Tables(spark, data_dir).corpus(), sample_size)


def _compute_all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(Tables(spark, data_dir).corpus())
