"""Machine learning models trained on completeness scores and missing fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.models import gap_clusters, incomplete_trials, scorer_weights
from fieldgauge.operators import catalog, outside_scorer
from fieldgauge.scoring.rules import TRIAL
from fieldgauge.scoring.scorer import score
from fieldgauge.session import scratch_dir
from fieldgauge.sinks.files import write_table
from fieldgauge.sources.tables import Tables


def learn_scorer_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the external scorer's penalty for each missing field from its responses."""
    return scorer_weights.fit_field_weights(
        outside_scorer.parse_replies(
            Tables(spark, data_dir).service_calls(to_parse=True)
        )
    )


def predict_incomplete_trials(
    spark: SparkSession,
    data_dir: str,
    pass_mark: float = 80,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each trial's probability of scoring below ``pass_mark``, and write model and baseline test metrics."""
    output_dir = output_dir or scratch_dir(spark, "forecast")
    tables = Tables(spark, data_dir)
    scores_df = score(tables.corpus(tables.weighted_rules([TRIAL])))
    forecast = incomplete_trials.forecast(
        scores_df,
        catalog.get_latest_status(tables.catalog(), tables.codes()),
        pass_mark,
    )
    write_table(forecast.quality, f"{output_dir}/forecast_quality")
    return forecast.predictions


def cluster_gap_patterns(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster incomplete trials by their missing fields, and write each cluster's size and profile."""
    output_dir = output_dir or scratch_dir(spark, "clusters")
    tables = Tables(spark, data_dir)
    [rule] = tables.weighted_rules([TRIAL])
    clustering = gap_clusters.cluster(score(tables.corpus([rule])), rule, n_clusters)
    write_table(clustering.profiles, f"{output_dir}/cluster_profiles")
    return clustering.members
