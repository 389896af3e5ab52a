"""Scores and score breakdowns for the current documents."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.operators import breakdowns, outside_scorer, rule_audit
from fieldgauge.scoring import counts, locations, scorer
from fieldgauge.scoring.rules import with_weights
from fieldgauge.session import checkpoint, scratch_dir
from fieldgauge.sources.schemas import TD_ROOT
from fieldgauge.sources.tables import Tables


def score_all_documents(
    spark: SparkSession, data_dir: str, rule_names: Collection[str] | None = None
) -> DataFrame:
    """Return each document's weighted score and missing fields, for all applicable rules or only ``rule_names``."""
    tables = Tables(spark, data_dir)
    return scorer.build_score_report(tables.corpus(tables.weighted_rules(rule_names)))


def path_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected and filled values for each document and mapped path."""
    tables = Tables(spark, data_dir)
    return counts.path_presence(tables.corpus(tables.rules()))


def missing_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's null or empty arrays and structs, with the field they are mapped to."""
    tables = Tables(spark, data_dir)
    return counts.missing_containers(
        tables.corpus([counts.prune_to_containers(rule) for rule in tables.rules()])
    )


def field_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each score by field."""
    return breakdowns.field_credits(Tables(spark, data_dir).corpus())


def section_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each score by form section and identify the section that loses the most points."""
    return breakdowns.score_sections(Tables(spark, data_dir).corpus())


def score_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each score across the three policies for crediting partially filled fields."""
    return breakdowns.compare_fill_policies(Tables(spark, data_dir).corpus())


def waiver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores affected by exception codes, with and without the waivers applied."""
    return breakdowns.compute_waiver_effects(Tables(spark, data_dir).corpus())


def gap_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location of each missing value that lowers a score, for document authors to fix."""
    return locations.gap_locations(Tables(spark, data_dir).corpus())


def weights_version_impact(
    spark: SparkSession, data_dir: str, version: str = "td_v2", root: str = TD_ROOT
) -> DataFrame:
    """Compute how the scores of one root's documents would change under another weights version."""
    tables = Tables(spark, data_dir)
    rules = [rule for rule in tables.rules() if rule.root == root]
    current_rules, proposed_rules = (
        with_weights(rules, tables.field_weights(), v) for v in (None, version)
    )
    return breakdowns.compute_version_impact(
        tables.corpus(current_rules), proposed_rules
    )


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each document to the paths selected by each of its rules, serialized as JSON."""
    tables = Tables(spark, data_dir)
    return scorer.build_rule_views(tables.corpus(tables.rules()))


def scoring_requests(
    spark: SparkSession,
    data_dir: str,
    mapping_path: str = outside_scorer.MAPPING_PATH,
    weights_path: str = outside_scorer.WEIGHTS_PATH,
    output_dir: str | None = None,
) -> DataFrame:
    """Export one external scorer request per document and rule, as JSON Lines partitioned by rule."""
    output_dir = output_dir or scratch_dir(spark, "requests")
    tables = Tables(spark, data_dir)
    corpus = tables.corpus(tables.rules())
    requests_df = checkpoint(
        outside_scorer.requests(
            scorer.build_rule_inputs(corpus), corpus.rules, mapping_path, weights_path
        )
    )
    lines_df = requests_df.select("rule_name", "request")
    lines_df.write.mode("overwrite").partitionBy("rule_name").text(
        f"{output_dir}/scoring_requests"
    )
    return requests_df


def rule_config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between each rule's selection, mapping and weights."""
    tables = Tables(spark, data_dir)
    return rule_audit.find_rule_inconsistencies(
        tables.rule_registry(), tables.field_weights()
    )
