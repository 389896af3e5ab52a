"""Find fields that are frequently missing together and prioritize which to fill first."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fieldgauge.frames import create_literal_df
from fieldgauge.functions.batches import count_label_sets
from fieldgauge.functions.labels import SEPARATOR
from fieldgauge.functions.sql_text import sql_array, literal, sql_case
from fieldgauge.session import checkpoint


def count_gap_patterns(scores: DataFrame) -> DataFrame:
    """Count the scored keys (``n``) for each rule and distinct list of missing ``labels``."""
    pattern_counts = scores.groupBy("rule_name", col("missing").alias("labels")).agg(
        count("score").alias("n")
    )
    return pattern_counts.filter("n > 0")


def label_set_counts(label_patterns: DataFrame, max_size: int) -> DataFrame:
    """Count occurrences of each label subset of up to ``max_size`` (2 or 3) labels. The empty set holds the total."""
    if max_size not in (2, 3):
        raise ValueError(f"max_size must be 2 or 3, not {max_size}")
    return (
        label_patterns.select("rule_name", "labels", "n")
        .mapInArrow(
            partial(count_label_sets, max_size=max_size),
            "rule_name string, labels array<string>, n bigint",
        )
        .groupBy("rule_name", "labels")
        .agg(F.sum("n").alias("n"))
    )


def find_frequent_itemsets(
    scores: DataFrame, min_keys: int = 5, min_support_percent: int = 2
) -> DataFrame:
    """Return the pairs and triples of fields that are frequently missing together, with support and lift."""
    itemset_counts = checkpoint(
        label_set_counts(count_gap_patterns(scores), 3).filter(col("n") >= min_keys)
    )
    rule_totals = itemset_counts.groupBy("rule_name").agg(
        expr("max(n) AS n_scored"),
        expr(
            "map_from_entries(collect_list(struct(get(labels, 0), n)) FILTER (WHERE size(labels) = 1)) AS alone"
        ),
    )
    return (
        itemset_counts.join(rule_totals, "rule_name")
        .filter(f"size(labels) > 1 AND 100 * n >= {min_support_percent} * n_scored")
        .selectExpr(
            "rule_name",
            f"array_join(labels, '{SEPARATOR}') AS fields",
            "size(labels) AS set_size",
            "n AS n_keys",
            "n / n_scored AS support",
            "support / aggregate(labels, 1D, (product, label) -> product * (alone[label] / n_scored)) AS lift",
        )
    )


def build_fix_plan(scores: DataFrame, n_steps: int = 5) -> DataFrame:
    """Build a greedy plan per rule, where each step fills the field that completes the most keys.

    Ties are broken by the number of keys missing the field (highest first), then by field name. Each
    step runs one aggregation over the distinct patterns and collects one row per rule to the driver.
    """
    gap_patterns = checkpoint(count_gap_patterns(scores))
    filled_by_rule: dict[str, list[str]] = {}
    steps = []
    for round_no in range(1, n_steps + 1):
        filled_sql = sql_case(
            "rule_name",
            {
                rule: sql_array(map(literal, fields))
                for rule, fields in filled_by_rule.items()
            },
            "array()",
        )
        candidates = (
            gap_patterns.selectExpr(
                "rule_name", "n", f"array_except(labels, {filled_sql}) AS open"
            )
            .selectExpr("*", "explode_outer(open) AS field")
            .groupBy("rule_name", "field")
            .agg(
                expr("sum(n) AS n_to_fill"),
                expr("sum(IF(size(open) = 1, n, 0)) AS n_completed"),
            )
        )
        best_candidates = (
            candidates.groupBy("rule_name")
            .agg(
                expr(
                    "min_by(struct(field, n_to_fill, n_completed), struct(-n_completed, -n_to_fill, field))"
                    " FILTER (WHERE field IS NOT NULL) AS best"
                ),
                expr("sum(IF(field IS NULL, n_to_fill, 0)) AS n_complete"),
            )
            .filter("best IS NOT NULL")
            .selectExpr(
                "rule_name",
                "best.*",
                "n_complete + best.n_completed AS n_complete_after",
            )
        )
        for row in best_candidates.collect():
            filled_by_rule.setdefault(row.rule_name, []).append(row.field)
            steps.append({"round_no": round_no} | row.asDict())
    schema = """
        rule_name string, round_no int, field string, n_to_fill bigint, n_completed bigint, n_complete_after bigint
    """
    return create_literal_df(scores.sparkSession, steps, schema)
