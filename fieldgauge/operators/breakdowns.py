"""Per-document score breakdowns and what-if comparisons under alternative scoring settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_join,
    expr,
    inline_outer,
    row_number,
)

from fieldgauge.functions.labels import SEPARATOR
from fieldgauge.scoring.corpus import Corpus
from fieldgauge.scoring.counts import count_field_slots
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.scorer import score, score_variants


def field_credits(corpus: Corpus) -> DataFrame:
    """Return every applicable field per key and rule, with a ``credit`` of 1 if all its slots are filled."""
    return count_field_slots(corpus).selectExpr(
        "* EXCEPT (root)", "int(n_filled = n_slots) AS credit"
    )


def score_sections(corpus: Corpus) -> DataFrame:
    """Score each section of the form, flagging the one that loses the most points as ``weakest``."""
    # Including root in the grouping lets the aggregation and the window reuse the scorer's partitioning.
    group_columns = (corpus.key, "root", "rule_name")
    sections = (
        score(corpus)
        .select(*group_columns, inline_outer("counted"))
        .filter("field IS NOT NULL")
        .groupBy(*group_columns, "section")
        .agg(
            expr("count(*) AS n_fields"),
            expr("sum(IF(is_missing, 0, weight)) AS earned"),
            expr("sum(weight) AS possible"),
        )
    )
    points_lost = expr("possible - earned")
    rank = row_number().over(
        Window.partitionBy(*group_columns).orderBy(points_lost.desc(), "section")
    )
    return sections.withColumns(
        {
            "score": expr("100 * earned / possible"),
            "weakest": (rank == 1) & (points_lost > 0),
        }
    ).drop("root")


def compare_fill_policies(corpus: Corpus) -> DataFrame:
    """Compute scores under three fill policies: all slots required, proportional credit, and any one slot required."""
    return (
        count_field_slots(corpus)
        .groupBy(corpus.key, "root", "rule_name")
        .agg(
            expr("sum(weight) AS possible"),
            expr("count_if(n_filled > 0 AND n_filled < n_slots) AS n_partial"),
            expr(
                "100 * sum(IF(n_filled = n_slots, weight, 0)) / sum(weight) AS score_all"
            ),
            expr(
                "100 * sum(weight * n_filled / n_slots) / sum(weight) AS score_fraction"
            ),
            expr("100 * sum(IF(n_filled > 0, weight, 0)) / sum(weight) AS score_any"),
        )
        .drop("root")
    )


def compute_waiver_effects(corpus: Corpus) -> DataFrame:
    """Return the results that would change if exception codes were ignored.

    ``waived_fields`` lists fields that exception codes exclude from scoring. ``rescued_fields`` lists
    fields that count as complete because their only unfilled slots are waived.
    """
    strict_rules = [rule.without_exceptions() for rule in corpus.rules]
    variant_scores = score_variants(corpus, {"": corpus.rules, "strict_": strict_rules})
    waived_fields = array_except("strict_counted.field", "counted.field")
    return variant_scores.filter(
        "earned != strict_earned OR possible != strict_possible"
    ).select(
        corpus.key,
        *(
            "rule_name",
            "earned",
            "possible",
            "score",
            "strict_earned",
            "strict_possible",
            "strict_score",
        ),
        array_join(waived_fields, SEPARATOR).alias("waived_fields"),
        _format_label_difference(
            array_except("strict_missing", waived_fields), "missing"
        ).alias("rescued_fields"),
    )


def compute_version_impact(corpus: Corpus, proposed_rules: Sequence[Rule]) -> DataFrame:
    """Compare each result under the corpus's current rules with its result under ``proposed_rules``."""
    effect_sql = """
        CASE WHEN old_score IS NULL OR new_score IS NULL THEN 'unscored'
             WHEN new_earned * old_possible > old_earned * new_possible THEN 'up'
             WHEN new_earned * old_possible < old_earned * new_possible THEN 'down'
             ELSE 'same' END
    """
    return score_variants(
        corpus, {"old_": corpus.rules, "new_": proposed_rules}
    ).select(
        corpus.key,
        *("rule_name", "old_possible", "new_possible", "old_score", "new_score"),
        expr(effect_sql).alias("effect"),
        _format_label_difference("old_missing", "new_missing").alias(
            "no_longer_missing"
        ),
        _format_label_difference("new_missing", "old_missing").alias("newly_missing"),
    )


def _format_label_difference(
    labels: Column | str, excluded_labels: Column | str
) -> Column:
    return array_join(array_except(labels, excluded_labels), SEPARATOR)
