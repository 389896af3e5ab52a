"""Aggregate reports across documents, built from the output of ``scorer.score``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, desc, expr, row_number, when

from fieldgauge.functions import keys
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import SEPARATOR, normalize_label
from fieldgauge.scoring.rules import TD_STATUS_0, TD_STATUS_1
from fieldgauge.session import checkpoint


def build_completeness_rollup(scores: DataFrame) -> DataFrame:
    """Aggregate completeness per rule by indication, year and country, labeling subtotals '(all)'.

    The cube expands its input eightfold, so per-key rows are first pre-aggregated to the finest grain.
    """
    dimensions = {
        "indication": keys.indication(),
        "key_year": keys.year_digits(),
        "country": keys.country(),
    }
    pre_aggregated = (
        scores.withColumns(dimensions)
        .groupBy("rule_name", *dimensions)
        .agg(
            expr("count(*) AS keys"),
            expr("count(score) AS scored"),
            expr("count_if(score = 100) AS complete"),
            expr("sum(score) AS score"),
            expr("sum(earned) AS earned"),
            expr("sum(possible) AS possible"),
        )
    )
    return (
        pre_aggregated.cube("rule_name", *dimensions)
        .agg(
            expr("sum(keys) AS n_keys"),
            expr("sum(scored) AS n_scored"),
            expr("sum(complete) AS n_complete"),
            expr("try_divide(sum(score), sum(scored)) AS mean_score"),
            expr("try_divide(100 * sum(earned), sum(possible)) AS pooled_score"),
        )
        .filter("rule_name IS NOT NULL")
        .fillna("(all)", list(dimensions))
    )


def rank_fields_by_points_lost(scores: DataFrame) -> DataFrame:
    """Rank each rule's fields by total points lost across all keys."""
    field_stats = (
        scores.selectExpr(
            "rule_name", "size(missing) AS n_gaps", "inline_outer(counted)"
        )
        .filter("field IS NOT NULL")
        .groupBy("rule_name", "field")
        .agg(
            expr("count(*) AS n_keys"),
            expr("count_if(is_missing) AS n_missing"),
            expr("count_if(is_missing) / count(*) AS missing_share"),
            expr("sum(IF(is_missing, weight, 0)) AS lost_weight"),
            expr("count_if(is_missing AND n_gaps = 1) AS n_only_gap"),
        )
    )
    rank_window = Window.partitionBy("rule_name").orderBy(desc("lost_weight"), "field")
    return field_stats.withColumn("place", row_number().over(rank_window))


def find_least_complete_documents(
    scores: DataFrame, n_documents: int = 10
) -> DataFrame:
    """Return the least complete keys per rule and country, along with the country's mean score."""
    group_columns = ["rule_name", "country"]
    scored = checkpoint(
        scores.select(
            "rule_name", keys.country().alias("country"), KEY, "score", "missing"
        )
    )
    country_means = scored.groupBy(group_columns).agg(
        avg("score").alias("country_mean")
    )
    return (
        scored.filter("score < 100")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(group_columns).orderBy("score", KEY)),
        )
        .filter(col("place") <= n_documents)
        .join(country_means, group_columns)
        .select(
            *group_columns,
            "place",
            KEY,
            "score",
            array_join("missing", SEPARATOR).alias("missing_fields"),
            "country_mean",
        )
    )


def compute_status_readiness(scores: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the highest status each trial description qualifies for and the fields blocking the next one."""

    def value_for_rule(rule_name: str, column: str) -> Column:
        return F.max(when(col("rule_name") == rule_name, col(column)))

    pivoted_scores = scores.groupBy(KEY, "root").agg(
        value_for_rule(TD_STATUS_0, "score").alias("score_0"),
        value_for_rule(TD_STATUS_1, "score").alias("score_1"),
        value_for_rule(TD_STATUS_0, "missing").alias("missing_0"),
        value_for_rule(TD_STATUS_1, "missing").alias("missing_1"),
    )
    return pivoted_scores.join(statuses, KEY, "left").selectExpr(
        *(KEY, "status_code", "score_0", "score_1"),
        """CASE WHEN score_0 IS NULL OR score_1 IS NULL THEN 'unscored'
                WHEN score_0 < 100 THEN 'none'
                WHEN score_1 < 100 THEN 'status_0'
                ELSE 'status_1' END AS readiness""",
        f"""array_join(CASE readiness WHEN 'unscored' THEN NULL WHEN 'none' THEN missing_0 ELSE missing_1 END,
                       '{SEPARATOR}') AS blocking_fields""",
    )


def extract_responsible_sites(plans: DataFrame) -> DataFrame:
    """Return the distinct responsible sites listed in the documents for each key and root."""
    return (
        plans.selectExpr(
            f"tptIdKey AS {KEY}", "root", "explode(trialResponsibles.siteName) AS site"
        )
        .withColumn("site", normalize_label(col("site")))
        .filter("site != ''")
        .distinct()
    )


def build_site_scorecard(scores: DataFrame, sites: DataFrame) -> DataFrame:
    """Return document completeness and the most frequently missing field per site and rule."""
    # A null field is appended as a sentinel for the key itself, so one pass counts both keys and missing fields.
    field_stats = (
        scores.join(sites, [KEY, "root"], "left")
        .selectExpr(
            "ifnull(site, '(none)') AS site",
            "rule_name",
            "score",
            "explode(missing || array(NULL)) AS field",
        )
        .groupBy("site", "rule_name", "field")
        .agg(
            expr("count(score) AS n"),
            expr("count_if(score = 100) AS complete"),
            expr("avg(score) AS mean"),
        )
    )
    return (
        field_stats.groupBy("site", "rule_name")
        .agg(
            expr("max(n) FILTER (WHERE field IS NULL) AS n_keys"),
            expr("max(complete) FILTER (WHERE field IS NULL) AS n_complete"),
            expr("max(mean) FILTER (WHERE field IS NULL) AS mean_score"),
            expr(
                "min_by(field, struct(-n, field)) FILTER (WHERE field IS NOT NULL) AS top_gap"
            ),
            expr("max(IF(field IS NULL, 0, n)) AS top_gap_keys"),
        )
        .filter("n_keys > 0")
    )
