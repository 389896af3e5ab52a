"""Links from trials, protocols and follow-up descriptions to their parent trial descriptions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, expr

from fieldgauge.frames import union_all
from fieldgauge.functions import keys
from fieldgauge.functions.keys import KEY
from fieldgauge.operators import graphs
from fieldgauge.operators.catalog import with_status, with_type_text
from fieldgauge.session import checkpoint
from fieldgauge.skew import salted_join

# Values of the catalog's field_testing_type.
TD_TYPE = "1"
TRIAL_TYPE = "3"


@dataclass(frozen=True)
class Cohort:
    """Filter for trial descriptions by key suffix, catalog year and status. None matches any suffix or year."""

    suffixes: Sequence[str] | None = None
    years: Sequence[int] | None = None
    statuses: Sequence[str] = ("0", "1")

    @property
    def only_year(self) -> int | None:
        return self.years[0] if self.years and len(set(self.years)) == 1 else None


def get_cohort_members(
    catalog: DataFrame, codes: DataFrame, cohort: Cohort
) -> DataFrame:
    """Return the cohort's keys, each with its ``status_code``."""
    return (
        _filter_cohort_rows(catalog, codes, cohort)
        .select(KEY, "status_code")
        .distinct()
    )


def get_cohort_trials(
    catalog: DataFrame, codes: DataFrame, parent_links: DataFrame, cohort: Cohort
) -> DataFrame:
    """Return the trials linked directly to a cohort member, listed once per matching parent."""
    parents = _filter_cohort_rows(catalog, codes, cohort).selectExpr(f"{KEY} AS td_key")
    links = salted_join(
        parent_links.dropna(),
        parents,
        "td_key",
        spread_by="field_testing_id",
        how="left_semi",
    )
    decoded_trials = with_status(
        with_type_text(_join_trials_to_parents(catalog, links), codes), codes
    )
    return decoded_trials.selectExpr(
        "type_text AS doc_type", "parent_td", KEY, "status"
    ).distinct()


class BackfillPlan(NamedTuple):
    """The ``counts`` per suffix and year, and the ``due_keys`` of trials whose result is missing or stale."""

    counts: DataFrame
    due_keys: DataFrame


def build_backfill_plan(
    catalog: DataFrame,
    codes: DataFrame,
    parent_links: DataFrame,
    cohort: Cohort,
    freshness: DataFrame,
) -> BackfillPlan:
    """Count parents and trials per suffix and year, and select the trials to backfill.

    ``freshness`` must contain every stored key with its ``is_stale`` flag.
    """
    group_cols = ["suffix", "field_year"]
    parents = checkpoint(
        _filter_cohort_rows(catalog, codes, cohort)
        .selectExpr(*group_cols, f"{KEY} AS td_key")
        .distinct()
    )
    links = salted_join(
        parent_links.dropna(), parents, "td_key", spread_by="field_testing_id"
    )
    trials = (
        _join_trials_to_parents(catalog.drop("field_year"), links)
        .select(*group_cols, KEY)
        .dropna()
        .distinct()
    )
    trial_freshness = checkpoint(trials.join(freshness, KEY, "left"))
    counts = (
        union_all([parents, trial_freshness])
        .groupBy(*group_cols)
        .agg(
            expr("count(td_key) AS n_parents"),
            expr(f"count({KEY}) AS n_trials"),
            expr(f"count({KEY}) - count(is_stale) AS n_never_stored"),
            expr("count_if(is_stale) AS n_stale"),
        )
    )
    return BackfillPlan(
        counts, trial_freshness.filter("is_stale IS NOT FALSE").select(KEY).distinct()
    )


def find_broken_links(catalog: DataFrame, parent_links: DataFrame) -> DataFrame:
    """Return links that do not connect a catalog row to another trial description, with the reason in ``defect``."""
    children = catalog.selectExpr("field_testing_id", KEY, "true AS child_is_known")
    parents = catalog.groupBy(col(KEY).alias("td_key")).agg(
        bool_or(col("field_testing_type").eqNullSafe(TD_TYPE)).alias("parent_is_td")
    )
    defect_sql = f"""
        CASE WHEN field_testing_id IS NULL OR td_key IS NULL THEN 'incomplete'
             WHEN child_is_known IS NULL THEN 'child_unknown'
             WHEN td_key = {KEY} THEN 'self_link'
             WHEN parent_is_td IS NULL THEN 'parent_unknown'
             WHEN NOT parent_is_td THEN 'parent_not_td' END
    """
    links = checkpoint(
        parent_links.groupBy("field_testing_id", "td_key").agg(
            count("*").alias("n_rows")
        )
    )
    with_parents = salted_join(
        links, parents, "td_key", spread_by="field_testing_id", how="left"
    )
    # Exclude null join keys: they can never match and would all be shuffled to one partition, causing skew.
    with_children = with_parents.dropna(subset="field_testing_id").join(
        children, "field_testing_id", "left"
    )
    return (
        union_all([with_children, links.filter("field_testing_id IS NULL")])
        .selectExpr(
            "field_testing_id", KEY, "td_key", f"{defect_sql} AS defect", "n_rows"
        )
        .filter("defect IS NOT NULL")
    )


def build_key_edges(catalog: DataFrame, parent_links: DataFrame) -> DataFrame:
    """Return the distinct (node, ancestor) edges between keys, excluding self-loops."""
    edges = catalog.join(parent_links, "field_testing_id").selectExpr(
        f"{KEY} AS node", "td_key AS ancestor"
    )
    return edges.filter("node != ancestor").distinct()


def find_ancestors(catalog: DataFrame, parent_links: DataFrame) -> DataFrame:
    """Return every ancestor of each key, with its distance in ``hops`` and whether it is a root (``is_origin``)."""
    return graphs.shortest_paths(
        checkpoint(build_key_edges(catalog, parent_links))
    ).withColumnRenamed("node", KEY)


def compute_family_scores(
    catalog: DataFrame, parent_links: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute the pooled score of each family (connected component of keys), identified by its smallest key."""
    components = graphs.connected_components(
        checkpoint(build_key_edges(catalog, parent_links))
    )
    combined = union_all(
        [
            catalog.filter(col(KEY).isNotNull()).selectExpr(KEY, "true AS is_node"),
            components.selectExpr(f"node AS {KEY}", "true AS is_node", "component"),
            scores.select(KEY, "earned", "possible"),
        ]
    )
    nodes = combined.groupBy(KEY).agg(
        expr("bool_or(is_node) AS is_node"),
        expr("max(component) AS component"),
        expr("ifnull(sum(earned), 0) AS key_earned"),
        expr("ifnull(sum(possible), 0) AS key_possible"),
    )
    return (
        nodes.filter("is_node")
        .groupBy(coalesce("component", KEY).alias("component"))
        .agg(
            expr(f"min({KEY}) AS family_key"),
            expr("count(*) AS n_keys"),
            expr("count_if(key_possible > 0) AS n_scored_keys"),
            expr("sum(key_earned) AS earned"),
            expr("sum(key_possible) AS possible"),
        )
        .selectExpr(
            "* EXCEPT (component)", "try_divide(100 * earned, possible) AS score"
        )
    )


def compare_parent_and_trial_scores(
    catalog: DataFrame,
    parent_links: DataFrame,
    parent_scores: DataFrame,
    trial_scores: DataFrame,
) -> DataFrame:
    """Return each parent's score alongside score statistics for its direct child trials."""
    trial_stats = (
        _join_trials_to_parents(catalog, parent_links)
        .select("parent_td", KEY)
        .dropna()
        .distinct()
        .join(trial_scores.select(KEY, "score"), KEY, "left")
        .groupBy("parent_td")
        .agg(
            expr("count(*) AS n_trials"),
            expr("count(score) AS n_scored"),
            expr("count_if(score = 100) AS n_complete"),
            expr("avg(score) AS mean_trial_score"),
            expr(
                f"min_by({KEY}, struct(score, {KEY})) FILTER (WHERE score IS NOT NULL) AS worst_trial"
            ),
        )
    )
    parents = parent_scores.selectExpr(f"{KEY} AS parent_td", "score AS parent_score")
    return trial_stats.join(parents, "parent_td", "left").select(
        *parents.columns, *trial_stats.columns[1:]
    )


def _filter_cohort_rows(
    catalog: DataFrame, codes: DataFrame, cohort: Cohort
) -> DataFrame:
    rows = catalog.filter(col("field_testing_type") == TD_TYPE).dropna(
        subset=[KEY, "field_year"]
    )
    if cohort.suffixes is not None:
        rows = rows.filter(keys.suffix().isin(*cohort.suffixes))
    if cohort.years is not None:
        rows = rows.filter(col("field_year").isin(*map(str, cohort.years)))
    rows = with_status(rows, codes).filter(col("status_code").isin(*cohort.statuses))
    return rows.withColumn("suffix", keys.suffix())


def _join_trials_to_parents(catalog: DataFrame, parent_links: DataFrame) -> DataFrame:
    trials = catalog.filter(col("field_testing_type") == TRIAL_TYPE)
    return trials.join(
        parent_links.withColumnRenamed("td_key", "parent_td"), "field_testing_id"
    )
