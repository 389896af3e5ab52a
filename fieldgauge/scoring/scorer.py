"""Weighted completeness scores.

A field is counted if it has a positive weight in the key's profile and at least one non-waived slot. Its weight
is earned if all of those slots are filled. The score is ``100 * earned / possible``, or null if no field is counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, count, expr

from fieldgauge.frames import union_all
from fieldgauge.functions.labels import SEPARATOR
from fieldgauge.functions.sql_text import sql_array, literal, sql_case
from fieldgauge.scoring.corpus import Corpus, DocumentTable, explode_by_rule
from fieldgauge.scoring.marks import BitmaskLayout
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.selection import selected_json
from fieldgauge.scoring.slots import Conventions


def score(corpus: Corpus) -> DataFrame:
    """Score each key against every rule for its root, with one scan per table and one shuffle of narrow rows.

    Columns: the key, ``root``, ``rule_name``, ``earned``, ``possible``, ``score``, ``missing`` (sorted
    labels) and ``counted``, an array of (field, weight, section, is_missing).
    """
    return score_variants(corpus, {"": corpus.rules})


def build_score_report(corpus: Corpus) -> DataFrame:
    """Return the scores as flat columns, with the missing fields joined into one string."""
    return score(corpus).select(corpus.key, "rule_name", *result_columns())


def build_profile_report(corpus: Corpus) -> DataFrame:
    """Like ``build_score_report``, plus the profile columns and an ``outcome`` of 'scored' or 'no_score'."""
    outcome = expr("IF(possible = 0, 'no_score', 'scored') AS outcome")
    profile_columns = corpus.conventions.profile_columns
    return score(corpus).select(
        corpus.key, "rule_name", *profile_columns, outcome, *result_columns()
    )


def score_table(documents_df: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Score a nested table from any domain, without profiles or waivers, and include each rule's version.

    Paths may traverse structs, arrays, maps, VARIANT and ``free_form`` JSON.
    Raises ``RuleError`` listing every rule path that is missing from the table's schema.
    """
    version = expr(
        sql_case("rule_name", {rule.name: literal(rule.version) for rule in rules})
    ).alias("version")
    scored_df = score(
        Corpus.of(documents_df, rules, Conventions(key_member=key, key_column=key))
    )
    return scored_df.select(key, "rule_name", version, *result_columns())


def result_columns() -> list[Column | str]:
    """Return the flattened result columns of a scored row."""
    return [
        "earned",
        "possible",
        "score",
        array_join("missing", SEPARATOR).alias("missing_fields"),
    ]


def score_variants(corpus: Corpus, variants: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """Score several variants of the corpus's rules in one pass, such as old and new weights.

    Each variant adds the columns of ``score``, prefixed with the variant's name.
    """
    table_slots = [(table, corpus.slots(table)) for table in corpus.tables]
    slots_by_name = {
        rule.name: slots for table, slots in table_slots for rule in table.rules
    }
    layout = BitmaskLayout(
        {
            rule: slots_by_name[rule.name]
            for rules in variants.values()
            for rule in rules
        },
        corpus.conventions,
    )
    bitmask_df = union_all(
        table.frame.select(
            corpus.document_key(), "root", expr(layout.words(slots)).alias("marks")
        )
        for table, slots in table_slots
    )
    scored_df = explode_by_rule(
        bitmask_df.groupBy(corpus.key, "root").agg(layout.pooled()), corpus.rules
    )
    for prefix, rules in variants.items():
        scored_df = layout.weigh(scored_df, rules, prefix)
    return scored_df.drop("marks")


def score_with_inputs(corpus: Corpus) -> DataFrame:
    """Return the columns of ``score``, plus the JSON that was scored as ``input``.

    The result is partitioned by key, so joining it to work items and grouping by key do not reshuffle the inputs.
    The record format requires all documents of a key in a single value. Spark fails the job if they do not fit.
    """
    table_slots = [(table, corpus.slots(table)) for table in corpus.tables]
    layout = BitmaskLayout(
        {rule: slots for table, slots in table_slots for rule in table.rules},
        corpus.conventions,
    )
    views_df = union_all(
        table.frame.select(
            corpus.document_key(),
            "root",
            expr(f"{layout.words(slots)} AS marks"),
            expr(f"{_rule_views_sql(table)} AS views"),
        ).selectExpr("* EXCEPT (views)", "inline_outer(views)")
        for table, slots in table_slots
    )
    aggregated_df = (
        views_df.filter("document IS NOT NULL")
        .repartition(corpus.key)
        .groupBy(corpus.key, "root", "rule_name")
        .agg(layout.pooled(), _aggregate_input())
    )
    return layout.weigh(aggregated_df, corpus.rules).drop("marks")


def build_rule_views(corpus: Corpus) -> DataFrame:
    """Return one row per document and rule for its root, with the selected paths as JSON in ``document``."""
    views_df = union_all(
        table.frame.select(
            corpus.document_key(), "root", expr(f"inline({_rule_views_sql(table)})")
        )
        for table in corpus.tables
    )
    return views_df.filter("document IS NOT NULL")


def build_rule_inputs(corpus: Corpus) -> DataFrame:
    """Return ``n_documents`` and the ``input`` JSON ``{ROOT: [selected documents]}`` for each key and rule."""
    grouped = build_rule_views(corpus).groupBy(corpus.key, "root", "rule_name")
    return grouped.agg(count("*").alias("n_documents"), _aggregate_input())


def _rule_views_sql(table: DocumentTable) -> str:
    """Build SQL for an array of (rule_name, document): each rule's projection of the row, null if the roots differ."""
    return sql_array(
        f"named_struct('rule_name', {literal(rule.name)},"
        f" 'document', IF(root = {literal(rule.root)}, {selected_json(table.frame.schema, rule)}, NULL))"
        for rule in table.rules
    )


def _aggregate_input() -> Column:
    """Aggregate a key's documents into one JSON string, sorted lexicographically so that reruns are byte-identical."""
    documents_sql = "array_join(sort_array(collect_list(document)), ',')"
    return expr(f"""concat('{{"', root, '":[', {documents_sql}, ']}}')""").alias(
        "input"
    )
