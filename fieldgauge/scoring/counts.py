"""Reports that need counts of slots (expected values) and gaps (missing values), not just a missing flag.

Each document is reduced to one vector of counts, and the vectors are aggregated by key before rows
are expanded by path or field.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from fieldgauge.frames import union_all, with_column_evaluated_once
from fieldgauge.functions.labels import join_labels
from fieldgauge.functions.sql_text import sql_array
from fieldgauge.scoring.corpus import (
    Corpus,
    join_profiles,
    join_rule_data,
    explode_by_rule,
)
from fieldgauge.scoring.nested import Term, count_true
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.slots import Slots


class _ConditionCounters:
    """Counts how often each condition required by the rules is true, per key and root."""

    def __init__(
        self, corpus: Corpus, get_conditions: Callable[[Slots, Rule], Iterable[Term]]
    ) -> None:
        self._corpus = corpus
        self._conditions = [
            sorted(
                {
                    term
                    for rule in table.rules
                    for term in get_conditions(corpus.slots(table), rule)
                }
            )
            for table in corpus.tables
        ]

    def rules(self) -> Iterator[tuple[Rule, Slots, dict[Term, int]]]:
        """Yield each rule with its slots and the index of each condition in the ``counts`` array."""
        for table, conditions in zip(self._corpus.tables, self._conditions):
            indices = {condition: index for index, condition in enumerate(conditions)}
            for rule in table.rules:
                yield rule, self._corpus.slots(table), indices

    def pooled(self) -> DataFrame:
        vectors_df = union_all(
            table.frame.select(
                self._corpus.document_key(),
                "root",
                expr(count_true(terms)).alias("counts"),
            )
            for table, terms in zip(self._corpus.tables, self._conditions)
        )
        vector_size = max(1, *map(len, self._conditions))
        sum_cols = [f"sum_{index}" for index in range(vector_size)]
        sum_exprs = [
            expr(f"sum(get(counts, {index})) AS {name}")
            for index, name in enumerate(sum_cols)
        ]
        wide_df = vectors_df.groupBy(self._corpus.key, "root").agg(*sum_exprs)
        return with_column_evaluated_once(
            wide_df, "counts", expr(sql_array(sum_cols))
        ).select(self._corpus.key, "root", "counts")


def path_presence(corpus: Corpus) -> DataFrame:
    """Count total and filled slots per key, rule and mapped path, ignoring weights and waivers."""

    def get_conditions(slots: Slots, rule: Rule) -> Iterator[Term]:
        for path in rule.mapped_leaves:
            yield from (slots.slot(path), slots.gap(path))

    counters = _ConditionCounters(corpus, get_conditions)
    path_rows = [
        {
            "root": rule.root,
            "rule_name": rule.name,
            "path": f"{rule.root}.{path}",
            "slots_at": indices[slots.slot(path)],
            "gaps_at": indices[slots.gap(path)],
        }
        for rule, slots, indices in counters.rules()
        for path in rule.mapped_leaves
    ]
    schema = "root string, rule_name string, path string, slots_at int, gaps_at int"
    return join_rule_data(counters.pooled(), path_rows, schema).selectExpr(
        corpus.key,
        "rule_name",
        "path",
        "counts[slots_at] AS n_slots",
        "counts[slots_at] - counts[gaps_at] AS n_filled",
    )


def count_field_slots(corpus: Corpus) -> DataFrame:
    """Return one row per key, rule and scored field, with its section, weight, ``n_slots`` and ``n_filled``."""

    def get_conditions(slots: Slots, rule: Rule) -> Iterator[Term]:
        for field, exception in rule.field_variants:
            for path in rule.leaves_by_field[field]:
                yield from (slots.slot(path, exception), slots.gap(path, exception))

    counters = _ConditionCounters(corpus, get_conditions)
    field_rows = []
    for rule, slots, indices in counters.rules():
        indices_by_variant = {
            (field, exception): {
                "slots_at": [
                    indices[slots.slot(path, exception)]
                    for path in rule.leaves_by_field[field]
                ],
                "gaps_at": [
                    indices[slots.gap(path, exception)]
                    for path in rule.leaves_by_field[field]
                ],
            }
            for field, exception in rule.field_variants
        }
        field_rows += [
            {"rule_name": rule.name}
            | weight._asdict()
            | indices_by_variant[weight.field, weight.exception]
            for weights in rule.weights_by_profile.values()
            for weight in weights
        ]
    max_paths = max((len(row["slots_at"]) for row in field_rows), default=1)

    def sum_counts_sql(indices_col: str) -> str:
        return " + ".join(
            f"ifnull(counts[get({indices_col}, {i})], 0)" for i in range(max_paths)
        )

    schema = "field string, section string, weight int, slots_at array<int>, gaps_at array<int>"
    return (
        join_profiles(
            explode_by_rule(counters.pooled(), corpus.rules),
            corpus.conventions,
            field_rows,
            schema,
        )
        .selectExpr(
            corpus.key,
            *("root", "rule_name", "field", "section", "weight"),
            f"{sum_counts_sql('slots_at')} AS n_slots",
            f"n_slots - ({sum_counts_sql('gaps_at')}) AS n_filled",
        )
        .filter("n_slots > 0")
    )


def score_with_slot_counts(corpus: Corpus) -> DataFrame:
    """Score each key and rule that has at least one scored field, with slot counts summed over those fields."""
    return (
        count_field_slots(corpus)
        .groupBy(corpus.key, "root", "rule_name")
        .agg(
            expr("sum(n_slots) AS n_slots"),
            expr("sum(n_filled) AS n_filled"),
            expr("sum(IF(n_filled = n_slots, weight, 0)) AS earned"),
            expr("sum(weight) AS possible"),
            expr("100 * earned / possible AS score"),
            join_labels(
                collect_list(expr("IF(n_filled < n_slots, field, NULL)"))
            ).alias("missing_fields"),
        )
    )


def missing_containers(corpus: Corpus) -> DataFrame:
    """Count how often each mapped array or struct is null or empty within a non-null parent."""

    def get_null_and_empty_terms(slots: Slots, path: str) -> tuple[Term, Term]:
        node = slots.document.find(path)
        parent_exists = (
            f"{node.parent.value} IS NOT NULL" if node.parent.value else "true"
        )
        is_empty = f"size({node.value}) = 0" if node.is_list else "false"
        return Term(node.lists, f"{parent_exists} AND {node.value} IS NULL"), Term(
            node.lists, is_empty
        )

    def get_conditions(slots: Slots, rule: Rule) -> Iterator[Term]:
        for path in rule.mapped_containers:
            yield from get_null_and_empty_terms(slots, path)

    counters = _ConditionCounters(corpus, get_conditions)
    container_rows = [
        {
            "root": rule.root,
            "rule_name": rule.name,
            "path": f"{rule.root}.{path}",
            "field": rule.mapping[path],
            "at": [
                indices[condition]
                for condition in get_null_and_empty_terms(slots, path)
            ],
        }
        for rule, slots, indices in counters.rules()
        for path in rule.mapped_containers
    ]
    schema = "root string, rule_name string, path string, field string, at array<int>"
    return (
        join_rule_data(counters.pooled(), container_rows, schema)
        .selectExpr(
            corpus.key,
            "rule_name",
            "path",
            "field",
            "counts[at[0]] AS n_null",
            "counts[at[1]] AS n_empty",
        )
        .filter("n_null + n_empty > 0")
    )


def prune_to_containers(rule: Rule) -> Rule:
    """Prune the selection to one leaf per mapped container, the minimum that ``missing_containers`` must read."""
    leaf_paths = (
        next(path for path in rule.selection if path.startswith(f"{container}."))
        for container in rule.mapped_containers
    )
    return replace(rule, selection=tuple(dict.fromkeys(leaf_paths)))
