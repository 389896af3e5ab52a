"""Encode each document as a compact bitmask of bigint words, with one bit set for each path that has a gap.

Only the bitmasks are shuffled when documents are aggregated, and ``bit_or`` supports partial aggregation
before the shuffle. Weights are applied afterwards, using per-field masks over the same bits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fieldgauge.functions.sql_text import sql_array, identifier
from fieldgauge.scoring.corpus import join_profiles
from fieldgauge.scoring.nested import Term, bitwise_or
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.slots import Conventions, Slots

BITS_PER_WORD = 63

_FIELDS_SCHEMA = "array<struct<field string, weight int, section string, gaps array<bigint>, kept array<bigint>>>"
_PROFILE_SCHEMA = f"total bigint, fields {_FIELDS_SCHEMA}, waivable {_FIELDS_SCHEMA}"


class BitmaskLayout:
    """Assigns a bit position to each condition the rules need. Rules that check the same slots share bits.

    In addition to its gap bits, a fully waivable field has ``kept`` bits, which flag that a slot was not waived.
    """

    def __init__(
        self, slots_by_rule: Mapping[Rule, Slots], conventions: Conventions
    ) -> None:
        self._slots_by_rule = slots_by_rule
        self._conventions = conventions
        self._positions: dict[Slots, dict[Term, int]] = defaultdict(dict)
        for rule, slots in slots_by_rule.items():
            bit_positions = self._positions[slots]
            for field, exception in rule.field_variants:
                gap_terms, unwaived_terms = self._conditions(rule, field, exception)
                for condition in gap_terms + unwaived_terms:
                    bit_positions.setdefault(condition, len(bit_positions))
        self._n_words = max(map(len, self._positions.values())) // BITS_PER_WORD + 1

    def words(self, slots: Slots) -> str:
        """Return SQL for the bitmask of each document described by ``slots``, as an array of bigints."""
        terms_by_word = [[] for _ in range(self._n_words)]
        for condition, position in self._positions[slots].items():
            word, bit = divmod(position, BITS_PER_WORD)
            terms_by_word[word].append(
                Term(condition.lists, f"IF({condition.sql}, {1 << bit}L, 0L)")
            )
        return sql_array(bitwise_or(terms) for terms in terms_by_word)

    def pooled(self) -> Column:
        """Return the aggregate expression that merges a group's ``marks`` bitmasks with bitwise OR."""
        return expr(
            sql_array(f"bit_or(marks[{word}])" for word in range(self._n_words))
        ).alias("marks")

    def weigh(
        self, bitmask_df: DataFrame, rules: Iterable[Rule], prefix: str = ""
    ) -> DataFrame:
        """Compute weighted scores from the ``marks`` column. Each row needs a key and the name of one of ``rules``.

        Adds ``earned``, ``possible``, ``score``, ``missing`` (sorted field labels) and ``counted``, an
        array of (field, weight, section, is_missing). All five column names start with ``prefix``.
        """
        has_gap = self._any_bit_of("f.gaps")
        has_slot = self._any_bit_of("f.kept")
        waived_fields = f"filter(waivable, f -> NOT {has_slot})"
        scored_fields = (
            f"filter(ifnull(fields, array()), f -> f.kept IS NULL OR {has_slot})"
        )
        field_result = f"struct(f.field, f.weight, f.section, {has_gap} AS is_missing)"
        profile_rows = [profile for rule in rules for profile in self._profiles(rule)]
        return (
            join_profiles(
                bitmask_df, self._conventions, profile_rows, _PROFILE_SCHEMA, "left"
            )
            .selectExpr(
                *map(
                    identifier,
                    dict.fromkeys(
                        [*bitmask_df.columns, *self._conventions.profile_columns]
                    ),
                ),
                f"ifnull(total - {_total_weight_sql(waived_fields)}, 0) AS {prefix}possible",
                f"transform({scored_fields}, f -> {field_result}) AS {prefix}counted",
                f"filter(ifnull(fields, array()), f -> {has_gap}) AS lost",
            )
            .selectExpr(
                "*", f"{prefix}possible - {_total_weight_sql('lost')} AS {prefix}earned"
            )
            .selectExpr(
                "* EXCEPT (lost)",
                f"try_divide(100 * {prefix}earned, {prefix}possible) AS {prefix}score",
                f"lost.field AS {prefix}missing",
            )
        )

    def _profiles(self, rule: Rule) -> Iterator[dict[str, Any]]:
        """Yield one lookup row per profile of ``rule``, containing its fields with their weights and masks."""
        masks = {}
        for variant in rule.field_variants:
            gap_terms, unwaived_terms = self._conditions(rule, *variant)
            masks[variant] = {
                "gaps": self._mask(rule, gap_terms),
                "kept": self._mask(rule, unwaived_terms) if unwaived_terms else None,
            }
        for profile, weights in rule.weights_by_profile.items():
            fields = [
                weight._asdict() | masks[weight.field, weight.exception]
                for weight in weights
            ]
            yield {
                "rule_name": rule.name,
                "profile": profile,
                "total": sum(weight.weight for weight in weights),
                "fields": fields,
                "waivable": [field for field in fields if field["kept"]],
            }

    def _conditions(
        self, rule: Rule, field: str, exception: str | None
    ) -> tuple[list[Term], list[Term]]:
        """Return a field's gap conditions and, only if all its paths are waivable, its unwaived-slot conditions."""
        slots = self._slots_by_rule[rule]
        paths = rule.leaves_by_field[field]
        gap_terms = [slots.gap(path, exception) for path in paths]
        if all(slots.is_waivable(path, exception) for path in paths):
            return gap_terms, [slots.slot(path, exception) for path in paths]
        return gap_terms, []

    def _mask(self, rule: Rule, conditions: Sequence[Term]) -> list[int]:
        bit_positions = self._positions[self._slots_by_rule[rule]]
        mask = [0] * self._n_words
        for condition in conditions:
            word, bit = divmod(bit_positions[condition], BITS_PER_WORD)
            mask[word] |= 1 << bit
        return mask

    def _any_bit_of(self, mask: str) -> str:
        return (
            "("
            + " | ".join(
                f"(marks[{word}] & {mask}[{word}])" for word in range(self._n_words)
            )
            + ") != 0"
        )


def _total_weight_sql(fields_sql: str) -> str:
    return f"aggregate({fields_sql}, 0L, (sum, f) -> sum + f.weight)"
