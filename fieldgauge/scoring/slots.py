"""Slots, the individual values checked for completeness, and the predicates for when they are filled or waived.

Each value that a path resolves to is one slot. A null struct, or a null or empty array of structs, counts as
one unfilled slot for each path nested under it; otherwise deleting a partially filled array would increase the score.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
)

from fieldgauge.functions import keys
from fieldgauge.scoring import free_form
from fieldgauge.scoring.nested import NestedPosition, Term


@dataclass(frozen=True)
class Waiver:
    """Excludes the slots of a document or array element whose ``trigger`` field satisfies ``condition``.

    ``condition`` is a Spark SQL predicate with ``{}`` as a placeholder for the trigger's value.
    """

    trigger: str
    condition: str

    def reaches(self, path: str) -> bool:
        scope, dot, _ = self.trigger.rpartition(".")
        return path.startswith(scope + dot)


@dataclass(frozen=True)
class Conventions:
    """Domain-specific scoring settings that are not part of the rules.

    ``key_member`` is the document's key field and ``key_column`` is its name in the output. ``profile_parts``
    derive the weight profile from the key. ``waivers`` maps exception codes to waivers; unknown codes
    have no effect. For the boolean fields in ``false_is_gap``, false is treated as missing.
    """

    key_member: str
    key_column: str
    profile_parts: tuple[Callable[[str], Column], ...] = ()
    waivers: Mapping[str, Waiver] = field(default_factory=dict)
    false_is_gap: frozenset[str] = frozenset()

    # Extra columns that ``with_profile`` adds to explain the chosen profile. They are included in the score output.
    profile_columns: ClassVar[tuple[str, ...]] = ()

    @property
    def paths(self) -> list[str]:
        """The paths that must be read regardless of what the rules select."""
        return [self.key_member, *(waiver.trigger for waiver in self.waivers.values())]

    def with_profile(self, df: DataFrame) -> DataFrame:
        """Add the ``profile`` column used to look up the weights for a row's key and ``rule_name``."""
        parts = [derive_part(self.key_column) for derive_part in self.profile_parts]
        return df.withColumn("profile", array(*parts).cast("array<string>"))


FIELD_TRIALS = Conventions(
    key_member="tptIdKey",
    key_column=keys.KEY,
    profile_parts=(keys.indication, keys.trial_type),
    waivers={
        "CROPSAFETY": Waiver("keywords", "array_contains({}, 'CROPSAFETY')"),
        "PHSES": Waiver(
            "plannedAssessments.standardEvaluationId", "startswith({}, 'PH')"
        ),
    },
    false_is_gap=frozenset({"hasName"}),
)


@dataclass(frozen=True, eq=False)
class Slots:
    """Builds SQL predicates over the slots of the documents at position ``document``."""

    document: NestedPosition
    conventions: Conventions

    def is_waivable(self, path: str, exception: str | None) -> bool:
        return self._waived(path, exception) is not None

    def slot(self, path: str, exception: str | None = None) -> Term:
        """Return a predicate that is true once for each slot not waived by ``exception``."""
        waived_sql = self._waived(path, exception)
        return Term(
            self.document.find(path).lists,
            f"({waived_sql}) IS NOT TRUE" if waived_sql else "true",
        )

    def gap(self, path: str, exception: str | None = None) -> Term:
        """Return a predicate that is true once for each unfilled slot not waived by ``exception``."""
        position = self.document.find(path)
        if position.name in self.conventions.false_is_gap and isinstance(
            position.type, BooleanType
        ):
            filled_sql = position.value
        else:
            filled_sql = _is_filled_sql(position.value, position.type)
        pass_conditions = filter(None, (filled_sql, self._waived(path, exception)))
        return Term(position.lists, f"({' OR '.join(pass_conditions)}) IS NOT TRUE")

    def _waived(self, path: str, exception: str | None) -> str | None:
        waiver = self.conventions.waivers.get(exception)
        trigger = waiver and waiver.reaches(path) and self.document.find(waiver.trigger)
        return waiver.condition.format(trigger.value) if trigger else None


def _is_filled_sql(value: str, data_type: DataType) -> str:
    """Build a SQL predicate that is true for a filled value, and false or null otherwise."""
    if isinstance(data_type, StringType):
        # ASCII whitespace sorts before '!', so the comparison short-circuits the regex for most strings.
        return rf"{value} >= '!' OR {value} RLIKE r'\S'"
    if isinstance(data_type, (DoubleType, FloatType)):
        return f"{value} != double('NaN')"
    if isinstance(data_type, ArrayType):
        return f"exists({value}, _item -> {_is_filled_sql('_item', data_type.elementType)})"
    if isinstance(data_type, MapType):
        return f"size({value}) > 0"
    if json_sql := free_form.json_text_sql(value, data_type):
        return free_form.is_filled(json_sql)
    return f"{value} IS NOT NULL"
