"""Document tables and the rules that apply to them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from fieldgauge.frames import create_literal_df
from fieldgauge.functions.sql_text import sql_array, identifier, literal, sql_case
from fieldgauge.scoring.nested import NestedPosition
from fieldgauge.scoring.rules import Rule, RuleError
from fieldgauge.scoring.selection import require_paths
from fieldgauge.scoring.slots import FIELD_TRIALS, Conventions, Slots

Rows = Sequence[Mapping[str, Any]]


@dataclass(frozen=True)
class DocumentTable:
    """A table with one document per row, whose ``root`` column determines which of ``rules`` apply."""

    frame: DataFrame
    rules: Sequence[Rule]

    def __post_init__(self) -> None:
        require_paths(self.frame.schema, self.rules)


@dataclass(frozen=True)
class Corpus:
    """The complete input to the scorer. Documents with the same key and root are aggregated and scored together."""

    tables: Sequence[DocumentTable]
    conventions: Conventions = FIELD_TRIALS

    def __post_init__(self) -> None:
        if not self.rules:
            raise RuleError("there are no rules to apply")

    @classmethod
    def of(
        cls, documents_df: DataFrame, rules: Sequence[Rule], conventions: Conventions
    ) -> Corpus:
        """Build a corpus from a single DataFrame with any nested schema. All rules must have the same root."""
        roots = {rule.root for rule in rules}
        if len(roots) != 1:
            raise RuleError(f"expected the rules of one root, got {sorted(roots)}")
        if "root" in {path.split(".")[0] for rule in rules for path in rule.selection}:
            raise RuleError(
                "the column name 'root' is reserved; rename it before scoring"
            )
        return cls(
            [DocumentTable(documents_df.withColumn("root", lit(roots.pop())), rules)],
            conventions,
        )

    @property
    def rules(self) -> list[Rule]:
        return [rule for table in self.tables for rule in table.rules]

    @property
    def key(self) -> str:
        """The name of the key column in results."""
        return self.conventions.key_column

    def document_key(self) -> Column:
        return col(identifier(self.conventions.key_member)).alias(self.key)

    def slots(self, table: DocumentTable) -> Slots:
        return Slots(NestedPosition(table.frame.schema), self.conventions)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Corpus:
        """Apply ``func``, such as a filter or a semi join, to every table."""
        return replace(
            self,
            tables=[replace(table, frame=func(table.frame)) for table in self.tables],
        )


def explode_by_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Explode each row into one row per rule for its ``root``, adding a ``rule_name`` column."""
    rule_names_by_root = {
        root: sql_array(literal(rule.name) for rule in rules if rule.root == root)
        for root in sorted({rule.root for rule in rules})
    }
    return df.selectExpr(
        "*", f"explode({sql_case('root', rule_names_by_root)}) AS rule_name"
    )


def join_rule_data(
    df: DataFrame, rows: Rows, schema: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join ``rows`` to ``df``, using their common columns as the join keys.

    The rows are safe to broadcast because they derive from the rules, whose size is validated on load.
    """
    lookup_df = create_literal_df(df.sparkSession, rows, schema)
    return df.join(
        broadcast(lookup_df),
        [name for name in lookup_df.columns if name in df.columns],
        how,
    )


def join_profiles(
    df: DataFrame, conventions: Conventions, rows: Rows, schema: str, how: str = "inner"
) -> DataFrame:
    """Add each key's ``profile``, then apply ``join_rule_data`` to rows keyed by ``rule_name`` and ``profile``."""
    profiled_df = conventions.with_profile(df)
    return join_rule_data(
        profiled_df, rows, f"rule_name string, profile array<string>, {schema}", how
    )
