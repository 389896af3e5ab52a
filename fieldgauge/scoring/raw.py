"""Score documents stored as raw JSON strings, using the rule named in each row.

Each string is parsed with a schema pruned to its rule's selection and summarized within the row, so parsed
documents are neither exploded nor shuffled. The summary aggregates all elements of the root array.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructType

from fieldgauge.functions.json_text import read_json
from fieldgauge.functions.sql_text import (
    sql_array,
    identifier,
    sql_let,
    literal,
    sql_case,
    type_to_ddl,
)
from fieldgauge.scoring.marks import BitmaskLayout
from fieldgauge.scoring.nested import NestedPosition, count_true
from fieldgauge.scoring.rules import Rule, RuleError
from fieldgauge.scoring.selection import require_paths, prune_type
from fieldgauge.scoring.slots import FIELD_TRIALS, Conventions, Slots


class RawDocumentReader:
    """Parses a JSON string column of the form ``{ROOT: [documents]}``, optionally nested under ``wrapper``.

    Each parse result is a struct of ``is_wrapped`` (the object enclosing the root exists), ``n_documents``
    (null if there is no array under the root) and a ``summary``. The result is null if the string is not
    a single complete JSON object.
    """

    def __init__(
        self,
        rules: Sequence[Rule],
        schema_by_root: Mapping[str, str],
        wrapper: str | None = None,
        conventions: Conventions = FIELD_TRIALS,
    ) -> None:
        self._rules = rules
        self._schema_by_root = schema_by_root
        self._wrapper = wrapper
        self._conventions = conventions

    def count(self, json_column: str) -> Column:
        """Return a parse result with no summary, counting the documents without parsing their fields."""
        roots = {rule.name: identifier(rule.root) for rule in self._rules}
        json_type, parent_sql = self._envelope(
            ", ".join(f"{root}: array<struct<>>" for root in sorted({*roots.values()}))
        )
        size_sql = sql_case(
            "rule_name",
            {name: f"array_size({parent_sql}.{root})" for name, root in roots.items()},
            "int(NULL)",
        )
        result_sql = (
            f"struct({parent_sql} IS NOT NULL AS is_wrapped, {size_sql} AS n_documents)"
        )
        return expr(
            sql_let(
                "_json",
                read_json(json_column, json_type),
                f"IF(_json IS NULL, NULL, {result_sql})",
            )
        )

    def marks(self, json_column: str) -> Column:
        """Return a parse result whose summary is the bitmask that ``weigh`` expects."""
        return self._read(
            json_column, lambda rule: self._marks.words(self._slots[rule])
        )

    def gap_paths(self, json_column: str) -> Column:
        """Return a parse result whose summary lists the mapped paths that have missing values."""

        def build_gap_paths_sql(rule: Rule) -> str:
            path_by_gap = {
                self._slots[rule].gap(path): f"{rule.root}.{path}"
                for path in rule.mapped_leaves
            }
            paths_sql = sql_array(
                literal(path_by_gap[gap]) for gap in sorted(path_by_gap)
            )
            return f"array_compact(zip_with({paths_sql}, {count_true(list(path_by_gap))}, (_p, _n) -> IF(_n > 0, _p, NULL)))"

        return self._read(json_column, build_gap_paths_sql)

    def documents(self, json_column: str) -> Column:
        """Return the parsed documents as a ``documents_type`` struct, populated only for the row's rule."""
        struct_fields = []
        for rule in self._rules:
            json_type, parent_sql = self._envelope(
                f"{identifier(rule.root)}: {self._declared_type(rule)}"
            )
            documents_sql = sql_let(
                "_json",
                read_json(json_column, json_type),
                f"{parent_sql}.{identifier(rule.root)}",
            )
            struct_fields.append(
                f"{literal(rule.name)}, IF(rule_name = {literal(rule.name)}, {documents_sql}, NULL)"
            )
        return expr(f"named_struct({', '.join(struct_fields)})")

    @property
    def documents_type(self) -> str:
        """DDL for a struct with one field per rule, each an array of documents pruned to that rule's selection."""
        return f"struct<{', '.join(f'{identifier(rule.name)}: {self._declared_type(rule)}' for rule in self._rules)}>"

    def weigh(self, bitmask_df: DataFrame) -> DataFrame:
        """Score rows that have a key, a ``rule_name`` and a ``marks`` bitmask."""
        return self._marks.weigh(bitmask_df, self._rules).drop("marks")

    @cached_property
    def _slots(self) -> dict[Rule, Slots]:
        slots_by_rule = {}
        for rule in self._rules:
            if rule.root not in self._schema_by_root:
                raise RuleError(
                    f"{rule.name}: no schema is declared for the root {rule.root}"
                )
            schema = StructType.fromDDL(self._schema_by_root[rule.root])
            require_paths(schema, [rule])
            documents = NestedPosition(
                ArrayType(prune_type(schema, rule.selection)), "_documents"
            )
            slots_by_rule[rule] = Slots(documents.element(), self._conventions)
        return slots_by_rule

    @cached_property
    def _marks(self) -> BitmaskLayout:
        return BitmaskLayout(self._slots, self._conventions)

    def _declared_type(self, rule: Rule) -> str:
        return type_to_ddl(ArrayType(self._slots[rule].document.type))

    def _envelope(self, fields_ddl: str) -> tuple[str, str]:
        """Return the DDL of the full JSON payload and the SQL for the object in it that contains ``fields_ddl``."""
        if not self._wrapper:
            return f"struct<{fields_ddl}>", "_json"
        return (
            f"struct<{identifier(self._wrapper)}: struct<{fields_ddl}>>",
            f"_json.{identifier(self._wrapper)}",
        )

    def _read(
        self, json_column: str, build_summary_sql: Callable[[Rule], str]
    ) -> Column:
        def build_parse_sql(rule: Rule | None) -> str:
            json_type, parent_sql = self._envelope(
                f"{identifier(rule.root)}: {self._declared_type(rule)}" if rule else ""
            )
            documents_sql = (
                f"{parent_sql}.{identifier(rule.root)}"
                if rule
                else "CAST(NULL AS array<int>)"
            )
            result_sql = (
                f"struct({parent_sql} IS NOT NULL AS is_wrapped,"
                f" array_size(_documents) AS n_documents, {build_summary_sql(rule) if rule else 'NULL'} AS summary)"
            )
            body_sql = f"IF(_json IS NULL, NULL, {sql_let('_documents', documents_sql, result_sql)})"
            return sql_let("_json", read_json(json_column, json_type), body_sql)

        return expr(
            sql_case(
                "rule_name",
                {rule.name: build_parse_sql(rule) for rule in self._rules},
                build_parse_sql(None),
            )
        )
