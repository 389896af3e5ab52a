"""Prune documents and their schemas to the paths that a rule selects."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from fieldgauge.functions.sql_text import literal
from fieldgauge.scoring.nested import NestedPosition
from fieldgauge.scoring.rules import Rule, RuleError


def find_unknown_paths(
    schema: StructType, rules: Iterable[Rule]
) -> list[tuple[str, str]]:
    """Return a (rule name, path) pair for each selected path that is missing from ``schema``."""
    document = NestedPosition(schema)
    return [
        (rule.name, path)
        for rule in rules
        for path in rule.selection
        if not document.find(path)
    ]


def require_paths(schema: StructType, rules: Iterable[Rule]) -> None:
    """Raise ``RuleError`` if any selected paths are missing from ``schema``, listing all of them."""
    unknown_paths = find_unknown_paths(schema, rules)
    if unknown_paths:
        raise RuleError(
            "paths not in the schema: "
            + ", ".join(f"{path} ({name})" for name, path in unknown_paths)
        )


def prune_type(data_type: DataType, paths: Sequence[str]) -> DataType:
    """Prune ``data_type`` to the fields in ``paths`` and their ancestors.

    Spark does not prune nested fields that are accessed inside a lambda, so scans use this type as their read schema.
    """
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(
            prune_type(data_type.elementType, paths), data_type.containsNull
        )
    if not isinstance(data_type, StructType):
        return data_type
    subpaths_by_field = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field[name].append(subpath)
    return StructType(
        [
            StructField(
                field.name,
                prune_type(field.dataType, subpaths_by_field[field.name]),
                field.nullable,
            )
            for field in data_type
            if field.name in subpaths_by_field
        ]
    )


def selected_struct(schema: StructType, rule: Rule) -> str:
    """Build SQL that projects the row to a struct of only the rule's selected paths, replacing NaN with null."""
    return _prune_value_sql(NestedPosition(schema), prune_type(schema, rule.selection))


def selected_json(schema: StructType, rule: Rule) -> str:
    """Build SQL that serializes the rule's selection to JSON, including null fields."""
    return f"to_json({selected_struct(schema, rule)}, map('ignoreNullFields', 'false'))"


def _prune_value_sql(position: NestedPosition, target_type: DataType) -> str:
    """Build SQL that prunes a value to ``target_type``, rebuilding only changed containers and preserving nulls."""
    if isinstance(target_type, (DoubleType, FloatType)):
        return f"nanvl({position.value}, NULL)"
    if isinstance(target_type, ArrayType):
        element = position.element()
        element_sql = _prune_value_sql(element, target_type.elementType)
        return (
            position.value
            if element_sql == element.value
            else f"transform({position.value}, {element.value} -> {element_sql})"
        )
    if not isinstance(target_type, StructType):
        return position.value
    sql_by_field = {
        name: _prune_value_sql(position.member(name), target_type[name].dataType)
        for name in target_type.names
    }
    struct_sql = (
        "named_struct("
        + ", ".join(f"{literal(name)}, {sql}" for name, sql in sql_by_field.items())
        + ")"
    )
    if position.value is None:
        return struct_sql
    is_unchanged = sql_by_field == {
        name: position.member(name).value for name in position.type.names
    }
    return (
        position.value
        if is_unchanged
        else f"IF({position.value} IS NULL, NULL, {struct_sql})"
    )
