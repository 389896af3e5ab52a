"""Helpers for quoting and building Spark SQL expression strings.

The scorer's expressions have hundreds of nodes. Sending one as a SQL string takes a single JVM call
instead of several per node.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql.types import ArrayType, DataType, StructType


def literal(text: str) -> str:
    """Quote ``text`` as a string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def sql_in(column: str, values: Sequence[str]) -> str:
    """Build an IN predicate that can be pushed down to the scan."""
    return (
        f"{identifier(column)} IN ({', '.join(map(literal, values))})"
        if values
        else "false"
    )


def sql_case(expr: str, branches: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that selects the branch whose key equals the string value of ``expr``."""
    if not branches:
        return default
    when_clauses = " ".join(
        f"WHEN {literal(value)} THEN {branch}" for value, branch in branches.items()
    )
    return f"CASE {expr} {when_clauses} ELSE {default} END"


def sql_let(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def type_to_ddl(data_type: DataType) -> str:
    """Render a data type as DDL with quoted field names."""
    if isinstance(data_type, ArrayType):
        return f"array<{type_to_ddl(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{identifier(field.name)}: {type_to_ddl(field.dataType)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    return data_type.simpleString()
