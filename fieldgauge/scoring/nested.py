"""SQL expressions that traverse nested arrays within a row using higher-order functions instead of ``explode``.

Each array is traversed once, regardless of how many fields are read. A null or empty array is treated as
having one null element, so everything below a missing container is evaluated exactly once, as null.

Paths can also traverse maps and free-form JSON, where the ``*`` wildcard iterates over all values like array elements.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from fieldgauge.functions.json_text import STRING_MARKER
from fieldgauge.functions.sql_text import sql_array, identifier, literal
from fieldgauge.scoring import free_form
from fieldgauge.scoring.free_form import FreeFormType

WILDCARD = "*"


@dataclass(frozen=True, eq=False)
class NestedPosition:
    """A position in a nested row.

    ``lists`` holds the SQL for each enclosing array, outermost first, and ``value`` is the SQL for the value
    within their current elements. The row itself has no ``value``, and an array element has no ``name``.
    """

    type: DataType
    value: str | None = None
    lists: tuple[str, ...] = ()
    name: str | None = None
    parent: NestedPosition | None = None

    @property
    def is_list(self) -> bool:
        return isinstance(self.type, ArrayType)

    @property
    def position(self) -> str:
        """SQL for the index in the innermost enclosing array. Only valid within ``collect_terms``."""
        return f"_i{len(self.lists)}"

    def element(self) -> NestedPosition:
        lists = (*self.lists, self.value)
        return NestedPosition(
            self.type.elementType, f"_e{len(lists)}", lists, parent=self
        )

    def member(self, name: str) -> NestedPosition | None:
        parent = self
        while parent.is_list:
            parent = parent.element()
        if json_sql := free_form.json_text_sql(parent.value, parent.type):
            objects_type = ArrayType(MapType(StringType(), FreeFormType()))
            return NestedPosition(
                objects_type,
                free_form.object_maps_sql(json_sql),
                parent.lists,
                parent=parent,
            ).member(name)
        if isinstance(parent.type, MapType):
            return parent._map_member(name)
        if not isinstance(parent.type, StructType) or name not in parent.type.names:
            return None
        value = (
            identifier(name)
            if parent.value is None
            else f"{parent.value}.{identifier(name)}"
        )
        return NestedPosition(
            parent.type[name].dataType, value, parent.lists, name, parent
        )

    def _map_member(self, name: str) -> NestedPosition:
        key_type = self.type.keyType.simpleString()
        value_type = self.type.valueType
        if name == WILDCARD:
            return NestedPosition(
                ArrayType(value_type),
                f"map_values({self.value})",
                self.lists,
                name,
                self,
            ).element()
        key = literal(
            STRING_MARKER + name if isinstance(value_type, FreeFormType) else name
        )
        return NestedPosition(
            value_type,
            f"try_element_at({self.value}, try_cast({key} AS {key_type}))",
            self.lists,
            name,
            self,
        )

    def find(self, path: str) -> NestedPosition | None:
        """Resolve a dotted path. A path segment applied to an array applies to each of its elements."""
        node = self
        for name in path.split("."):
            node = node and node.member(name)
        return node


class Term(NamedTuple):
    """A SQL expression evaluated for each element of the innermost array in ``lists``, or once if there is none."""

    lists: tuple[str, ...]
    sql: str


def bitwise_or(terms: Sequence[Term]) -> str:
    """Return SQL for the bitwise OR of all values of the given bigint terms."""
    return _fold_terms(
        sorted(terms),
        combine=lambda own, inner: f"({' | '.join(own + inner) or '0L'})",
        loop=lambda array_sql, depth, body, _: f"aggregate({array_sql}, 0L, (_a{depth}, _e{depth}) -> _a{depth} | {body})",
    )


def count_true(conditions: Sequence[Term]) -> str:
    """Return SQL for an array that counts how often each condition is true, in sorted term order."""
    return _fold_terms(
        [
            Term(lists, f"IF({condition}, 1, 0)")
            for lists, condition in sorted(conditions)
        ],
        combine=_concat_sql,
        loop=lambda array_sql, depth, body, n_terms: (
            f"aggregate({array_sql}, array_repeat(0, {n_terms}),"
            f" (_a{depth}, _e{depth}) -> zip_with(_a{depth}, {body}, (_x, _y) -> _x + _y))"
        ),
    )


def collect_terms(terms: Sequence[Term]) -> str:
    """Return SQL that collects all values of the given terms into one array. The terms must have the same type."""
    return _fold_terms(
        sorted(terms),
        combine=_concat_sql,
        loop=lambda array_sql, depth, body, _: f"flatten(transform({array_sql}, (_e{depth}, _i{depth}) -> {body}))",
    )


def _concat_sql(own: list[str], inner: list[str]) -> str:
    parts = [sql_array(own), *inner] if own or not inner else inner
    return parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"


def _fold_terms(
    terms: Sequence[Term],
    combine: Callable[[list[str], list[str]], str],
    loop: Callable[[str, int, str, int], str],
    depth: int = 0,
) -> str:
    """Recursively combine the terms at ``depth`` with one loop per nested array. ``terms`` must be sorted."""
    own = [term.sql for term in terms if len(term.lists) == depth]
    inner = []
    for array_sql, group in groupby(
        terms[len(own) :], key=lambda term: term.lists[depth]
    ):
        nested_terms = list(group)
        body = _fold_terms(nested_terms, combine, loop, depth + 1)
        inner.append(
            loop(
                f"IF(size({array_sql}) > 0, {array_sql}, array(NULL))",
                depth + 1,
                body,
                len(nested_terms),
            )
        )
    return combine(own, inner)
