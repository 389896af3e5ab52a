"""Support for rule paths that traverse schemaless JSON.

A free-form value is JSON text that is parsed lazily, one level at a time and only along the requested paths. Its first
character identifies its type: ``{`` for an object, ``[`` for an array, ``STRING_MARKER`` for a string, and anything
else for a number or boolean. Nested arrays are flattened first, which does not affect the slots. The scorer reads
VARIANT values the same way, but free-form JSON has no size or depth limit and may contain duplicate keys, in which
case the last value is used.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from fieldgauge.functions.json_text import (
    STRING_MARKER,
    parse_json,
    read_json_strict,
    sanitize_json,
    flatten_nested_arrays,
    mark_strings,
)
from fieldgauge.functions.sql_text import sql_let, literal

_MEMBER = "free_form_json"
_NESTED_LIST_PATTERN = literal(r"[\[,]\s*+\[")
_BLANK_PATTERN = literal(rf"\A{STRING_MARKER}\s*\z")


class FreeFormType(DataType):
    """Marker type that the scorer assigns to the JSON text of a free-form value."""


def free_form(json_sql: str) -> str:
    """Return SQL that wraps JSON text in a struct the scorer can traverse. The struct holds null for malformed JSON."""
    fast_path = f"IF(_marked RLIKE {_NESTED_LIST_PATTERN}, NULL, {read_json_strict('_marked', 'string')})"
    parse_sanitized = sql_let(
        "_tame", sanitize_json("_flat"), read_json_strict("_tame", "string")
    )
    fallback = sql_let("_flat", flatten_nested_arrays("_marked"), parse_sanitized)
    parsed = (
        f"ifnull({fast_path}, IF({sanitize_json('_marked')} IS NULL, NULL, {fallback}))"
    )
    return f"named_struct('{_MEMBER}', {sql_let('_marked', mark_strings(json_sql), parsed)})"


def json_text_sql(value_sql: str, data_type: DataType) -> str | None:
    """Return SQL for the JSON text of a free-form or VARIANT value, or None for any other type."""
    if isinstance(data_type, VariantType):
        return f"{free_form(f'to_json({value_sql})')}.{_MEMBER}"
    if isinstance(data_type, StructType) and data_type.fields == [
        StructField(_MEMBER, StringType())
    ]:
        return f"{value_sql}.{_MEMBER}"
    return value_sql if isinstance(data_type, FreeFormType) else None


def object_maps_sql(json_sql: str) -> str:
    """Return SQL for an array with one entry per element: a map of marked keys to values, or null for a non-object."""
    is_last_occurrence = "(_entry, _place) -> NOT array_contains(slice(map_keys(_map), _place + 2, size(_map)), _entry.key)"
    has_unique_keys = "size(array_distinct(map_keys(_map))) = size(_map)"
    deduplicated = f"IF({has_unique_keys}, _map, map_from_entries(filter(map_entries(_map), {is_last_occurrence})))"
    object_map = sql_let(
        "_map", parse_json("_thing", "map<string, string>"), deduplicated
    )
    return f"transform({_elements_sql(json_sql)}, _thing -> IF(startswith(_thing, '{{'), {object_map}, NULL))"


def is_filled(json_sql: str) -> str:
    """Return SQL that is true unless the value is null, blank, an empty object, or an array with no filled element."""
    return f"exists({_elements_sql(json_sql)}, _thing -> _thing != '{{}}' AND _thing NOT RLIKE {_BLANK_PATTERN})"


def _elements_sql(json_sql: str) -> str:
    """Return SQL for the elements of a JSON array (one null if empty), wrapping any other value in an array."""
    elements = (
        f"IF(_value = '[]', array(NULL), {parse_json('_value', 'array<string>')})"
    )
    return sql_let(
        "_value", json_sql, f"IF(startswith(_value, '['), {elements}, array(_value))"
    )
