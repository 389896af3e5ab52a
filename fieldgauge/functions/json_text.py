"""Strict parsing of JSON text that may be truncated, contain trailing garbage or not match the schema."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from fieldgauge.functions.sql_text import identifier, sql_let, literal, type_to_ddl

_NO_LIMIT = "'2147483647'"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit',"
    f" 'maxStringLen', {_NO_LIMIT}, 'maxNumLen', {_NO_LIMIT}, 'maxNestingDepth', {_NO_LIMIT})"
)
_CAST_FROM_STRING_TYPES = (IntegralType, FloatType, DoubleType, BooleanType)
_CONTAINER_TYPES = (StructType, ArrayType, MapType)

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
STRING_MARKER = "#"

# The parser rejects field names longer than 50,000 UTF-16 code units, and cannot return a value nested over 1,000 levels
# deep as text. Neither limit is configurable in Spark.
MAX_NAME_CHARACTERS = 20_000
MAX_DEPTH = 1000
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'


def parse_json(json_sql: str, data_type: str) -> str:
    """Return SQL that parses well-formed JSON of any size and depth."""
    return f"from_json({json_sql}, {literal(data_type)}, {_STRICT_JSON_OPTIONS})"


def mark_strings(json_sql: str) -> str:
    """Return SQL that prefixes field names and strings with ``STRING_MARKER`` to distinguish them from other types."""
    return _regexp_replace(
        json_sql, rf'\G([^"]*+")({STRING_PATTERN[1:]})', f"$1{STRING_MARKER}$2"
    )


def quote_numbers(json_sql: str) -> str:
    """Return SQL that converts the numbers in well-formed JSON to strings, preserving full precision."""
    return _regexp_replace(
        json_sql, rf'\G((?:{STRING_PATTERN}|[^"\d-]++)*+)([-\d][-+.\deE]*+)', '$1"$2"'
    )


def flatten_nested_arrays(json_sql: str) -> str:
    """Return SQL that replaces each array within an array of well-formed JSON with its elements, or null if empty."""

    def match_outside_strings(pattern: str) -> str:
        return rf'\G((?:{STRING_PATTERN}|(?!{pattern})[^"])*+)(?:{pattern})'

    inner_bracket = rf"(?<=[\[,])\s*+\[|\](?=\s*+(?:\]|,(?!\s*+{STRING_PATTERN}\s*+:)))"
    return _regexp_replace(
        _regexp_replace(json_sql, match_outside_strings(r"\[\s*+\]"), "$1[null]"),
        match_outside_strings(inner_bracket),
        "$1",
    )


def sanitize_json(json_sql: str) -> str:
    """Return SQL that rewrites JSON to fit the parser's limits, or yields null if it is not one complete JSON value.

    Field names are truncated to ``MAX_NAME_CHARACTERS`` and containers at ``MAX_DEPTH`` are emptied. No schema reaches
    either limit.
    """

    def valid_json_or_else(name: str, value_sql: str, otherwise: str) -> str:
        return sql_let(
            name,
            value_sql,
            f"IF({read_json_strict(name, 'string')} IS NULL, {otherwise}, {name})",
        )

    syntax_check = read_json_strict("""concat('{"any":', _named, '}')""", "struct<>")
    depth_limited = f"IF({syntax_check} IS NULL, NULL, {valid_json_or_else('_shallow', _limit_nesting_depth('_named'), 'NULL')})"
    return valid_json_or_else("_named", _truncate_field_names(json_sql), depth_limited)


def read_json(json_sql: str, data_type: str) -> str:
    """Return SQL that parses the column ``json_sql`` as ``data_type``.

    The result is null unless the text is exactly one complete JSON value of the expected top-level type. This check does
    not depend on field types, size or depth, or on duplicate field names. A value of the wrong type becomes null without
    affecting other values.

    The fast path, a single typed parse, handles nearly every row. It cannot distinguish a type mismatch from a syntax
    error, so a rejected row gets a syntax-only check and is then parsed one array level at a time.
    """
    fallback_sql = sql_let(
        "_readable", sanitize_json(json_sql), read_json_lenient("_readable", data_type)
    )
    return read_json_strict(json_sql, data_type, otherwise=fallback_sql)


def read_json_lenient(json_sql: str, data_type: str) -> str:
    """Return SQL that parses the output of ``sanitize_json``, with null for each value of the wrong type."""
    return _parse_typed_value(json_sql, DataType.fromDDL(data_type), 0)


def read_json_strict(json_sql: str, data_type: str, otherwise: str = "NULL") -> str:
    """Like ``read_json``, but any parser error yields ``otherwise``.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped in an
    object and followed by a sentinel field named after the text's hash. It is valid only if the sentinel comes next.
    """
    sentinel = f"string(xxhash64({json_sql}))"
    wrapped = f"""concat('{{"whole":{{"value":', {json_sql}, ',"', {sentinel}, '":null}}}}')"""
    value_sql = f"IF(size(_read.whole) = 2 AND map_contains_key(_read.whole, {sentinel}), _read.whole['value'], NULL)"
    parsed = parse_json(wrapped, f"whole map<string, {data_type}>, misfit string")
    return sql_let(
        "_read", parsed, f"IF(_read.misfit IS NULL, {value_sql}, {otherwise})"
    )


def _truncate_field_names(json_sql: str) -> str:
    """Return SQL that truncates overlong field names, preserving values and any syntax errors."""
    prefix = f"{_STRING_CHAR_PATTERN}{{0,{MAX_NAME_CHARACTERS}}}+"
    remainder = f"{_STRING_CHAR_PATTERN}*+"
    truncated = _regexp_replace(
        json_sql,
        rf'\G([^"]*+"{prefix})(?:{remainder}(?="\s*+:)|({remainder}))"',
        '$1$2"',
    )
    return f"IF(octet_length({json_sql}) > {2 * MAX_NAME_CHARACTERS}, {truncated}, {json_sql})"


def _limit_nesting_depth(json_sql: str) -> str:
    """Return SQL that empties containers at ``MAX_DEPTH``.

    The text is tokenized at brackets, and each token's depth is a prefix sum computed by recursive doubling.
    """
    token_pattern = literal(rf'[\[\]{{}}]|(?:{STRING_PATTERN}|[^"\[\]{{}}]++)++')
    is_open = "int(_piece IN ('[', '{'))"
    is_close = "int(_piece IN (']', '}'))"
    doubling_step = "transform(_sums, (_sum, _at) -> _sum + ifnull(get(_sums, _at - shiftleft(1, _power)), 0))"
    depth_deltas = f"transform(_pieces, _piece -> {is_open} - {is_close})"
    depths = f"aggregate(sequence(0, int(log2(size(_pieces)))), {depth_deltas}, (_sums, _power) -> {doubling_step})"
    pruned = f"array_join(filter(_pieces, (_piece, _at) -> _depths[_at] - {is_open} < {MAX_DEPTH}), '')"
    return sql_let(
        "_pieces",
        f"regexp_extract_all({json_sql}, {token_pattern}, 0)",
        sql_let("_depths", depths, pruned),
    )


def _regexp_replace(text_sql: str, pattern: str, replacement: str) -> str:
    """Return a ``regexp_replace`` SQL call.

    Every pattern is possessive and anchored to the end of its previous match, so it runs in linear time without recursion.
    """
    return f"regexp_replace({text_sql}, {literal(pattern)}, {literal(replacement)})"


def _parse_typed_value(json_sql: str, data_type: DataType, depth: int) -> str:
    """Return SQL that converts a well-formed JSON fragment to ``data_type``."""
    if isinstance(data_type, StringType):
        return json_sql
    if isinstance(data_type, _CAST_FROM_STRING_TYPES):
        type_ddl = type_to_ddl(data_type)
        return f"ifnull(try_cast({json_sql} AS {type_ddl}), try_cast(try_cast({json_sql} AS double) AS {type_ddl}))"
    shallow_var = f"_outline{depth}"
    marked_var = f"_marked{depth}"
    value_sql = _resolve_shallow_value(shallow_var, marked_var, data_type, depth + 1)
    if array_schema := _container_array_schema(data_type):
        value_sql = sql_let(
            marked_var, _parse_fragment(mark_strings(json_sql), array_schema), value_sql
        )
    return sql_let(
        shallow_var, _parse_fragment(json_sql, _shallow_schema(data_type)), value_sql
    )


def _parse_fragment(json_sql: str, data_type: DataType) -> str:
    return (
        parse_json(
            f"""concat('{{"value":', {json_sql}, '}}')""",
            f"value {type_to_ddl(data_type)}",
        )
        + ".value"
    )


def _shallow_schema(data_type: DataType) -> DataType:
    """Return the schema with numbers, booleans, array elements and map values typed as strings.

    The parser fails to recover from a type mismatch only inside an array.
    """
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _shallow_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    if isinstance(data_type, MapType):
        return MapType(StringType(), StringType())
    return StringType() if isinstance(data_type, _CAST_FROM_STRING_TYPES) else data_type


def _container_array_schema(data_type: DataType) -> DataType | None:
    """Return the shallow schema pruned to arrays of containers, with marked field names, or None if there are none."""
    if isinstance(data_type, StructType):
        field_types = {
            STRING_MARKER + field.name: _container_array_schema(field.dataType)
            for field in data_type
        }
        return (
            StructType(
                [
                    StructField(name, field_type)
                    for name, field_type in field_types.items()
                    if field_type
                ]
            )
            or None
        )
    is_container_array = isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _CONTAINER_TYPES
    )
    return ArrayType(StringType()) if is_container_array else None


def _resolve_shallow_value(
    shallow_sql: str, marked_sql: str, data_type: DataType, depth: int
) -> str:
    """Return SQL that converts a shallow-parsed value to ``data_type``.

    After a shallow parse, a string containing JSON looks the same as that JSON. Only ``marked_sql`` distinguishes them.
    """
    element_var = f"_text{depth}"
    index_var = f"_place{depth}"
    if _shallow_schema(data_type) == data_type:
        return shallow_sql
    if isinstance(data_type, ArrayType):
        element_sql = _parse_typed_value(element_var, data_type.elementType, depth)
        if _container_array_schema(data_type):
            element_sql = f"IF(startswith(get({marked_sql}, {index_var}), {literal(STRING_MARKER)}), NULL, {element_sql})"
        return (
            f"transform({shallow_sql}, ({element_var}, {index_var}) -> {element_sql})"
        )
    if isinstance(data_type, MapType):
        return f"transform_values({shallow_sql}, (_name, {element_var}) -> {_parse_typed_value(element_var, data_type.valueType, depth)})"
    if not isinstance(data_type, StructType):
        return _parse_typed_value(shallow_sql, data_type, depth)
    struct_args = []
    for field in data_type:
        shallow_field = f"{shallow_sql}.{identifier(field.name)}"
        marked_field = f"{marked_sql}.{identifier(STRING_MARKER + field.name)}"
        struct_args.append(
            f"{literal(field.name)}, {_resolve_shallow_value(shallow_field, marked_field, field.dataType, depth)}"
        )
    return f"IF({shallow_sql} IS NULL, NULL, named_struct({', '.join(struct_args)}))"
