"""Split result records into chunks for stores with an item size limit, and reassemble them.

A record is serialized as a length-prefixed JSON metadata header, followed by each raw input and then the compressed
input. The bytes are split into parts. Each item holds its part number, the full record's digest and its own checksum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fieldgauge.frames import with_column_evaluated_once
from fieldgauge.functions.json_text import parse_json
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.sql_text import sql_let
from fieldgauge.operators.records import MAX_RECORD_BYTES

ITEM_SCHEMA = """
    tpt_id_key string, timestamp string, part int, n_parts int, record_sha256 binary, checksum binary, payload binary
"""

# Two 4-byte integers (part, n_parts) and two SHA-256 digests (record_sha256, checksum).
_FIXED_BYTES = 2 * 4 + 2 * 32
_OVERHEAD_BYTES_SQL = f"({_FIXED_BYTES}L + ifnull(octet_length({KEY}), 0) + ifnull(octet_length(timestamp), 0))"
_ITEM_METADATA_SQL = f"to_json(struct({KEY}, timestamp, part, n_parts, record_sha256))"
_CHECKSUM_SQL = f"unhex(sha2(concat(binary({_ITEM_METADATA_SQL}), payload), 256))"

_LENGTH_DIGITS = 10
_HEADER_SCHEMA = """
    struct<trial_year: int, doc_type: string, compressed_bytes: int, entries: array<struct<
        rule_name: string, version: string, score: decimal(7,4), missing_fields: array<string>, input_bytes: int>>>
"""
_RESULT_FIELDS = "e.rule_name, e.version, e.score, e.missing_fields"


def item_bytes() -> Column:
    """Return an item's total size in bytes, including metadata and payload."""
    return expr(f"{_OVERHEAD_BYTES_SQL} + octet_length(payload)")


def split_records(records: DataFrame, max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Split distinct records into items of at most ``max_bytes``. A record that fits produces a single item.

    Fails if the key and other metadata leave no space for a payload.
    """
    entry = f"IF(e IS NULL, NULL, struct({_RESULT_FIELDS}, octet_length(e.input) AS input_bytes))"
    header = f"""
        to_json(struct(
            trial_year, doc_type, length(compressed_input) AS compressed_bytes,
            transform(rule_results, e -> {entry}) AS entries))
    """
    prefixed_header = sql_let(
        "_header",
        header,
        f"concat(lpad(octet_length(_header), {_LENGTH_DIGITS}, '0'), _header)",
    )
    serialized = f"concat(binary(concat_ws('', {prefixed_header}, rule_results.input)), ifnull(compressed_input, X''))"
    size_error = f"raise_error(concat('no room for a payload in the items of ', {KEY}))"
    part = "struct(n AS part, substr(whole, (n - 1) * room + 1, room) AS payload)"
    return (
        with_column_evaluated_once(records, "whole", expr(serialized))
        .selectExpr(
            *(KEY, "timestamp", "whole"),
            f"int(IF({max_bytes} > {_OVERHEAD_BYTES_SQL}, {max_bytes} - {_OVERHEAD_BYTES_SQL}, {size_error})) AS room",
            "int(ceil(length(whole) / room)) AS n_parts",
            "unhex(sha2(whole, 256)) AS record_sha256",
        )
        .selectExpr(
            "* EXCEPT (whole, room)",
            f"inline(transform(sequence(1, n_parts), n -> {part}))",
        )
        .selectExpr(
            KEY,
            "timestamp",
            "part",
            "n_parts",
            "record_sha256",
            f"{_CHECKSUM_SQL} AS checksum",
            "payload",
        )
    )


def reassemble_records(items: DataFrame) -> DataFrame:
    """Reassemble items into one row per record, tolerating duplicate and out-of-order items.

    If all parts are present and none is corrupted, ``state`` is 'complete' and the stored record's columns are populated.
    Otherwise ``state`` is 'incomplete', and the row lists its ``missing_parts`` and ``altered_parts``. ``n_items`` and
    ``largest_item_bytes`` describe the items as they were written.
    """
    checked_items = items.withColumns(
        {
            "is_intact": expr(f"(checksum = {_CHECKSUM_SQL}) IS TRUE"),
            "n_bytes": item_bytes(),
        }
    )
    valid_parts = (
        "collect_list(struct(part, string(payload) AS text)) FILTER (WHERE is_intact)"
    )
    grouped = checked_items.groupBy(KEY, "timestamp").agg(
        expr(f"sort_array(array_distinct({valid_parts})) AS parts"),
        expr(
            "sort_array(collect_set(ifnull(part, 0)) FILTER (WHERE NOT is_intact)) AS altered_parts"
        ),
        expr("max(n_parts) FILTER (WHERE is_intact) AS n_parts"),
        expr("max(record_sha256) FILTER (WHERE is_intact) AS record_sha256"),
        expr("max(n_parts) AS n_claimed"),
        expr("max(n_bytes) AS largest_item_bytes"),
    )
    is_complete = "size(altered_parts) = 0 AND unhex(sha2(_whole, 256)) = record_sha256"
    serialized = sql_let(
        "_whole",
        "binary(array_join(parts.text, ''))",
        f"IF({is_complete}, _whole, NULL)",
    )
    return with_column_evaluated_once(
        grouped,
        "record",
        expr(sql_let("_whole", serialized, _decode_record_sql("_whole"))),
    ).selectExpr(
        *(
            KEY,
            "record.trial_year",
            "timestamp",
            "record.doc_type",
            "record.rule_results",
            "record.compressed_input",
        ),
        "IF(record IS NULL, 'incomplete', 'complete') AS state",
        "ifnull(array_except(sequence(1, n_parts), concat(parts.part, altered_parts)), array()) AS missing_parts",
        "altered_parts",
        "ifnull(n_parts, n_claimed) AS n_items",
        "largest_item_bytes",
    )


def _decode_record_sql(serialized: str) -> str:
    """Build SQL that deserializes a record's bytes into a struct."""

    def offset_after(entries: str) -> str:
        return f"aggregate({entries}, {_LENGTH_DIGITS} + _length + 1, (_at, _e) -> _at + ifnull(_e.input_bytes, 0))"

    entry_input = f"string(substr({serialized}, {offset_after('slice(_header.entries, 1, n)')}, e.input_bytes))"
    record = f"""
        struct(
            _header.trial_year,
            _header.doc_type,
            transform(_header.entries, (e, n) -> IF(e IS NULL, NULL, struct({_RESULT_FIELDS}, {entry_input} AS input)))
                AS rule_results,
            substr({serialized}, {offset_after("ifnull(_header.entries, array())")}, _header.compressed_bytes) AS compressed_input)
    """
    header = parse_json(
        f"string(substr({serialized}, {_LENGTH_DIGITS + 1}, _length))", _HEADER_SCHEMA
    )
    header_length = f"int(string(substr({serialized}, 1, {_LENGTH_DIGITS})))"
    return f"IF({serialized} IS NULL, NULL, {sql_let('_length', header_length, sql_let('_header', header, record))})"
