"""Operations on result records: one record per key and timestamp, with an entry for each rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    nullifzero,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from fieldgauge.frames import with_column_evaluated_once
from fieldgauge.functions.compression import deflate, inflate
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import join_labels
from fieldgauge.functions.sql_text import sql_case
from fieldgauge.functions.timestamps import parse_record_timestamp
from fieldgauge.scoring.free_form import free_form
from fieldgauge.scoring.raw import RawDocumentReader
from fieldgauge.scoring.rules import TD_STATUS_0, TD_STATUS_1, TRIAL, Rule
from fieldgauge.scoring.scorer import result_columns
from fieldgauge.sizing import KeySet
from fieldgauge.sources.schemas import DOCUMENT_SCHEMA_BY_ROOT

# The record size limit of key-value stores, the placeholder that replaces a compressed input, and the
# rule priority used to choose which input to compress.
MAX_RECORD_BYTES = 400 * 1024
PLACEHOLDER = "{}"
COMPRESSION_PRIORITY = (TRIAL, TD_STATUS_0, TD_STATUS_1)


def lowest_score() -> Column:
    return array_min("rule_results.score").alias("lowest_score")


def input_bytes() -> Column:
    return expr(
        "aggregate(rule_results, 0L, (total, e) -> total + ifnull(octet_length(e.input), 0))"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by key and timestamp."""
    return records.dropDuplicates([KEY, "timestamp"])


def current(records: DataFrame) -> DataFrame:
    """Return the latest record per key and year, treating a null year as a separate group."""
    return get_latest_records(records, "trial_year")


def get_latest_records(records: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest record per key and any additional ``partition_cols``."""
    window = Window.partitionBy(KEY, *partition_cols).orderBy(
        parse_record_timestamp().desc()
    )
    return (
        records.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def get_top_records(records: DataFrame, n_records: int) -> DataFrame:
    """Return the top ``n_records`` per key by descending year and timestamp, with the rank in ``place``.

    Spark also applies the limit before the shuffle, so keys with a long history stay cheap.
    """
    window = Window.partitionBy(KEY).orderBy(
        desc_nulls_last("trial_year"), parse_record_timestamp().desc()
    )
    candidates = deduplicate_records(records) if n_records > 1 else records
    return candidates.withColumn("place", row_number().over(window)).filter(
        col("place") <= n_records
    )


def get_top_record_summaries(records: DataFrame, n_records: int) -> DataFrame:
    """Like ``get_top_records``, but first reduce each record to its rule names, lowest score and compression flag."""
    summaries = records.select(
        *(KEY, "trial_year", "timestamp", "doc_type"),
        join_labels("rule_results.rule_name").alias("rule_names"),
        lowest_score(),
        col("compressed_input").isNotNull().alias("compressed"),
    )
    return get_top_records(summaries, n_records).select(
        KEY, "place", *summaries.columns[1:]
    )


def look_up_entries(
    records: DataFrame, key_set: KeySet, n_records: int = 1
) -> DataFrame:
    """Return the entries of the top records for ``key_set``, with inputs decompressed.

    Callers should prefilter ``records`` by the same keys.
    """
    return explode_entries_with_inputs(
        get_top_records(records, n_records).join(key_set.for_join(), KEY)
    )


def with_document_counts(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``n_documents``, the length of the root array in an entry's input; null if unparseable or empty."""
    parsed_input = RawDocumentReader(rules, DOCUMENT_SCHEMA_BY_ROOT).count("input")
    with_counts = with_column_evaluated_once(
        entries, "n_documents", parsed_input["n_documents"].cast("long")
    )
    return with_counts.withColumn("n_documents", nullifzero("n_documents"))


def explode_entries_with_inputs(records: DataFrame) -> DataFrame:
    """Explode records to one row per entry. Where ``was_compressed``, ``input`` is decompressed, or null if corrupt."""
    return (
        records.withColumn("_restored", inflate(col("compressed_input")))
        .selectExpr("* EXCEPT (rule_results)", "inline(rule_results)")
        .withColumn(
            "was_compressed",
            expr(f"input <=> '{PLACEHOLDER}' AND compressed_input IS NOT NULL"),
        )
        .withColumn("input", expr("IF(was_compressed, _restored, input)"))
        .drop("_restored", "compressed_input")
    )


def compress_records(
    records: DataFrame, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Compress one input of each oversized record into ``compressed_input``, unless that column is already set.

    Adds ``bytes_before`` and ``moved_rule``, which is null for unchanged records.
    """
    with_selected_input = records.withColumn("bytes_before", input_bytes()).withColumn(
        "_moved",
        expr(
            f"IF(bytes_before > {max_bytes} AND compressed_input IS NULL, {_input_to_compress_sql()}, NULL)"
        ),
    )
    return with_selected_input.withColumns(
        {
            "rule_results": _replace_entry_input("_moved.rule_name", lit(PLACEHOLDER)),
            "compressed_input": coalesce(
                "compressed_input", deflate(col("_moved.input"))
            ),
            "moved_rule": col("_moved.rule_name"),
        }
    ).drop("_moved")


def compress_store(records: DataFrame, max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Deduplicate records and compress the oversized ones. Only those few rows are sent to Python workers."""
    deduped = deduplicate_records(records)
    should_compress = (input_bytes() > max_bytes) & col("compressed_input").isNull()
    return deduped.filter(~should_compress).unionByName(
        compress_records(deduped.filter(should_compress), max_bytes).select(
            *records.columns
        )
    )


def build_compression_report(
    before: DataFrame, after: DataFrame, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Report how ``compress_store`` changed each record, based on the compressed data it actually wrote."""
    is_compressed = col("compressed_input").isNotNull()
    join_keys = [KEY, "timestamp"]
    newly_compressed = (
        after.filter(is_compressed)
        .select(
            *join_keys,
            expr(f"{_input_to_compress_sql()}.rule_name AS moved_rule"),
            "compressed_input",
        )
        .join(before.filter(is_compressed).select(join_keys), join_keys, "left_anti")
        .withColumn("text", inflate(col("compressed_input")))
        .selectExpr(
            *join_keys,
            "moved_rule",
            "sha2(text, 256) AS moved_sha256",
            "octet_length(text) AS n_moved",
        )
    )
    sizes = after.select(*join_keys, input_bytes().alias("bytes_after"))
    return sizes.join(newly_compressed, join_keys, "left").selectExpr(
        *join_keys,
        "int(moved_rule IS NOT NULL) AS flag",
        *("moved_rule", "moved_sha256"),
        f"bytes_after + ifnull(n_moved - {len(PLACEHOLDER)}, 0) AS bytes_before",
        "bytes_after",
        f"bytes_after > {max_bytes} AS still_oversize",
    )


def decompress_records(records: DataFrame) -> DataFrame:
    """Reverse ``compress_records``. Records that cannot be decompressed are left unchanged.

    Adds ``restored_rule``, ``restored_input`` and a ``state``: 'restored', 'damaged', 'no_entry' if no
    entry holds the placeholder, or null for a record that was never compressed.
    """
    placeholder_rule_sql = (
        f"array_min(filter(rule_results, e -> e.input = '{PLACEHOLDER}').rule_name)"
    )
    with_state = records.withColumn(
        "_text", inflate(col("compressed_input"))
    ).selectExpr(
        "* EXCEPT (_text)",
        f"{placeholder_rule_sql} AS restored_rule",
        """CASE WHEN compressed_input IS NULL THEN NULL
                WHEN restored_rule IS NULL THEN 'no_entry'
                WHEN _text IS NULL THEN 'damaged'
                ELSE 'restored' END AS state""",
        "IF(state = 'restored', _text, NULL) AS restored_input",
    )
    return with_state.withColumns(
        {
            "rule_results": _replace_entry_input(
                "restored_rule", coalesce("restored_input", lit(PLACEHOLDER))
            ),
            "compressed_input": expr("IF(state = 'restored', NULL, compressed_input)"),
        }
    )


def build_decompression_report(decompressed: DataFrame) -> DataFrame:
    """Report the outcome of ``decompress_records`` per compressed record, with the restored input's size and hash."""
    return decompressed.filter("state IS NOT NULL").selectExpr(
        KEY,
        "timestamp",
        "restored_rule AS rule_name",
        "state",
        "bigint(octet_length(restored_input)) AS input_bytes",
        "sha2(restored_input, 256) AS input_sha256",
    )


def rescore(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Recompute each entry's score from its stored input using the current rules."""
    reader = RawDocumentReader(rules, DOCUMENT_SCHEMA_BY_ROOT)
    parsed_entries = (
        with_column_evaluated_once(
            explode_entries_with_inputs(records), "reading", reader.marks("input")
        )
        .selectExpr(
            KEY,
            "timestamp",
            "rule_name",
            "score AS stored_score",
            "(reading.n_documents > 0) IS TRUE AS has_input",
            "reading.summary AS marks",
        )
        .distinct()
    )
    state_sql = "CASE WHEN NOT has_input THEN 'no_input' WHEN possible = 0 THEN 'no_score' ELSE 'scored' END"
    scored = reader.weigh(parsed_entries).select(
        KEY,
        "timestamp",
        "rule_name",
        expr(state_sql).alias("state"),
        "stored_score",
        *result_columns(),
    )
    score_cols = ("earned", "possible", "score", "missing_fields")
    return scored.withColumns(
        {name: expr(f"IF(state = 'scored', {name}, NULL)") for name in score_cols}
    )


def inputs_digest() -> Column:
    """Return the SHA-256 of a record's decompressed inputs, concatenated in rule name order."""
    was_compressed = col("compressed_input").isNotNull()
    inputs = zip_with(
        sort_array(arrays_zip("rule_results.rule_name", "rule_results.input")),
        array_repeat(inflate(col("compressed_input")), size("rule_results")),
        lambda entry, decompressed: when(
            was_compressed & (entry.input == PLACEHOLDER), decompressed
        ).otherwise(entry.input),
    )
    return sha2(array_join(inputs, ""), 256)


def as_free_form(records: DataFrame) -> DataFrame:
    """Return each distinct record's ``identity`` and ``results``, a map from rule name to score and free-form input."""
    entry_sql = f"struct(e.rule_name, struct(e.score, {free_form('e.input')} AS input))"
    results = expr(f"map_from_entries(transform(rule_results, e -> {entry_sql}))")
    parsed = with_column_evaluated_once(
        deduplicate_records(records), "results", results
    )
    return parsed.select(struct(KEY, "timestamp").alias("identity"), "results")


def _input_to_compress_sql() -> str:
    """Build SQL for the ``rule_name`` and ``input`` of the entry with the highest compression priority."""
    rank_sql = sql_case(
        "e.rule_name",
        {name: str(i) for i, name in enumerate(COMPRESSION_PRIORITY)},
        str(len(COMPRESSION_PRIORITY)),
    )
    ranked_entry_sql = f"e -> struct({rank_sql} AS rank, e.rule_name, e.input)"
    return f"array_min(transform(filter(rule_results, e -> e.input IS NOT NULL), {ranked_entry_sql}))"


def _replace_entry_input(rule_name_col: str, new_input: Column) -> Column:
    """Return ``rule_results`` with ``new_input`` set on the entry whose rule name matches ``rule_name_col``."""
    return transform(
        "rule_results",
        lambda entry: when(
            entry.rule_name == col(rule_name_col), entry.withField("input", new_input)
        ).otherwise(entry),
    )
