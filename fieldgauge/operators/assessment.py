"""Transformations from work items to result records and outcomes, shared by batch and streaming runs.

Work items have one row per key, with ``doc_type``, ``trial_year`` and the ``rule_names`` the key is
routed to. The ``timestamp`` for the result record is added before scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    map_from_entries,
    regexp_extract,
    size,
    struct,
    when,
)

from fieldgauge.frames import with_column_evaluated_once
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import SEPARATOR, join_labels
from fieldgauge.functions.sql_text import literal, sql_case
from fieldgauge.operators.catalog import (
    matching_rule_names,
    short_doc_type,
    with_catalog_entry,
)
from fieldgauge.operators.records import compress_records, explode_entries_with_inputs
from fieldgauge.operators.responses import build_envelope_reader
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.slots import Conventions
from fieldgauge.sizing import KeySet

_RECORD_HEADER_COLUMNS = (KEY, "trial_year", "timestamp", "doc_type")
_ENVELOPE_PATTERN = r'(?s)\A\{"data":(.*)\}\z'


def route_by_catalog(
    keys: KeySet, catalog: DataFrame, codes: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Route keys to rules by their document type in the catalog, preserving other columns.

    The catalog is filtered to these keys before it is shuffled.
    """
    items = with_catalog_entry(keys.frame, keys.prefilter(catalog), codes).drop(
        "n_catalog_rows"
    )
    return items.withColumn("rule_names", matching_rule_names(rules))


def route_by_declared_type(items: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Route keys to rules by every ``doc_type`` declared for them. Keys matching no rule get a null type."""
    rule_types = sorted({rule.doc_type for rule in rules})
    declared_type = short_doc_type(col("doc_type"))
    return (
        items.filter(col(KEY) != "")
        .groupBy(KEY)
        .agg(
            collect_set(when(declared_type.isin(rule_types), declared_type)).alias(
                "stated"
            )
        )
        .select(KEY, matching_rule_names(rules, "stated").alias("rule_names"))
        .withColumn("doc_type", expr(_rule_doc_type_sql("get(rule_names, 0)", rules)))
    )


def filter_routed(work_items: DataFrame) -> DataFrame:
    """Return the items that match at least one rule, with only the columns needed for their records."""
    return work_items.filter("size(rule_names) > 0").select(
        *_RECORD_HEADER_COLUMNS, "rule_names"
    )


def join_requested_work(df: DataFrame, work_items: DataFrame) -> DataFrame:
    """Join rows to ``work_items`` by key, keeping those whose ``rule_name`` was requested for that key."""
    return (
        df.join(work_items, KEY)
        .filter("array_contains(rule_names, rule_name)")
        .drop("rule_names")
    )


def extract_fetched_inputs(fetched: DataFrame) -> DataFrame:
    """Keep the successful ``fetch_documents`` rows and extract their documents as ``input`` text ``{ROOT: [...]}``."""
    return fetched.filter("outcome = 'fetched'").withColumn(
        "input", regexp_extract("body", _ENVELOPE_PATTERN, 1)
    )


def score_fetched(
    fetched: DataFrame, rules: Sequence[Rule], conventions: Conventions
) -> DataFrame:
    """Score the successful ``fetch_documents`` rows in the same way as ``score_with_inputs``."""
    reader = build_envelope_reader(rules, conventions)
    parsed = with_column_evaluated_once(
        extract_fetched_inputs(fetched), "reading", reader.marks("body")
    )
    return reader.weigh(
        parsed.selectExpr(KEY, "rule_name", "reading.summary AS marks", "input")
    )


def build_scored_entries(scored: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build a record ``entry`` for each row of ``score_with_inputs``.

    If a rule found a document but no applicable fields, its entry has only the rule name and version.
    """
    return _build_entries(
        scored,
        f"{sql_case('rule_name', {rule.name: literal(rule.version) for rule in rules})} AS version",
        "CAST(score AS decimal(7,4)) AS score",
        "IF(possible > 0, missing, NULL) AS missing_fields",
        "IF(possible > 0, input, NULL) AS input",
        "IF(possible > 0, earned, NULL) AS earned",
        "nullif(possible, 0) AS possible",
    )


def build_reply_entries(replies: DataFrame) -> DataFrame:
    """Build an ``entry`` for each external scorer call. Entries for failed calls have only the rule name."""
    return _build_entries(
        replies, "reply.*", "bigint(NULL) AS earned", "bigint(NULL) AS possible"
    )


def extract_stored_entries(records: DataFrame) -> DataFrame:
    """Explode stored records into one row per ``entry``, restoring any compressed input."""
    return _build_entries(
        explode_entries_with_inputs(records),
        "version",
        "score",
        "missing_fields",
        "input",
        "earned",
        "possible",
    )


def build_result_records(entries: DataFrame) -> DataFrame:
    """Group the entries from ``join_requested_work`` into one record per key, compressing oversized records."""
    records = (
        entries.groupBy(*_RECORD_HEADER_COLUMNS)
        .agg(expr("sort_array(collect_list(entry)) AS rule_results"))
        .withColumn("compressed_input", lit(None).cast("binary"))
    )
    return compress_records(records).selectExpr(
        "* EXCEPT (bytes_before, moved_rule)", "moved_rule IS NOT NULL AS compressed"
    )


def build_key_accounts(
    work_items: DataFrame, stored_records: DataFrame, ignored: DataFrame | None = None
) -> DataFrame:
    """Add per-rule ``outcomes`` to each work item, based on the records that were actually stored.

    ``ignored`` lists, per key, any ``rule_names`` whose entries were not produced by these work items.
    """
    entry_fields = ("rule_name", "earned", "possible", "missing_fields")
    results = stored_records.select(
        KEY,
        arrays_zip(*[f"rule_results.{field}" for field in entry_fields]).alias(
            "entries"
        ),
        "compressed",
    )
    if ignored is not None:
        filtered_entries = expr(
            "filter(entries, e -> array_contains(rule_names, e.rule_name) IS NOT TRUE)"
        )
        results = (
            results.join(ignored, KEY, "left")
            .withColumn("entries", filtered_entries)
            .drop("rule_names")
        )
    outcomes_sql = f"""
        zip_with(
            rule_names,
            transform(rule_names, name -> get(filter(entries, e -> e.rule_name = name), 0)),
            (name, e) -> struct(
                name AS rule_name,
                CASE WHEN e IS NULL THEN 'no_document' WHEN e.possible IS NULL THEN 'no_score' ELSE 'scored' END
                    AS outcome,
                e.earned,
                e.possible,
                100 * e.earned / e.possible AS score,
                array_join(e.missing_fields, '{SEPARATOR}') AS missing_fields))
    """
    return work_items.join(results, KEY, "left").selectExpr(
        "* EXCEPT (rule_names, timestamp, entries)", f"{outcomes_sql} AS outcomes"
    )


def build_reply_accounts(
    work_items: DataFrame, replies: DataFrame, stored_records: DataFrame
) -> DataFrame:
    """Add the ``outcomes`` of external scorer calls and the stored entry count (``n_entries``) to each work item."""
    call_result = struct(
        "outcome",
        "reply.version",
        "reply.score",
        join_labels("reply.missing_fields").alias("missing_fields"),
    )
    calls = replies.groupBy(KEY).agg(
        map_from_entries(collect_list(struct("rule_name", call_result))).alias("calls")
    )
    outcomes_sql = """
        transform(rule_names, name -> struct(
            name AS rule_name,
            CASE calls[name].outcome WHEN 'scored' THEN 'scored' WHEN 'failed' THEN 'no_score' ELSE 'no_document' END
                AS outcome,
            calls[name].version AS version,
            calls[name].score AS score,
            calls[name].missing_fields AS missing_fields))
    """
    entry_counts = stored_records.select(
        KEY, "compressed", size("rule_results.rule_name").alias("n_entries")
    )
    return (
        work_items.join(calls, KEY, "left")
        .join(entry_counts, KEY, "left")
        .selectExpr(
            "* EXCEPT (rule_names, timestamp, calls)", f"{outcomes_sql} AS outcomes"
        )
        .fillna({"n_entries": 0})
    )


def explode_outcomes(accounts: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Return one row per key and rule, or a single 'unrouted' row for a key that matches no rule.

    Rows for any of ``rules`` use that rule's document type, which matters when a key has several types.
    """
    extra_columns = [
        name
        for name in accounts.columns
        if name not in (KEY, "doc_type", "trial_year", "outcomes", "compressed")
    ]
    return accounts.selectExpr("*", "inline_outer(outcomes)").selectExpr(
        KEY,
        "ifnull(rule_name, 'none') AS rule_name",
        f"ifnull({_rule_doc_type_sql('rule_name', rules)}, doc_type) AS doc_type",
        "trial_year",
        "ifnull(outcome, 'unrouted') AS outcome",
        *accounts.schema["outcomes"].dataType.elementType.names[2:],
        *extra_columns,
    )


def with_fetch_outcomes(outcomes: DataFrame) -> DataFrame:
    """Add each row's ``fetch_outcome`` (null if unrouted) and whether any fetch produced a ``stored`` record for its key.

    These replace the ``ends`` column, which lists the rule_name and outcome of each of the key's fetches.
    """
    enriched = outcomes.selectExpr(
        "*",
        "get(filter(ends, e -> e.rule_name = rule_name), 0).outcome AS fetch_outcome",
        "(fetch_outcome IS NOT NULL AND array_contains(ends.outcome, 'fetched')) IS TRUE AS stored",
    )
    outcome_index = outcomes.columns.index("outcome")
    columns = [
        *outcomes.columns[:outcome_index],
        "fetch_outcome",
        *outcomes.columns[outcome_index:],
        "stored",
    ]
    return enriched.select(columns).drop("ends")


def _build_entries(df: DataFrame, *field_exprs: str) -> DataFrame:
    return df.selectExpr(
        KEY, "rule_name", f"struct(rule_name, {', '.join(field_exprs)}) AS entry"
    )


def _rule_doc_type_sql(rule_name_sql: str, rules: Sequence[Rule]) -> str:
    return sql_case(
        rule_name_sql, {rule.name: literal(rule.doc_type) for rule in rules}
    )
