"""Validate and parse raw responses from the document service.

Repeated call log rows are duplicates. They are dropped after their bodies have been summarised, so
bodies are shuffled only when they are part of the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    count,
    count_distinct,
    explode,
    expr,
    when,
)

from fieldgauge.frames import with_column_evaluated_once
from fieldgauge.functions.json_text import STRING_PATTERN, parse_json
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import join_labels
from fieldgauge.functions.sql_text import sql_array, sql_let, literal, sql_case
from fieldgauge.operators.sequences import with_previous
from fieldgauge.scoring.raw import RawDocumentReader
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.slots import FIELD_TRIALS, Conventions
from fieldgauge.sources.schemas import DOCUMENT_SCHEMA_BY_ROOT

CALL_KEY_COLUMNS = ("run_id", KEY, "rule_name")

_VERDICT_SQL = """
    CASE WHEN service != 'fetch' THEN NULL
         WHEN http_status IS NULL OR body IS NULL THEN 'no_answer'
         WHEN http_status >= 400 THEN 'http_error'
         WHEN reading IS NULL THEN 'malformed'
         WHEN NOT reading.is_wrapped THEN 'no_data'
         WHEN reading.n_documents IS NULL THEN 'no_root'
         WHEN reading.n_documents = 0 THEN 'empty'
         ELSE 'usable' END
"""


def build_envelope_reader(
    rules: Sequence[Rule], conventions: Conventions = FIELD_TRIALS
) -> RawDocumentReader:
    """Build a reader for response bodies of the form ``{"data": {ROOT: [documents]}}``."""
    return RawDocumentReader(rules, DOCUMENT_SCHEMA_BY_ROOT, "data", conventions)


def with_verdict(calls: DataFrame, parsed_body: Column) -> DataFrame:
    """Add the ``reading`` and ``verdict`` columns, which are populated only for fetch calls.

    ``parsed_body`` is an expression over ``body`` from a ``build_envelope_reader`` reader.
    """
    is_successful_fetch = expr("service = 'fetch' AND http_status < 400")
    return with_column_evaluated_once(
        calls, "reading", when(is_successful_fetch, parsed_body)
    ).withColumn("verdict", expr(_VERDICT_SQL))


def fetches(calls: DataFrame) -> DataFrame:
    return calls.filter("service = 'fetch'")


def triage(calls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per fetch with its verdict, size and raw body."""
    return with_verdict(
        fetches(calls).dropDuplicates(CALL_KEY_COLUMNS),
        build_envelope_reader(rules).count("body"),
    ).selectExpr(
        *CALL_KEY_COLUMNS,
        "verdict",
        "IF(verdict = 'usable', reading.n_documents, 0) AS n_documents",
        "bigint(octet_length(body)) AS body_bytes",
        "started_at",
        "http_status",
        "body",
    )


def detect_schema_drift(calls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Find the outermost fields in usable responses that their rule does not select.

    A regex filters out bodies with no unexpected fields. Only the rest are parsed, once per call.
    """
    match_sql_by_rule = {
        rule.name: f"body RLIKE {literal(_expected_body_pattern(rule))}"
        for rule in rules
    }
    candidates = (
        fetches(calls)
        .filter(f"http_status < 400 AND NOT {sql_case('rule_name', match_sql_by_rule)}")
        .dropDuplicates(CALL_KEY_COLUMNS)
    )
    usable = with_verdict(
        candidates, build_envelope_reader(rules).count("body")
    ).filter("verdict = 'usable'")
    return (
        usable.select(
            *CALL_KEY_COLUMNS,
            "started_at",
            explode(_unexpected_paths(rules)).alias("path"),
        )
        .groupBy("rule_name", "path")
        .agg(
            count("*").alias("n_calls"),
            count_distinct(KEY).alias("n_keys"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )


def _expected_body_pattern(rule: Rule) -> str:
    """Build a regex matching JSON that contains only envelope and selected fields, each at its expected path.

    All quantifiers are possessive, so matching runs in linear time without growing the stack.
    """
    non_field_pattern = r'[^"{}]++|"(?:[^"\\]++|\\.)*+"(?!\s*+:)'

    def build_value_pattern(paths: list[list[str]]) -> str:
        names = sorted({path[0] for path in paths if path})
        field_patterns = (
            rf'"\Q{name}\E"\s*+:'
            + build_value_pattern([path[1:] for path in paths if path[:1] == [name]])
            for name in names
        )
        return rf"(?:{non_field_pattern}|\{{\s*+(?:{'|'.join(field_patterns)})*+\}})*+"

    return (
        r"\A"
        + build_value_pattern(
            [["data", rule.root, *path.split(".")] for path in rule.selection]
        )
        + r"\z"
    )


def _unexpected_paths(rules: Sequence[Rule]) -> Column:
    """Collect unexpected field paths by scanning the braces and field names in ``body``.

    A scan is needed because no schema can describe fields of unknown name, type and depth. Its state holds a stack
    of ``open`` object paths, innermost first, and the ``path`` of the current field. Outside the expected fields it
    only tracks the nesting depth, in ``astray``. Every occurrence of a duplicate field name is checked.
    """
    root_sql = sql_case("rule_name", {rule.name: literal(rule.root) for rule in rules})
    paths_by_rule = {
        rule.name: [
            f"{rule.root}.{path}" for path in (*rule.containers, *rule.selection)
        ]
        for rule in rules
    }
    expected_paths_sql = sql_case(
        "rule_name",
        {
            name: sql_array(map(literal, sorted(paths)))
            for name, paths in paths_by_rule.items()
        },
    )

    def build_state(
        stack: str = "s.open",
        path: str = "s.path",
        skip_depth: str = "s.astray",
        found: str = "s.found",
    ) -> str:
        return f"named_struct('open', {stack}, 'path', {path}, 'astray', {skip_depth}, 'found', {found})"

    on_document_field_sql = sql_let(
        "path",
        "concat(s.open[0], '.', name)",
        f"IF(array_contains({expected_paths_sql}, path), {build_state(path='path')},"
        f" {build_state(path='NULL', found='array_union(s.found, array(path))')})",
    )
    on_field_name_sql = f"""
        CASE size(s.open) WHEN 1 THEN {build_state(path="IF(name = 'data', name, NULL)")}
                          WHEN 2 THEN {build_state(path=f"IF(name = {root_sql}, name, NULL)")}
                          ELSE {on_document_field_sql} END
    """
    field_name_sql = (
        parse_json("concat('[', rtrim(':', token), ']')", "array<string>") + "[0]"
    )
    transition_sql = f"""
        CASE WHEN token = '{{' AND s.path IS NULL THEN {build_state(skip_depth="s.astray + 1")}
             WHEN token = '{{' THEN {build_state(stack="array_prepend(s.open, s.path)")}
             WHEN token = '}}' AND s.astray > 0 THEN {build_state(skip_depth="s.astray - 1")}
             WHEN token = '}}' THEN {build_state(stack="slice(s.open, 2, size(s.open))", path="s.open[0]")}
             WHEN s.astray > 0 OR NOT endswith(token, ':') THEN s
             ELSE {sql_let("name", field_name_sql, on_field_name_sql)} END
    """
    token_pattern = literal(rf"[{{}}]|{STRING_PATTERN}(?:\s*+:)?")
    empty_array = "CAST(array() AS array<string>)"
    initial_state = build_state(empty_array, "''", "0", empty_array)
    return expr(
        f"aggregate(regexp_extract_all(body, {token_pattern}, 0), {initial_state}, (s, token) -> {transition_sql}).found"
    )


def detect_fetch_changes(calls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compare each usable fetch with the previous one for the same key and rule.

    Bodies are compared by SHA-256 hash to avoid sorting or shuffling them.
    """
    usable = (
        with_verdict(fetches(calls), build_envelope_reader(rules).gap_paths("body"))
        .filter("verdict = 'usable'")
        .selectExpr(
            *CALL_KEY_COLUMNS,
            "started_at",
            "sha2(body, 256) AS digest",
            "reading.summary AS gaps",
        )
        .distinct()
    )
    return (
        with_previous(usable, [KEY, "rule_name"], ["started_at", "run_id"])
        .filter("previous IS NOT NULL")
        .select(
            *CALL_KEY_COLUMNS,
            expr("previous.run_id AS previous_run_id"),
            expr("digest = previous.digest AS same_body"),
            join_labels(array_except("previous.gaps", "gaps")).alias("completed_paths"),
            join_labels(array_except("gaps", "previous.gaps")).alias("broken_paths"),
        )
    )
