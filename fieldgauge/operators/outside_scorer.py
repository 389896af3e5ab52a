"""Build requests for the external scoring service and parse its replies."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fieldgauge.frames import with_column_evaluated_once
from fieldgauge.functions.json_text import (
    STRING_MARKER,
    read_json_lenient,
    read_json_strict,
    sanitize_json,
    mark_strings,
    quote_numbers,
)
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import sorted_distinct_labels
from fieldgauge.functions.sql_text import sql_let
from fieldgauge.operators.responses import (
    CALL_KEY_COLUMNS,
    build_envelope_reader,
    with_verdict,
)
from fieldgauge.scoring.corpus import join_rule_data
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.scorer import result_columns

MAPPING_PATH = "mappings/{rule}.json"
WEIGHTS_PATH = "weights/{version}.csv"


def requests(
    inputs: DataFrame, rules: Sequence[Rule], mapping_path: str, weights_path: str
) -> DataFrame:
    """Build a single-line JSON request for each row returned by ``build_rule_inputs``.

    Each request holds the selected documents and the rule's file paths. In both path templates,
    ``{rule}`` and ``{version}`` are replaced with the rule's name and version.
    """

    def build_tests_json(rule: Rule) -> str:
        placeholders = {"rule": rule.name, "version": rule.version}
        paths = {
            "attributeMapping": mapping_path.format(**placeholders),
            "weights": weights_path.format(**placeholders),
        }
        return json.dumps(
            [{rule.name: paths | {"version": rule.version}}], separators=(",", ":")
        )

    rule_rows = [
        {
            "rule_name": rule.name,
            "version": rule.version,
            "tests": build_tests_json(rule),
        }
        for rule in rules
    ]
    return join_rule_data(
        inputs, rule_rows, "rule_name string, version string, tests string"
    ).selectExpr(
        KEY,
        "rule_name",
        "version",
        "n_documents",
        """concat('{"data":', input, ',"tests":', tests, '}') AS request""",
    )


def with_reply(calls: DataFrame, keep_input: bool = False) -> DataFrame:
    """Add a ``reply`` struct with the version, score and missing fields returned for each score call's rule.

    It is null unless the response is complete and its score is a number that fits ``decimal(7,4)``. Rounding follows
    the score's decimal digits in the JSON text. The echoed input is only parsed when ``keep_input`` is set.
    """
    field_types = {
        "version": "string",
        "score": "double",
        "missing_fields": "array<string>",
    }
    if keep_input:
        field_types["input"] = "string"
    strict_result = (
        f"get({read_json_strict('body', _reply_schema(field_types))}, 0)[rule_name]"
    )
    is_safe_to_round = "abs(_result.score) < 1000 AND abs(abs(_result.score) * 10000 % 1 - 0.5) > 0.000001"
    reply = sql_let(
        "_result",
        strict_result,
        f"IF({is_safe_to_round}, {_reply_sql(field_types, '_result.score')}, {_fallback_reply_sql(field_types)})",
    )
    return with_column_evaluated_once(
        calls,
        "reply",
        expr(f"IF(service = 'score' AND http_status < 400, {reply}, NULL)"),
    )


def _fallback_reply_sql(field_types: Mapping[str, str]) -> str:
    """Build SQL for replies with a schema mismatch, or a score so close to a tie that a float could round it incorrectly.

    The score comes from a second parse that preserves the digits of numbers and marks strings, so that a string cannot
    be mistaken for a number or for the JSON it contains.
    """
    marked_json = quote_numbers(mark_strings("_readable"))
    exact_parse = read_json_lenient(
        marked_json,
        _reply_schema(
            {
                f"{STRING_MARKER}score": "string",
                f"{STRING_MARKER}missing_fields": "string",
            }
        ),
    )
    abs_score = f"abs(try_cast(_exact.`{STRING_MARKER}score` AS double))"
    score_sql = f"CASE WHEN {abs_score} < 0.00001 THEN '0' WHEN {abs_score} < 1000 THEN _exact.`{STRING_MARKER}score` END"
    reply = _reply_sql(
        field_types,
        score_sql,
        has_list=f"startswith(_exact.`{STRING_MARKER}missing_fields`, '[')",
    )
    reply = sql_let(
        "_exact", f"get({exact_parse}, 0)['{STRING_MARKER}' || rule_name]", reply
    )
    reply = sql_let(
        "_result",
        f"get({read_json_lenient('_readable', _reply_schema(field_types))}, 0)[rule_name]",
        reply,
    )
    return sql_let("_readable", sanitize_json("body"), reply)


def _reply_sql(
    field_types: Mapping[str, str], score_sql: str, has_list: str = "true"
) -> str:
    """Build SQL that returns ``_result`` with its score cast to a decimal, or null if the cast fails."""
    overrides = {
        "score": "_score",
        "missing_fields": f"IF({has_list}, _result.missing_fields, NULL)",
    }
    fields_sql = ", ".join(
        f"{overrides.get(name, f'_result.{name}')} AS {name}" for name in field_types
    )
    return sql_let(
        "_score",
        f"try_cast({score_sql} AS decimal(7,4))",
        f"IF(_score IS NULL, NULL, struct({fields_sql}))",
    )


def _reply_schema(field_types: Mapping[str, str]) -> str:
    return f"array<map<string, struct<{', '.join(f'`{name}`: {data_type}' for name, data_type in field_types.items())}>>>"


def parse_replies(calls: DataFrame) -> DataFrame:
    """Parse score calls into distinct typed rows. Rows that are not ``ok`` keep the raw body in ``rejected_body``."""
    return (
        with_reply(calls.filter("service = 'score'"))
        .select(
            *CALL_KEY_COLUMNS,
            expr("reply IS NOT NULL AS ok"),
            "reply.version",
            "reply.score",
            sorted_distinct_labels("reply.missing_fields").alias("missing_fields"),
            "http_status",
            expr("IF(reply IS NULL, body, NULL) AS rejected_body"),
        )
        .distinct()
    )


def score_responses(calls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Score each fetch response body, alongside the external ``outside_score`` for the same run, key and rule.

    Only rows with the verdict 'usable' have a meaningful score; the others keep the raw body in ``rejected_body``.
    """
    reader = build_envelope_reader(rules)
    paired_calls = (
        with_reply(with_verdict(calls, reader.marks("body")))
        .selectExpr(
            *CALL_KEY_COLUMNS,
            "verdict",
            "reading.summary",
            "reply.score",
            "IF(verdict != 'usable', body, NULL) AS rejected",
        )
        .groupBy(*CALL_KEY_COLUMNS)
        .agg(
            F.max("verdict").alias("verdict"),
            F.max("summary").alias("marks"),
            F.max("score").alias("outside_score"),
            F.max("rejected").alias("rejected_body"),
        )
        .filter("verdict IS NOT NULL")
    )
    return reader.weigh(paired_calls).select(
        *CALL_KEY_COLUMNS,
        *result_columns(),
        "outside_score",
        "verdict",
        "rejected_body",
    )
