"""Tests for the client's response parsing. All response bodies, valid or corrupt, are synthetic."""

import json
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from fieldgauge.functions.json_text import read_json
from fieldgauge.jobs.runs import Run
from fieldgauge.operators import responses
from fieldgauge.scoring.rules import PROTOCOL
from fieldgauge.sources import schemas
from fieldgauge.sources.answers import extract_documents
from fieldgauge.sources.document_service import fetch_documents
from fieldgauge.sources.remote import Limits
from tests.builders import at, call, frame, make_plan_document
from tests.comparing import collect_tuples
from tests.services import make_catalog_tables

ROOT = schemas.PROTOCOL_ROOT
DEEPLY_NESTED_JSON = '{"y":[' * 30_000 + "{}" + "]}" * 30_000
FAST_LIMITS = Limits(requests_per_second=1000, n_connections=2, first_backoff_seconds=0)

json_scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
names = st.sampled_from(["k", ""]) | st.text(max_size=3)
values = st.recursive(
    json_scalars,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(names, children, max_size=3),
)


def parse_with_json_loads(body: str) -> list | None:
    try:
        docs = json.loads(body)["data"]["r"]
    except (ValueError, LookupError, TypeError):
        return None
    if not isinstance(docs, list):
        return None
    keys = [doc.get("k") if isinstance(doc, dict) else None for doc in docs]
    return [
        (key if isinstance(key, str) else None, doc) for key, doc in zip(keys, docs)
    ]


def parse_with_extractor(body: str) -> list | None:
    extracted = extract_documents(body, ("data", "r"), "k")
    return extracted and [(key, json.loads(text)) for key, text in extracted]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(values, max_size=4),
    values,
    st.sampled_from([None, 1]),
    st.booleans(),
    st.data(),
)
def test_extractor_matches_json_loads_on_valid_and_corrupted_bodies(
    docs, extra_value, indent, ensure_ascii, data
):
    body = json.dumps(
        {"a": extra_value, "data": {"r": docs, "z": extra_value}},
        indent=indent,
        ensure_ascii=ensure_ascii,
    )
    assert parse_with_extractor(body) == parse_with_json_loads(body) is not None
    drop_index = data.draw(st.integers(0, len(body) - 1))
    corrupted_body = body[:drop_index] + body[drop_index + 1 :]
    assert parse_with_extractor(corrupted_body) == parse_with_json_loads(corrupted_body)


def test_extractor_preserves_literals_and_strips_whitespace_between_tokens():
    body = '{"data": {"r": [\n {"k": "a b", "n": [1.10, 1e999, -0], "\\u007a" : "\\" , "},\n 7 ]}}\n'
    minified = '{"k":"a b","n":[1.10,1e999,-0],"\\u007a":"\\" , "}'
    assert extract_documents(body, ("data", "r"), "k") == [
        ("a b", minified),
        (None, "7"),
    ]


@pytest.mark.parametrize(
    "fault",
    ["", "{},", "{} {}", "{1:2}", '{"a"}', '{"a":1,}', "[}", "NaN", "01", "'a'"],
)
def test_syntax_is_validated_at_any_depth(fault):
    extracted = extract_documents(
        '{"data":{"r":[' + DEEPLY_NESTED_JSON.replace("{}", f"0,{fault}") + "]}}",
        ("data", "r"),
        "k",
    )
    assert extracted is None


def test_client_and_triage_classify_responses_consistently(spark, odd_tables):
    def make_payload(extra: str) -> str:
        return f'{{"{ROOT}": [{{"z": {extra}, "tptIdKey": "KEY"}}]}}'

    valid_payload = make_payload("1")
    payloads = [
        make_payload(extra)
        for extra in (
            "9" * 5000,
            DEEPLY_NESTED_JSON,
            DEEPLY_NESTED_JSON[:-1],
            "NaN",
            "-Infinity",
            '"\t"',
        )
    ]
    payloads += [
        f'{valid_payload}, "data": {duplicate}'
        for duplicate in ("5", "null", "{}", f'{{"{ROOT}": []}}')
    ]
    payloads += [
        f'5, "data": {valid_payload}',
        f'{valid_payload[:-1]}, "{ROOT}": 5}}',
        f"{valid_payload}}} {{",
        f"[{valid_payload}]",
        json.dumps(valid_payload),
    ]
    bodies = {
        f"{n:010}": f'{{"data": {payload}}}'.replace("KEY", f"{n:010}")
        for n, payload in enumerate(payloads)
    }

    calls_df = frame(
        spark,
        schemas.SERVICE_CALLS_SCHEMA,
        [call(0, key, PROTOCOL, "fetch", body) for key, body in bodies.items()],
    )
    verdicts = collect_tuples(
        responses.triage(calls_df, odd_tables.rules()), "tpt_id_key", "verdict"
    )
    expected = [
        (key, {"usable": "fetched", "empty": "no_document"}.get(verdict, "failed"))
        for key, verdict in verdicts
    ]

    def transport(root, selection, keys):
        return 200, bodies[keys[0]] if keys else f'{{"data": {{"{root}": []}}}}'

    fetched_df = fetch_documents(
        calls_df,
        odd_tables.rules(),
        transport,
        replace(FAST_LIMITS, keys_per_request=1),
    )
    assert collect_tuples(fetched_df, "tpt_id_key", "outcome") == expected
    assert [outcome for _, outcome in expected[:4]] == [
        "fetched",
        "fetched",
        "failed",
        "failed",
    ]


def test_run_scores_documents_with_huge_fields_and_preserves_numeric_precision(
    spark, tmp_path
):
    extras = {
        "IR22XAB001": "9" * 5000,
        "IR22XAB002": DEEPLY_NESTED_JSON,
        "IR22XAB003": "0.1000000000000000000010",
    }
    texts = {
        key: f'{{"z":{extra},{json.dumps(make_plan_document(key), separators=(",", ":"))[1:]}'
        for key, extra in extras.items()
    }

    def transport(root, selection, keys):
        return (
            200,
            f'{{"data": {{"{root}": [{", ".join(texts[key] for key in keys)}]}}}}',
        )

    run = Run(
        make_catalog_tables(spark, tmp_path / "in", list(extras)),
        at(20),
        str(tmp_path / "out"),
        transport,
        FAST_LIMITS,
    )
    outcomes_df = run.given_keys(frame(spark, "tpt_id_key string", zip(extras)))
    assert (
        collect_tuples(outcomes_df, "fetch_outcome", "score") == [("fetched", 100)] * 3
    )
    inputs_df = run.store.history().selectExpr(
        "tpt_id_key", "rule_results[0].input AS input"
    )
    assert collect_tuples(inputs_df) == [
        (key, f'{{"{ROOT}":[{text}]}}') for key, text in texts.items()
    ]


def test_json_encoded_strings_are_not_parsed_as_documents_or_elements(spark):
    doc = {
        "items": [{"v": "[1]"}, json.dumps({"v": "hidden"}), ' {"v": "hidden"}'],
        "tags": ["{}", "#"],
    }
    body = json.dumps({"data": {"r": [doc, json.dumps(doc), None, {"items": "[{}]"}]}})
    schema = "struct<data: struct<r: array<struct<items: array<struct<v: string>>, tags: array<string>>>>>"
    parsed_row = (
        frame(spark, "body string", [(body,)])
        .select(expr(read_json("body", schema)).alias("own"))
        .first()
    )
    assert parsed_row.asDict(True)["own"]["data"]["r"] == [
        {"items": [{"v": "[1]"}, None, None], "tags": ["{}", "#"]},
        None,
        None,
        {"items": None, "tags": None},
    ]


def test_document_is_decoded_in_one_call_regardless_of_field_count(monkeypatch):
    original_decode = json.JSONDecoder.raw_decode
    calls = []
    text = json.dumps(
        {f"m{n}": [n] for n in range(100)} | {"k": "a"}, separators=(",", ":")
    )
    monkeypatch.setattr(
        json.JSONDecoder,
        "raw_decode",
        lambda *args: calls.append(args) or original_decode(*args),
    )
    assert extract_documents(f'{{"r":[{text}]}}', ("r",), "k") == [("a", text)]
    assert len(calls) == 2


@pytest.mark.parametrize(
    ("text", "key", "unspaced"),
    [
        ('{"k":5}', None, '{"k":5}'),
        ('{"k":"a","k":1.50}', "a", '{"k":"a","k":1.50}'),
        ('{"k":"a", "k":"b, c"}', "b, c", '{"k":"a","k":"b, c"}'),
        ('{\n"k":"a b"}', "a b", '{"k":"a b"}'),
        ('{"k":"a"\t}', "a", '{"k":"a"}'),
    ],
)
def test_document_key_is_last_string_value_of_key_field(text, key, unspaced):
    assert (
        extract_documents(f'{{"r":[ {text} , {text} ]}}', ("r",), "k")
        == [(key, unspaced)] * 2
    )
