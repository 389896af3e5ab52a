"""Tests that all raw response readers classify a body consistently. All bodies, valid or corrupt, are synthetic."""

import json
from decimal import Decimal
from random import Random

import pytest

from fieldgauge.plans import call_log
from fieldgauge.scoring.rules import PROTOCOL
from fieldgauge.scoring.scorer import build_score_report
from fieldgauge.sinks.mirror import DocumentMirror
from fieldgauge.sizing import KeySet
from fieldgauge.sources import schemas
from tests.builders import (
    at,
    call,
    make_rule_result,
    frame,
    make_plan_document,
    write_tables,
)
from tests.comparing import collect_dicts, get_physical_plan, collect_tuples
from tests.odd_tables import make_config_tables

KEY = "IR22XAB001"
ROOT = schemas.PROTOCOL_ROOT


def document(**overrides) -> dict:
    return {
        name: value
        for name, value in make_plan_document(KEY, **overrides).items()
        if name != "root"
    }


def test_parsing_handles_duplicate_json_keys_and_extreme_numbers(spark, tmp_path):
    expected_by_body = {
        '[{"note": "text", "R": {"score": 12.5, "input": {"x": 1, "x": 2}}}]': "12.5",
        '[{"R": {"score": 12.3456499999999999999999999999999999999999999}}]': "12.3456",
        '[{"R": {"score": 1.23456499999999999999e1}}]': "12.3456",
        '[{"R": {"score": 5e-5}}]': "0.0001",
        '[{"R": {"score": 1e-999999999}}]': "0",
        '[{"R": {"score": 9.9999995e2}}]': None,
        '[{"R": {"score": 1e999999999}}]': None,
        '[{"note": "text", "R": {"score": 12.34564999999999999999}}]': "12.3456",
        '[{"R": {"score": -12.34565, "missing_fields": 7}}, "junk"]': "-12.3457",
        '[{"R": {"score": 1, "'
        + "n" * 60_000
        + '": '
        + "[" * 5000
        + "]" * 5000
        + "}}]": "1",
        '[{"R": {"score": ' + "[" * 50_000 + "]" * 50_000 + "}}]": None,
        '[{"R": {"score": "12.5"}}]': None,
        '[{"note": 01, "R": {"score": 1}}]': None,
        json.dumps([json.dumps({"R": {"score": 1}})]): None,
        json.dumps([{"R": json.dumps({"score": 1})}]): None,
    }
    calls = [
        call(n, KEY, "R", "score", body) for n, body in enumerate(expected_by_body)
    ]
    calls.append(call(0, KEY, PROTOCOL, "fetch", '{"x": 1, "x": 2, "data": 5}'))
    data_dir = write_tables(
        tmp_path, **make_config_tables(Random(0)), service_calls=calls
    )
    assert collect_tuples(call_log.response_triage(spark, data_dir), "verdict") == [
        ("no_data",)
    ]
    scores = [
        score
        for _, score in collect_tuples(
            call_log.scorer_reply_parse(spark, data_dir), "run_id", "score"
        )
    ]
    assert scores == [text and Decimal(text) for text in expected_by_body.values()]


def test_deep_nesting_and_long_field_names_do_not_change_verdicts_or_fail_jobs(
    spark, tmp_path
):
    document_tail = json.dumps(document())[1:]
    long_name = "𝔸\\n" * 30_000
    extra_fields = [
        '"z": ' + '{"y":[' * 3000 + "]}" * 3000,
        f'"{long_name}": 1',
        '"z": ' + "9" * 5000,
        f'"{long_name}\\x": 1',
    ]
    bodies = [
        f'{{"data": {{"{ROOT}": [{{{extra_field}, {document_tail}]}}}}'
        for extra_field in extra_fields
    ]
    bodies.append(
        f'{{"data": {{"{ROOT}": [{{"\\u007a" : 1, {document_tail}]}}, "data": 5}}'
    )
    calls = [call(n, KEY, PROTOCOL, "fetch", body) for n, body in enumerate(bodies)]
    data_dir = write_tables(
        tmp_path, **make_config_tables(Random(0)), service_calls=calls
    )
    verdicts = [
        verdict
        for _, verdict in collect_tuples(
            call_log.response_triage(spark, data_dir), "run_id", "verdict"
        )
    ]
    assert verdicts == ["usable", "usable", "usable", "malformed", "usable"]
    assert (
        collect_tuples(call_log.score_raw_responses(spark, data_dir), "score")
        == [(100,)] * 4
    )
    drift_df = call_log.response_schema_drift(spark, data_dir)
    assert collect_tuples(drift_df, "path", "n_calls") == [
        (f"{ROOT}.z", 3),
        (f"{ROOT}." + "𝔸\n" * 30_000, 1),
    ]
    assert "Python" not in get_physical_plan(drift_df)


def test_schema_drift_is_reported_at_outermost_unknown_field(spark, tmp_path):
    drifted_documents = [
        document(siteType='a text that looks like {"a member": 1}'),
        document(syncState={"at": 1}),
        document(
            syncState=None,
            crops=[[{"siteType": "known elsewhere"}]],
            keywords=[{"below a leaf": 1}],
        ),
    ]
    bodies = [{"data": {ROOT: [doc]}} for doc in drifted_documents]
    calls = [
        call(n, f"k{n // 2}", PROTOCOL, "fetch", body, started=at(n))
        for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(
        tmp_path, **make_config_tables(Random(0)), service_calls=calls * 2
    )
    assert collect_tuples(
        call_log.response_schema_drift(spark, data_dir).drop("rule_name")
    ) == [
        (f"{ROOT}.crops.siteType", 1, 1, at(2), at(2)),
        (f"{ROOT}.keywords.below a leaf", 1, 1, at(2), at(2)),
        (f"{ROOT}.syncState", 2, 2, at(1), at(2)),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_mirror_keeps_latest_conclusive_fetch_per_key_and_rule(
    spark, odd_tables, tmp_path, order
):
    def make_fetch(run_id, key, hour, *documents, status=200, rule=PROTOCOL):
        return call(
            run_id, key, rule, "fetch", {"data": {ROOT: documents}}, status, at(hour)
        )

    latest_document = document(numberOfReplicates="many", stranger=1)
    del latest_document["siteType"]
    batches = [
        [
            make_fetch(9, KEY, 1, document()),
            make_fetch(1, "gone", 1, document()),
            make_fetch(1, "down", 1, status=500),
        ],
        [
            make_fetch(2, KEY, 2, document()),
            *[make_fetch(3, KEY, 2, latest_document, None)] * 2,
            make_fetch(4, KEY, 3, status=None),
        ]
        + [
            make_fetch(2, "gone", 2),
            make_fetch(1, "retired", 1, document(), rule="Retired"),
        ],
    ]
    mirror = DocumentMirror(spark, str(tmp_path), odd_tables.rules())
    for batch_index in order:
        mirror.merge(frame(spark, schemas.SERVICE_CALLS_SCHEMA, batches[batch_index]))

    rows = collect_tuples(mirror.read().drop("rule_name"))
    assert [row[:-1] for row in rows] == [
        (KEY, "present", 3, at(2), 2),
        ("down", "unknown", None, None, 0),
        ("gone", "absent", 2, at(2), 0),
    ]
    expected_document = document(numberOfReplicates=None, siteType=None)
    assert [row[-1] and json.loads(row[-1]) for row in rows] == [
        [expected_document, None],
        None,
        None,
    ]
    assert collect_tuples(mirror.quarantine.read(), "tpt_id_key", "verdict") == [
        (KEY, "no_answer"),
        ("down", "http_error"),
    ]
    assert collect_tuples(
        mirror.read(KeySet(frame(spark, "tpt_id_key string", [("gone",)]))), "state"
    ) == [("absent",)]
    [score_row] = collect_dicts(
        build_score_report(mirror.corpus(*odd_tables.weighted_rules([PROTOCOL])))
    )
    assert (score_row["tpt_id_key"], score_row["earned"]) == (KEY, 0) and score_row[
        "possible"
    ] > 0
