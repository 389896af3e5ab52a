"""Tests for requests, persisted results and resume behavior during service failures. All responses are mocked."""

import json
import time
import zlib
from dataclasses import replace
from decimal import Decimal

import pytest
from fieldgauge.jobs.runs import Run
from fieldgauge.scoring.rules import PROTOCOL, TD_STATUS_0, TD_STATUS_1
from fieldgauge.sinks.journal import Journal
from fieldgauge.sources import schemas
from fieldgauge.sources.remote import (
    Connection,
    Limits,
    Request,
    ServiceUnavailableError,
)
from fieldgauge.sources.scoring_service import OutsideScorer, send_requests
from tests.builders import at, frame, make_plan_document
from tests.comparing import collect_dicts, get_physical_plan, collect_tuples
from tests.services import FakeService, make_catalog_tables
from tests.test_runs import audit, table

TD_KEYS = [f"IR22XAB{n:02}ADR" for n in range(60)]
FAST_LIMITS = Limits(
    keys_per_request=5,
    requests_per_second=5000,
    n_connections=2,
    first_backoff_seconds=0,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    change_log = [(key, at(3), at(3)) for key in TD_KEYS]
    documents = [make_plan_document(key) for key in TD_KEYS[1:]]
    return make_catalog_tables(
        spark,
        tmp_path_factory.mktemp("outages"),
        TD_KEYS,
        change_log=change_log,
        plan_documents=documents,
    )


def make_protocol_keys(spark, n_keys):
    return spark.range(n_keys).selectExpr(
        "format_string('IR%08d', id) AS tpt_id_key", "'Protocol' AS doc_type"
    )


@pytest.mark.parametrize(
    ("probed", "is_down"),
    [(200, False), (400, False), (503, True), (429, True), (401, True)],
)
def test_probe_status_determines_whether_consecutive_failures_are_an_outage(
    probed, is_down
):
    sent = []
    connection = Connection(replace(FAST_LIMITS, failures_before_probe=6))
    request = Request(lambda: sent.append(1) or (503, ""))
    probe = Request(lambda: (probed, ""))
    calls = [connection.call(request, probe) for _ in range(10)]
    assert [call.is_outage for call in calls] == [False] + [is_down] * 9
    assert len(sent) == (6 if is_down else 30)


def test_recovers_from_transient_outage_with_backoff():
    sent_at = []
    connection = Connection(
        replace(
            FAST_LIMITS,
            failures_before_probe=3,
            max_probes=6,
            first_backoff_seconds=0.01,
        )
    )
    request = Request(
        lambda: (
            503 if sent_at.append(time.monotonic()) or len(sent_at) < 8 else 200,
            "answer",
        )
    )
    assert connection.call(request, probe=request).content == "answer"
    assert len(sent_at) == 3 + 5 + 1 and sent_at[7] - sent_at[6] >= 0.08


def test_run_aborts_on_outage_and_resumes_pending_requests(inputs, tmp_path):
    received = []
    failing_service = FakeService(
        inputs,
        tmp_path,
        lambda *_: 503 if received.append(1) or len(received) > 3 else 200,
    )
    run = Run(
        inputs, at(20), str(tmp_path / "run"), failing_service.transport, FAST_LIMITS
    )
    with pytest.raises(ServiceUnavailableError):
        run.scheduled()
    assert (
        len(failing_service.pairs(200)) == 30
        and collect_tuples(run.store.history()) == []
    )

    healthy_service = FakeService(inputs, tmp_path)
    outcomes_df = replace(
        run, transport=healthy_service.transport, resume=True
    ).scheduled()
    assert healthy_service.pairs() == set(
        collect_tuples(outcomes_df, "tpt_id_key", "rule_name")
    ) - failing_service.pairs(200)
    assert (
        collect_tuples(outcomes_df, "fetch_outcome", "score")
        == [("fetched", 100)] * 120
    )
    assert audit(run)["write_flags"] == [[key, "0"] for key in TD_KEYS]


def test_run_scans_responses_once_for_scoring_and_once_for_outcomes(
    spark, tmp_path, saved_plans
):
    fetched_key, partial_key, failed_key = TD_KEYS[:3]
    change_log = [
        (key, at(3), at(3))
        for key in (fetched_key, partial_key, failed_key, "unknown", "", None)
    ] * 2
    (tmp_path / "tables").mkdir()
    tables = make_catalog_tables(
        spark,
        tmp_path / "tables",
        [fetched_key, fetched_key, partial_key, failed_key],
        change_log=change_log,
    )

    def get_status_code(rule, keys):
        return (
            500
            if failed_key in keys or (partial_key in keys and rule == TD_STATUS_0)
            else 200
        )

    run = Run(
        tables,
        at(20),
        str(tmp_path),
        FakeService(tables, tmp_path, get_status_code).transport,
        FAST_LIMITS,
    )
    outcomes_df = run.scheduled()
    assert outcomes_df.columns[4:] == [
        *(
            "fetch_outcome",
            "outcome",
            "earned",
            "possible",
            "score",
            "missing_fields",
            "stored",
        )
    ]
    assert set(
        collect_tuples(
            outcomes_df, "tpt_id_key", "rule_name", "fetch_outcome", "outcome", "stored"
        )
    ) == {
        *(
            (fetched_key, rule, "fetched", "scored", True)
            for rule in (TD_STATUS_0, TD_STATUS_1)
        ),
        *(
            (partial_key, TD_STATUS_0, "failed", "no_document", True),
            (partial_key, TD_STATUS_1, "fetched", "scored", True),
        ),
        *(
            (failed_key, rule, "failed", "no_document", False)
            for rule in (TD_STATUS_0, TD_STATUS_1)
        ),
        *((key, "none", None, "unrouted", False) for key in ("unknown", "")),
    }
    assert outcomes_df.count() == 8
    assert [key for key, seconds in audit(run)["timings"] if float(seconds) > 0] == [
        fetched_key,
        partial_key,
        failed_key,
    ]
    assert "".join(saved_plans).count("/fetches/run_id=") == 2


def run_with_journal(
    spark, journal_dir, keys, attempt, fails="false", wave_size=100, retry_failed=True
):
    def fake_fetch(requests_df):
        outcome_expr = f"IF({fails}, 'failed', 'fetched') AS outcome"
        return requests_df.selectExpr(
            "*",
            outcome_expr,
            f"{attempt} AS attempt",
            "false AS is_outage",
            "'' AS error",
        )

    requests_df = frame(
        spark, "tpt_id_key string, rule_name string", [(key, PROTOCOL) for key in keys]
    )
    responses_df = Journal(spark, str(journal_dir), resume=True).answers(
        requests_df, fake_fetch, wave_size, retry_failed
    )
    return responses_df.select("tpt_id_key", "outcome", "attempt")


def test_resumed_journal_returns_latest_responses_without_shuffle(spark, tmp_path):
    run_with_journal(spark, tmp_path, "abcdef", 1, fails="tpt_id_key > 'a'")
    run_with_journal(spark, tmp_path, "abcde", 2, fails="tpt_id_key > 'b'")
    responses_df = run_with_journal(spark, tmp_path, "acd", 3, fails="tpt_id_key > 'c'")
    assert collect_tuples(responses_df) == [
        *(("a", "fetched", 1), ("b", "fetched", 2), ("c", "fetched", 3)),
        *(("d", "failed", 3), ("e", "failed", 2), ("f", "failed", 1)),
    ]
    assert collect_tuples(
        run_with_journal(spark, tmp_path, "abcdef", 4, retry_failed=False)
    ) == collect_tuples(responses_df)
    assert "Exchange" not in get_physical_plan(responses_df)


def test_responses_are_written_once_across_batches(spark, tmp_path):
    assert collect_tuples(
        run_with_journal(spark, tmp_path, TD_KEYS[:16], 1, wave_size=1)
    ) == [(key, "fetched", 1) for key in TD_KEYS[:16]]
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 16
    )


def test_failed_fetch_preserves_existing_records_and_rule_results(
    spark, inputs, tmp_path
):
    items_df = frame(spark, schemas.KEY_LIST_SCHEMA, [(TD_KEYS[0], "TD")])
    run = Run(
        inputs,
        at(20),
        str(tmp_path),
        FakeService(inputs, tmp_path, siteType="é" * 210_000).transport,
        FAST_LIMITS,
    )
    run.explicit_items(items_df, 2022)
    [before] = collect_dicts(run.store.history())

    with pytest.raises(ServiceUnavailableError):
        replace(run, transport=lambda *_: (401, "")).explicit_items(items_df, 2022)
    assert collect_dicts(run.store.history()) == [before]

    degraded_service = FakeService(
        inputs,
        tmp_path,
        lambda rule, keys: 500 if rule == TD_STATUS_0 else 200,
        siteType="new",
    )
    outcomes_df = replace(run, transport=degraded_service.transport).explicit_items(
        items_df, 2022
    )
    assert collect_tuples(outcomes_df, "fetch_outcome", "outcome") == [
        ("failed", "no_document"),
        ("fetched", "scored"),
    ]
    [after] = collect_dicts(run.store.history())
    assert (
        after["rule_results"][0] == before["rule_results"][0]
        and '"new"' in after["rule_results"][1]["input"]
    )
    assert zlib.decompress(after["compressed_input"]) == zlib.decompress(
        before["compressed_input"]
    )


def scorer(call_log_dir, fails=lambda key, rule_name: False):
    call_log_dir.mkdir()

    def send(key, rule_name, request):
        (call_log_dir / f"{key} {rule_name}").open("a").write("x")
        if fails(key, rule_name):
            raise TimeoutError
        data, [tests] = json.loads(request).values()
        result = tests[rule_name] | {
            "score": 12.34565,
            "missing_fields": ["b", "a"],
            "input": data,
        }
        return 200, json.dumps([{rule_name: result}])

    return OutsideScorer(send)


def test_external_scorer_is_called_once_per_pair_and_failures_store_empty_results(
    spark, inputs, tmp_path
):
    keys = frame(
        spark, "tpt_id_key string", [*zip([*TD_KEYS[:4], TD_KEYS[1], "unknown", None])]
    )
    failing_pairs = {
        (TD_KEYS[2], TD_STATUS_0),
        (TD_KEYS[3], TD_STATUS_0),
        (TD_KEYS[3], TD_STATUS_1),
    }
    limits = replace(FAST_LIMITS, max_attempts=1)
    run = Run(
        inputs,
        at(20),
        str(tmp_path),
        limits=limits,
        scorer=scorer(tmp_path / "a", lambda *pair: pair in failing_pairs),
    )
    scored_row = ("scored", "td_v1", Decimal("12.3457"), "a|b", 2)
    failed_row = ("no_score", None, None, None, 2)
    assert [
        row[2:]
        for row in collect_tuples(run.given_keys(keys).drop("doc_type", "trial_year"))
    ] == [
        *[("no_document", None, None, None, 0)] * 2,
        *(scored_row, scored_row, failed_row, scored_row, failed_row, failed_row),
        ("unrouted", None, None, None, 0),
    ]
    assert [file.read_text() for file in (tmp_path / "a").iterdir()] == ["x"] * 6
    results_by_key = dict(
        collect_tuples(run.store.history(), "tpt_id_key", "rule_results")
    )
    assert (
        json.loads(results_by_key[TD_KEYS[1]][0]["input"])[schemas.TD_ROOT][0][
            "siteType"
        ]
        == "x"
    )
    assert [set(entry.values()) for entry in results_by_key[TD_KEYS[3]]] == [
        {TD_STATUS_0, None},
        {TD_STATUS_1, None},
    ]
    assert (
        audit(run)["no_score"] == sorted(map(list, failing_pairs))
        and float(dict(audit(run)["timings"])[TD_KEYS[1]]) > 0
    )
    assert table(run, "alerts").filter("kind = 'no_score'").count() == 3

    replace(
        run, scorer=scorer(tmp_path / "b", lambda *pair: pair not in failing_pairs)
    ).given_keys(keys)
    assert (
        collect_tuples(run.store.history(), "rule_results.score")
        == [([Decimal("12.3457")] * 2,)] * 3
    )


def test_run_resumes_both_fetching_and_external_scoring(inputs, tmp_path):
    service = FakeService(inputs, tmp_path)
    run = Run(
        inputs,
        at(20),
        str(tmp_path),
        service.transport,
        FAST_LIMITS,
        scorer(tmp_path / "a", lambda *_: True),
    )
    with pytest.raises(ServiceUnavailableError, match="TimeoutError"):
        run.scheduled()
    n_requests = len(service.requests)
    outcomes_df = replace(run, scorer=scorer(tmp_path / "b"), resume=True).scheduled()
    assert (
        collect_tuples(outcomes_df, "fetch_outcome", "outcome", "n_entries")
        == [("fetched", "scored", 2)] * 120
    )
    assert len(service.requests) == n_requests

    phases = collect_dicts(run.phase_timings().orderBy("place"))
    assert [row["phase"] for row in phases] == [
        *(
            "choose_keys",
            "route",
            "fetch",
            "call_scorer",
            "score_and_store",
            "account",
            "report",
            "whole_run",
        )
    ]
    assert all(row["seconds"] > 0 and row["n_tasks"] > 0 for row in phases)
    assert sum(row["n_tasks"] for row in phases[:-1]) == phases[-1]["n_tasks"]
    assert sum(row["seconds"] for row in phases[:-1]) < phases[-1]["seconds"]


def test_connection_sends_scorer_requests_ordered_by_rule_and_key(spark):
    pairs = [
        (rule, f"k{n:03}") for rule in (TD_STATUS_0, TD_STATUS_1) for n in range(250)
    ]
    sent = []
    counting_scorer = OutsideScorer(
        lambda *request: sent.append(request) or (200, str(len(sent)))
    )
    requests_df = frame(
        spark, "rule_name string, tpt_id_key string", pairs[::-1]
    ).selectExpr("*", "'{}' AS request")
    calls_df = send_requests(
        requests_df, counting_scorer, replace(FAST_LIMITS, n_connections=1)
    )
    actual = collect_tuples(calls_df, "int(rejected_body)", "rule_name", "tpt_id_key")
    assert actual == [(n, *pair) for n, pair in enumerate(pairs, 1)]
