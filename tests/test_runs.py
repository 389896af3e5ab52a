"""Tests for the outputs and idempotency of scoring runs."""

import csv
import json
import time
import zlib
from pathlib import Path
from random import Random

import pytest

from fieldgauge import sizing
from fieldgauge.cli import main
from fieldgauge.jobs.runs import Run
from fieldgauge.operators.changes import get_recently_changed_keys
from fieldgauge.operators.lineage import Cohort
from fieldgauge.plans import changes, runs
from fieldgauge.scoring.rules import (
    PROTOCOL,
    TD_STATUS_0,
    TD_STATUS_1,
    TRIAL,
    RuleError,
)
from fieldgauge.scoring.scorer import build_rule_views
from fieldgauge.sinks.audit_lists import LIST_NAMES
from fieldgauge.sinks.files import write_table
from fieldgauge.sinks.results import RECORD_SCHEMA, ResultStore
from fieldgauge.sources import schemas
from fieldgauge.sources.tables import Tables
from tests.builders import (
    at,
    make_rule_result,
    frame,
    make_plan_document,
    make_record,
    write_tables,
)
from tests.comparing import collect_dicts, collect_tuples
from tests.odd_tables import make_config_tables

TD = "IR22XAB00ADR"
LARGE_DOCUMENT_KEY = "IR22XAB001"
UNWEIGHTED_KEY = "ZZ22XAB001"
MISSING_DOCUMENT_KEY = "IR22XAB00ADR01"
UNKNOWN = 'a,"b'
EARLY_KEY = "X"

EXPECTED_OUTCOMES = [
    (LARGE_DOCUMENT_KEY, PROTOCOL, "scored"),
    (TD, TD_STATUS_0, "scored"),
    (TD, TD_STATUS_1, "scored"),
    (MISSING_DOCUMENT_KEY, TRIAL, "no_document"),
    (UNWEIGHTED_KEY, PROTOCOL, "no_score"),
    (UNKNOWN, "none", "unrouted"),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Tables:
    type_codes = {
        TD: 101,
        LARGE_DOCUMENT_KEY: 102,
        UNWEIGHTED_KEY: 102,
        MISSING_DOCUMENT_KEY: 103,
    }
    change_times = {
        TD: at(2),
        LARGE_DOCUMENT_KEY: at(8.5),
        UNWEIGHTED_KEY: at(3),
        MISSING_DOCUMENT_KEY: at(3),
        UNKNOWN: at(3),
        EARLY_KEY: at(2, microseconds=-1),
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("run-inputs"),
        **make_config_tables(Random(0)),
        field_testing=[
            (n, key, "1", code, 200, "2022")
            for n, (key, code) in enumerate(type_codes.items())
        ],
        change_log=[
            (key, changed_at, changed_at) for key, changed_at in change_times.items()
        ]
        * 2,
        plan_documents=[
            make_plan_document(TD),
            make_plan_document(
                LARGE_DOCUMENT_KEY, schemas.PROTOCOL_ROOT, siteType="é" * 210_000
            ),
            make_plan_document(UNWEIGHTED_KEY, schemas.PROTOCOL_ROOT),
        ],
    )
    return Tables(spark, data_dir)


@pytest.fixture(scope="module")
def finished(inputs, tmp_path_factory) -> Run:
    run = Run(inputs, at(20), str(tmp_path_factory.mktemp("run-output")))
    run.scheduled()
    return run


def table(run: Run, name: str):
    return run.tables.spark.read.parquet(f"{run.output_dir}/{name}")


def audit(run: Run) -> dict[str, list]:
    audit_lists = {}
    for path in sorted(
        Path(run.output_dir).glob(
            f"audit/folder=run_{run.run_time:%m%d%Y_%H%M%S}/*/*/*.csv"
        )
    ):
        with path.open(newline="") as csv_file:
            audit_lists.setdefault(
                path.parent.name.removeprefix("list_name="), []
            ).extend(csv.reader(csv_file))
    return audit_lists


def test_every_key_in_window_has_an_outcome(finished):
    assert (
        collect_tuples(
            table(finished, "outcomes"), "tpt_id_key", "rule_name", "outcome"
        )
        == EXPECTED_OUTCOMES
    )
    count_columns = (
        "n_keys",
        "n_scored",
        "n_no_score",
        "n_no_document",
        "n_stored",
        "n_no_result",
    )
    assert collect_tuples(table(finished, "summaries"), *count_columns) == [
        (5, 3, 1, 1, 3, 2)
    ]


def test_records_contain_results_and_inputs(finished):
    records_by_key = {
        row["tpt_id_key"]: row for row in collect_dicts(finished.store.current())
    }
    assert set(records_by_key) == {TD, LARGE_DOCUMENT_KEY, UNWEIGHTED_KEY}
    assert {
        (row["timestamp"], row["trial_year"]) for row in records_by_key.values()
    } == {("2024-01-30T20:00:00.000Z", 2022)}
    first, second = records_by_key[TD]["rule_results"]
    assert (first["rule_name"], first["score"], second["rule_name"]) == (
        TD_STATUS_0,
        100,
        TD_STATUS_1,
    )
    assert json.loads(first["input"])[schemas.TD_ROOT][0]["tptIdKey"] == TD
    assert records_by_key[UNWEIGHTED_KEY]["rule_results"][0]["score"] is None


def test_oversized_record_is_compressed_and_flagged(finished):
    [record] = collect_dicts(finished.store.current().filter("compressed"))
    assert (record["tpt_id_key"], record["rule_results"][0]["input"]) == (
        LARGE_DOCUMENT_KEY,
        "{}",
    )
    [document] = json.loads(zlib.decompress(record["compressed_input"]))[
        schemas.PROTOCOL_ROOT
    ]
    assert document["siteType"] == "é" * 210_000


def test_all_audit_lists_are_sorted_by_key(finished):
    audit_lists = audit(finished)
    assert [key for key, _ in audit_lists.pop("timings")] == [
        LARGE_DOCUMENT_KEY,
        TD,
        MISSING_DOCUMENT_KEY,
        UNWEIGHTED_KEY,
        UNKNOWN,
    ]
    assert audit_lists == {
        "no_document": [[MISSING_DOCUMENT_KEY, TRIAL]],
        "no_score": [[UNWEIGHTED_KEY, PROTOCOL]],
        "no_result": [[MISSING_DOCUMENT_KEY], [UNKNOWN]],
        "write_flags": [[LARGE_DOCUMENT_KEY, "1"], [TD, "0"], [UNWEIGHTED_KEY, "0"]],
    }


def test_alert_messages_include_identifying_fields(finished):
    alerts = collect_dicts(table(finished, "alerts"))
    assert sorted(row["kind"] for row in alerts if row["severity"] != "info") == [
        *("no_document", "no_result", "no_result", "no_score")
    ]
    for row in alerts:
        assert all(
            str(row[name] or "") in row["message"]
            for name in ("kind", "tpt_id_key", "rule_name", "n_keys")
        )


def test_retry_after_partial_write_matches_clean_run(
    spark, inputs, finished, tmp_path, monkeypatch
):
    run = Run(inputs, at(20), str(tmp_path))
    existing_records = [
        make_record(TD, "2023-05-01T00:00:00.5Z", make_rule_result()),
        make_record(TD, "2024-01-30T19:59:59.1000Z", make_rule_result(), year=1),
    ]
    run.store.import_records(
        frame(spark, schemas.STORED_RESULTS_SCHEMA, existing_records * 2)
    )
    original_put = ResultStore.put

    def put_one_and_fail(store, run_id, new_records, n_rows):
        original_put(store, run_id, new_records.limit(1), n_rows)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResultStore, "put", put_one_and_fail)
        run.scheduled()
    for _ in range(2):
        run.scheduled()

    history_df = run.store.history()
    assert collect_tuples(
        history_df.filter("run_id != '0-imported'")
    ) == collect_tuples(finished.store.history())
    assert collect_tuples(history_df.filter("run_id = '0-imported'"), "timestamp") == [
        ("2023-05-01T00:00:00.5Z",)
    ]
    assert collect_tuples(run.store.current()) == collect_tuples(
        finished.store.current()
    )
    overview_df = run.store.overview(run.id_for("scheduled"))
    assert collect_tuples(overview_df, "n_records", "from_this_run") == [
        (1, True),
        (1, True),
        (2, True),
    ]
    assert collect_tuples(table(run, "alerts")) == collect_tuples(
        table(finished, "alerts")
    )
    assert audit(run) == audit(finished)


def test_run_above_broadcast_threshold_produces_same_records(
    inputs, finished, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    run = Run(inputs, at(20), str(tmp_path))
    run.scheduled()
    assert collect_tuples(run.store.history()) == collect_tuples(
        finished.store.history()
    )


def test_runs_with_same_type_and_time_do_not_overwrite_each_other(spark, tmp_path):
    keys = [f"IR22XAB00ADR0{n}" for n in range(6)]
    catalog = [(n, key, "3", 103, 200, "2022") for n, key in enumerate(keys)]
    data_dir = write_tables(
        tmp_path / "tables",
        **make_config_tables(Random(0)),
        field_testing=catalog
        + [(10 + n, f"IR22XAB00AD{n}", "1", 101, 200, "2022") for n in (4, 5)],
        td_reference=[(n, f"IR22XAB00AD{n}") for n in (4, 5)],
        change_log=[(keys[n], at(n), at(n)) for n in (0, 1)],
        trial_documents=[{"tptIdKey": key} for key in keys],
    )
    run = Run(Tables(spark, data_dir), at(20), str(tmp_path))
    for n in (0, 1, 0):
        run.window(at(n), at(n))
        (tmp_path / "keys.csv").write_text(f"tpt_id_key\n{keys[2 + n]}\n")
        run.backfill(str(tmp_path / "keys.csv"), 2022)
        run.cohort_backfill(Cohort([f"AD{4 + n}"], [2022]))

    assert (
        collect_tuples(table(run, "results"), "tpt_id_key")
        == collect_tuples(table(run, "outcomes"), "tpt_id_key")
        == [*zip(keys)]
    )
    assert sorted(audit(run)["write_flags"]) == [[key, "0"] for key in keys]
    assert collect_tuples(
        run.cohort_backfill(Cohort(["AD4", "AD5"], [2021, 2022])), "tpt_id_key"
    ) == [*zip(keys[4:])]


def test_last_put_wins_for_same_key_and_timestamp(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    for run_id, year in (("b", 2020), ("a", 2021)):
        store.put(
            run_id,
            frame(
                spark,
                RECORD_SCHEMA,
                [make_record(TD, "2024-01-30T20:00:00.000Z", year=year)],
            ),
        )
    store.import_records(
        frame(
            spark,
            schemas.STORED_RESULTS_SCHEMA,
            [make_record(TD, "2024-01-30T20:00:00.0Z")],
        )
    )
    assert (
        collect_tuples(store.history(), "trial_year")
        == collect_tuples(store.current(), "trial_year")
        == [(2021,)]
    )


def test_post_run_report(spark, tmp_path):
    def make_stored_record(key, day, *rule_results):
        return make_record(key, f"2024-01-{day:02}T00:00:00.0Z", *rule_results)

    data_dir = write_tables(
        tmp_path,
        **make_config_tables(Random(0)),
        field_testing=[
            (1, LARGE_DOCUMENT_KEY, "2", 102, 200, "2022"),
            (2, UNWEIGHTED_KEY, "2", 102, 200, "2022"),
        ],
        change_log=[
            (key, at(hour), at(hour))
            for key in (LARGE_DOCUMENT_KEY, UNWEIGHTED_KEY, "stale", "new")
            for hour in (3, 4, 4)
        ],
        plan_documents=[
            make_plan_document(key, schemas.PROTOCOL_ROOT)
            for key in (LARGE_DOCUMENT_KEY, UNWEIGHTED_KEY)
        ],
        stored_results=[
            *(
                make_stored_record(
                    LARGE_DOCUMENT_KEY, day, make_rule_result(PROTOCOL, score)
                )
                for day, score in ((1, 10), (2, 20), (3, None))
            ),
            *(
                make_stored_record(key, 29, make_rule_result("R", 50))
                for key in ("stale", "quiet", "quiet")
            ),
        ],
    )
    assert collect_tuples(runs.post_run_report(spark, data_dir)) == [
        (LARGE_DOCUMENT_KEY, PROTOCOL, "current", at(20), 0, 100, 20, 100.0),
        (UNWEIGHTED_KEY, PROTOCOL, "current", at(20), 0, None, None, None),
        ("new", "none", "never_stored", None, 2, None, None, None),
        ("quiet", "R", "current", at(-24), 0, 50, None, None),
        ("stale", "R", "stale", at(-24), 2, 50, None, None),
    ]


def test_duplicate_changes_do_not_count_toward_recent_keys_limit(spark):
    rows = [("flood", at(9), at(9))] * 500 + [(key, at(1), at(1)) for key in "cba"]
    assert collect_tuples(
        get_recently_changed_keys(frame(spark, schemas.CHANGE_LOG_SCHEMA, rows), 3)
    ) == [("a",), ("b",), ("flood",)]


def test_empty_window_produces_empty_outputs(inputs, tmp_path):
    run = Run(inputs, at(500), str(tmp_path))
    assert (
        collect_tuples(run.scheduled())
        == collect_tuples(run.store.history())
        == collect_tuples(table(run, "alerts"))
        == []
    )
    assert audit(run) == {name: [] for name in LIST_NAMES}
    assert collect_tuples(table(run, "summaries"), "n_keys") == [(0,)]


def test_manual_run_applies_only_selected_rules_and_sends_no_alerts(inputs, tmp_path):
    run = Run(inputs, at(20), str(tmp_path))
    outcomes_df = run.window(at(2), at(3), [TD_STATUS_1])
    assert collect_tuples(
        outcomes_df.filter("outcome != 'unrouted'"), "tpt_id_key", "rule_name"
    ) == [(TD, TD_STATUS_1)]
    assert not (tmp_path / "alerts").exists()


def test_invalid_rules_fail_run_before_any_write(inputs, tmp_path):
    with pytest.raises(RuleError):
        Run(inputs, at(20), str(tmp_path)).window(at(2), at(3), ["NoSuchRule"])
    assert not any(tmp_path.iterdir())


def test_backfill_deduplicates_keys_without_normalizing_them(inputs, tmp_path):
    (tmp_path / "keys.csv").write_text(
        f'note,tpt_id_key\n1,{TD}\n2,{TD}\n3,{TD} \n4,\n5,""\n6,"a,""b"\n'
    )
    outcomes_df = Run(inputs, at(20), str(tmp_path)).backfill(
        str(tmp_path / "keys.csv"), 2019
    )
    assert collect_tuples(outcomes_df, "tpt_id_key", "outcome", "trial_year") == [
        (TD, "scored", 2019),
        (TD, "scored", 2019),
        (f"{TD} ", "unrouted", 2019),
        (UNKNOWN, "unrouted", 2019),
    ]


def test_backfill_rejects_csv_without_key_column(inputs, tmp_path):
    (tmp_path / "keys.csv").write_text(f"key\n{TD}\n")
    with pytest.raises(ValueError, match="no column tpt_id_key"):
        Run(inputs, at(20), str(tmp_path)).backfill(str(tmp_path / "keys.csv"), 2019)


def test_cli_run_lookup_and_query_commands(spark, inputs, tmp_path, capsys):
    (tmp_path / "items.csv").write_text(
        f"tpt_id_key,doc_type\n{LARGE_DOCUMENT_KEY},Protocol\n"
    )
    common_args = ["--data", inputs.folder, "--output", str(tmp_path)]
    main(
        [
            *common_args,
            "run",
            "--at",
            "2024-02-01T10:00",
            "explicit-items",
            str(tmp_path / "items.csv"),
            "2020",
        ],
        spark,
    )
    main([*common_args, "lookup", LARGE_DOCUMENT_KEY], spark)
    stdout = capsys.readouterr().out
    assert "2024-02-01T10:00:00.000Z" in stdout and '{"protocols":[' in stdout

    main([*common_args, "query", "unrouted_keys"], spark)
    report_df = spark.read.parquet(str(tmp_path / "reports" / "unrouted_keys"))
    assert collect_tuples(report_df, "tpt_id_key", "reason") == [
        (EARLY_KEY, "not_in_catalog"),
        (UNKNOWN, "not_in_catalog"),
    ]
