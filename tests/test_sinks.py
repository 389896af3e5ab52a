"""Tests that sink writes can be interrupted and retried without losing or duplicating data."""

import json
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import raise_error

from fieldgauge.plans import call_log
from fieldgauge.scoring.rules import TD_STATUS_0, TD_STATUS_1
from fieldgauge.sinks.audit_lists import read_audit_lists, write_audit_lists
from fieldgauge.sinks.files import write_by_run
from fieldgauge.sinks.results import RECORD_SCHEMA, CurrentResults, ResultStore
from fieldgauge.sinks.upsert_table import UpsertTable
from fieldgauge.sources import schemas
from tests.builders import at, call, make_rule_result, frame, make_record, write_tables
from tests.comparing import collect_tuples
from tests.odd_tables import make_config_tables

ROW_SCHEMA = "k string, v int"
AUDIT_SCHEMA = """
    run_id bigint, tpt_id_key string, outcomes array<struct<rule_name string, outcome string>>,
    compressed boolean, micros bigint
"""


def test_upserts_update_delete_and_compact(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ROW_SCHEMA, ["k"], fan_in=2)
    batches = [
        [("a", 0, False), (None, 0, False)],
        [("b", 1, False)],
        [("a", 2, True), (None, 2, False)],
        [],
        [("b", 4, True), ("c", 4, False)],
        [("c", 5, False)],
    ]
    state, snapshots = {}, []
    for batch_id, rows in enumerate(batches):
        snapshots.append(dict(state))
        table.upsert(batch_id, frame(spark, f"{ROW_SCHEMA}, removed boolean", rows))
        state = {
            k: v
            for k, v in (
                state | {k: None if removed else v for k, v, removed in rows}
            ).items()
            if v is not None
        }
        assert dict(collect_tuples(table.read(), "k", "v")) == state
    assert [
        dict(collect_tuples(table.read(before=n), "k", "v"))
        for n in range(len(batches))
    ] == snapshots

    retained_dirs = {path.name for path in tmp_path.iterdir()} - {
        Path(path).name for path in table.superseded()
    }
    assert sorted(tuple(map(int, name.split("-")[1:])) for name in retained_dirs) == [
        (0, 3),
        (4, 4),
        (4, 5),
        (5, 5),
    ]


def test_upsert_ignores_already_written_batch_id(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ROW_SCHEMA, ["k"])
    for value in (1, 2):
        table.upsert(0, frame(spark, ROW_SCHEMA, [("a", value)]))
    assert collect_tuples(table.read()) == [("a", 1, 0)]


def test_merge_keeps_latest_record_and_recovers_from_failure(spark, tmp_path):
    def make_batch(*rows):
        records = [
            make_record(
                key, f"2024-01-01T00:00:00.{millis}Z", make_rule_result(), year=year
            )
            for key, year, millis in rows
        ]
        return frame(spark, schemas.STORED_RESULTS_SCHEMA, records)

    current = CurrentResults(spark, str(tmp_path))
    current.merge(make_batch(("a", None, 95), ("b", 2022, 100)))
    before = collect_tuples(current.read())
    updates_df = make_batch(
        ("a", None, 100), ("a", None, 99), ("a", 2022, 1), ("b", 2022, 95)
    )

    with pytest.raises(Exception, match="stopped"):
        current.merge(
            updates_df.repartition(1).withColumn(
                "doc_type", raise_error("stopped").cast("string")
            )
        )
    assert collect_tuples(current.read()) == before

    report_df = current.merge_report(current.merge(updates_df))
    timestamp_exprs = ("substr(timestamp, 20)", "substr(previous_timestamp, 20)")
    assert collect_tuples(
        report_df, "tpt_id_key", "trial_year", "action", *timestamp_exprs
    ) == [
        ("a", None, "replaced", ".100Z", ".95Z"),
        ("a", 2022, "inserted", ".1Z", None),
        ("b", 2022, "kept", ".100Z", None),
    ]
    after = collect_tuples(current.read())
    assert (
        collect_tuples(current.merge_report(current.merge(updates_df)), "action")
        == [("kept",)] * 3
    )
    assert collect_tuples(current.read()) == after


def test_rewriting_run_overwrites_only_its_partition(spark, tmp_path):
    for rows in ([(1, "old"), (1, "older"), (2, "other")], [(1, "new")]):
        write_by_run(frame(spark, "run_id int, k string", rows), str(tmp_path), ["k"])
    assert collect_tuples(spark.read.parquet(str(tmp_path)), "run_id", "k") == [
        (1, "new"),
        (2, "other"),
    ]


def test_audit_lists_are_numbered_across_files_and_overwritten_per_run(spark, tmp_path):
    def write_lists(keys_by_run, outcome):
        rows = [
            (run_id, key, [("R", outcome)], False, 1)
            for run_id, keys in keys_by_run.items()
            for key in keys
        ]
        runs_df = frame(
            spark,
            "run_id bigint, started_at timestamp",
            [(run_id, at(run_id)) for run_id in keys_by_run],
        )
        write_audit_lists(
            frame(spark, AUDIT_SCHEMA, rows), runs_df, str(tmp_path), many_runs=True
        )

    keys = [f"key{i:03}" for i in range(300)]
    write_lists({1: keys[::-1], 2: ["lost"]}, "no_document")
    write_lists({2: ["found"]}, "scored")

    assert len(list(tmp_path.glob("*/run_id=1/list_name=no_result/*.csv"))) > 1
    lines_df = read_audit_lists(spark, str(tmp_path), "bigint")
    assert collect_tuples(
        lines_df.filter("run_id = 1 AND list_name = 'no_result'"), "line_no", "line"
    ) == list(enumerate(keys, 1))
    assert collect_tuples(lines_df.filter("run_id = 2"), "list_name", "line") == [
        ("timings", "found,0.000001"),
        ("write_flags", "found,0"),
    ]


def test_rebuilt_records_preserve_scorer_input(spark, tmp_path):
    documents = {schemas.TD_ROOT: [{"siteType": "é", "crops": None}]}
    calls = [
        *(
            call(1, "k", name, "fetch", {"data": documents})
            for name in (TD_STATUS_0, TD_STATUS_1)
        ),
        call(
            1,
            "k",
            TD_STATUS_0,
            "score",
            [{TD_STATUS_0: {"score": 12.5, "input": documents}}],
        ),
    ]
    data_dir = write_tables(
        tmp_path, **make_config_tables(Random(0)), service_calls=calls
    )
    summaries_df = call_log.result_records_from_calls(spark, data_dir, str(tmp_path))
    assert collect_tuples(summaries_df, "results") == [
        (f"{TD_STATUS_0}=12.5000|{TD_STATUS_1}=",)
    ]
    [([scored, failed],)] = collect_tuples(
        spark.read.parquet(str(tmp_path / "record_history" / "run_id=1")),
        "rule_results",
    )
    assert (json.loads(scored["input"]), failed["input"]) == (documents, None)


def test_outbox_has_no_duplicates_after_rerun(spark, odd_dir, tmp_path):
    for _ in range(2):
        messages_df = call_log.alert_feed(spark, odd_dir, str(tmp_path))
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "outbox")), *messages_df.columns
    ) == collect_tuples(messages_df)


def test_unusable_responses_are_quarantined_with_their_bodies(
    spark, odd, odd_dir, tmp_path
):
    bodies = {
        (run_id, key, name, service): body
        for run_id, key, name, service, *_, body in odd["service_calls"]
    }
    verdicts_df = call_log.response_triage(spark, odd_dir, str(tmp_path))
    replies_df = call_log.scorer_reply_parse(spark, odd_dir, str(tmp_path))
    for subdir, service, body_column, rejected_df in [
        ("responses", "fetch", "body", verdicts_df.filter("verdict != 'usable'")),
        ("replies", "score", "rejected_body", replies_df.filter("NOT ok")),
    ]:
        quarantine_df = spark.read.parquet(str(tmp_path / subdir / "state=quarantined"))
        expected = [
            (*ids, bodies[*ids, service])
            for ids in collect_tuples(rejected_df, "run_id", "tpt_id_key", "rule_name")
        ]
        assert (
            expected
            and collect_tuples(
                quarantine_df, "run_id", "tpt_id_key", "rule_name", body_column
            )
            == expected
        )


def test_compaction_from_first_batch_drops_tombstones(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ROW_SCHEMA, ["k"], fan_in=2)
    for batch_id, rows in enumerate(
        [[("a", 0, False), ("b", 0, False)], [("a", 1, True), ("never there", 1, True)]]
    ):
        table.upsert(batch_id, frame(spark, f"{ROW_SCHEMA}, removed boolean", rows))
    assert collect_tuples(table.versions(), "k") == [("b",)]


def test_micro_batches_are_compacted_into_few_directories(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    for batch_id in range(17):
        store.put_batch(
            batch_id,
            frame(
                spark,
                RECORD_SCHEMA,
                [make_record("k", f"2024-01-01T00:00:00.{batch_id}Z")],
            ),
        )
    assert store.history().count() == 17
    assert len({Path(file).parent for file in store.history().inputFiles()}) == 2
