"""Test streaming jobs with one input file per run, covering restarts and micro-batch replay."""

import re
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from fieldgauge.scoring.rules import PROTOCOL, TD_STATUS_0
from fieldgauge.sources import schemas
from fieldgauge.sources.tables import Tables
from fieldgauge.streaming.calls import FetchScoreMatchJob, ServiceHealthJob
from fieldgauge.streaming.changes import (
    ChangeWindowsJob,
    CleanChangesJob,
    EditSessionsJob,
)
from fieldgauge.streaming.job import StreamJob, build_history_filter
from fieldgauge.streaming.results import RegressionAlertsJob, ScoreTotalsJob
from fieldgauge.streaming.scoring import LiveScoring
from tests.builders import (
    at,
    call,
    make_rule_result,
    frame,
    make_plan_document,
    make_record,
    write_parquet_file,
    write_tables,
)
from tests.comparing import get_physical_plan, count_scanned_rows, collect_tuples
from tests.odd_tables import make_config_tables


def feed_batch(job: StreamJob, *rows, replay: bool = False):
    """Write the rows to a new input file and run the job until all available input is processed.

    With ``replay``, the job first fails after writing the batch but before committing it,
    so the batch is reprocessed on restart.
    """
    input_dir = Path(job.output_dir) / "inbox"
    write_parquet_file(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", job.source_schema, rows
    )
    if replay:
        original_write_batch = job.write_batch

        def write_then_fail(batch_df, batch_id):
            original_write_batch(batch_df, batch_id)
            raise RuntimeError("died before the commit")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="died before"
        ):
            patch.setattr(job, "write_batch", write_then_fail)
            job.catch_up(str(input_dir))
    query = job.start(str(input_dir))
    query.awaitTermination()
    return query


def make_change(key, event_hours, arrival_hours=None):
    return (
        key,
        None if event_hours is None else at(event_hours),
        at(event_hours if arrival_hours is None else arrival_hours),
    )


def make_scored_record(key, second, *scores, year=2022):
    rule_results = [
        make_rule_result(rule_name, score) for rule_name, score in zip("AB", scores)
    ]
    return make_record(
        key, f"2024-01-30T00:00:{second:02}.0Z", *rule_results, year=year
    )


def test_clean_changes_deduplicates_and_quarantines_invalid_rows(spark, tmp_path):
    job = CleanChangesJob(spark, str(tmp_path))
    feed_batch(
        job,
        make_change("a", 0),
        make_change("a", 0),
        make_change("future", 900, 1),
        make_change(None, 1),
        make_change("b", 18),
    )
    rows_at_lateness_limit = [make_change("a", 0, 18), make_change("edge", 0, 18)]
    feed_batch(
        job,
        *rows_at_lateness_limit,
        make_change("late", 0, 18.001),
        make_change("c", None, 19),
        replay=True,
    )
    query = feed_batch(job, make_change("a", 100), make_change("future", 900, 100))

    assert collect_tuples(job.result()) == [
        ("a", at(0)),
        ("a", at(100)),
        ("b", at(18)),
        ("edge", at(0)),
        ("future", at(900)),
    ]
    quarantined_rows = collect_tuples(job.quarantine(), "tpt_id_key", "reason")
    assert quarantined_rows == [
        (None, "no_key"),
        ("c", "no_time"),
        ("late", "too_late"),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_change_windows_aggregate_across_batches(spark, tmp_path):
    job = ChangeWindowsJob(spark, str(tmp_path))
    # On the test date, windows start at 02:00, 07:00 and so on.
    feed_batch(
        job,
        make_change("a", 7),
        make_change("a", 8.5),
        make_change("a", 500),
        make_change(None, 7),
    )
    feed_batch(job, make_change("a", 7), make_change("a", 4, 900), replay=True)
    feed_batch(job, make_change("b", None, 1))
    assert collect_tuples(job.result()) == [
        (at(2), at(8.5), "a", 3, at(4), at(7)),
        (at(7), at(13.5), "a", 3, at(7), at(8.5)),
        (at(497), at(503.5), "a", 1, at(500), at(500)),
    ]


def test_late_edit_merges_two_sessions(spark, tmp_path):
    job = EditSessionsJob(spark, str(tmp_path))
    feed_batch(
        job,
        make_change("a", 1),
        make_change("a", 2),
        make_change("a", 2.5),
        make_change("a", 3.001),
        make_change("b", 1.2),
    )
    assert job.result().count() == 4
    feed_batch(
        job,
        make_change("a", 1.5, 99),
        make_change("a", 2),
        make_change("a", 0.5),
        replay=True,
    )
    feed_batch(job, make_change("a", 0.5), make_change("a", 2.4))
    assert collect_tuples(job.result()) == [
        ("a", at(0.5), at(2.5), 8, at(3)),
        ("a", at(3.001), at(3.001), 1, at(3.501)),
        ("b", at(1.2), at(1.2), 1, at(1.7)),
    ]


def test_late_edit_filters_sessions_by_key_and_prunes_earlier_partitions(
    spark, tmp_path
):
    job = EditSessionsJob(spark, str(tmp_path))
    feed_batch(
        job,
        *(
            make_change(f"key{key}", 24 * day)
            for key in range(150)
            for day in range(10)
        ),
    )
    batch_df = job.prepare(
        frame(
            spark,
            schemas.CHANGE_LOG_SCHEMA,
            [make_change("key7", 24 * 6), make_change("new", 24 * 11)],
        )
    )
    candidate_sessions_df = job.within_reach(batch_df, 1)
    assert collect_tuples(candidate_sessions_df, "tpt_id_key", "first_change") == [
        ("key7", at(24 * day)) for day in range(6, 10)
    ]
    scan_plan = get_physical_plan(candidate_sessions_df).partition(") Exchange")[0]
    assert (
        re.search(r"PartitionFilters: .*day#\d+ >= 2024-02-04", scan_plan)
        and "key7" in scan_plan
    )


def test_late_row_filters_windows_by_key_and_day_partition(spark, tmp_path):
    job = ChangeWindowsJob(spark, str(tmp_path), "1 hour", "1 hour")
    feed_batch(
        job,
        *(
            make_change(f"key{key}", 24 * day)
            for key in range(150)
            for day in range(10)
        ),
    )
    late_rows = [make_change("key7", 24 * 2), make_change("new", 24 * 11)]
    affected_windows_df = job.windows.read(
        1,
        only=build_history_filter(
            job.prepare(frame(spark, schemas.CHANGE_LOG_SCHEMA, late_rows)),
            "window_start",
        ),
    )
    assert (
        collect_tuples(affected_windows_df, "tpt_id_key", "window_start")
        == [("key7", at(48))]
        and count_scanned_rows(affected_windows_df) == 150
    )
    feed_batch(job, *late_rows)
    assert collect_tuples(
        job.result().filter("n_rows > 1"), "tpt_id_key", "window_start"
    ) == [("key7", at(48))]


def test_score_totals_retract_superseded_records(spark, tmp_path):
    job = ScoreTotalsJob(spark, str(tmp_path))
    feed_batch(
        job,
        make_scored_record("a", 5, 40, 100),
        make_scored_record("b", 5, 100),
        make_scored_record("a", 1, None, year=None),
    )
    feed_batch(
        job,
        make_scored_record("a", 6, 70),
        make_scored_record("b", 4, 1),
        make_scored_record("b", 5, 100),
        replay=True,
    )
    assert collect_tuples(job.result()) == [
        ("A", None, 1, 1, 0, Decimal(0)),
        ("A", 2022, 2, 0, 1, Decimal(170)),
    ]


def test_regression_alerts_open_and_close(spark, tmp_path):
    job = RegressionAlertsJob(spark, str(tmp_path))
    feed_batch(
        job,
        make_scored_record("a", 2, 90),
        make_scored_record("a", 3, 85),
        make_scored_record("b", 5, 60),
        make_scored_record("b", 6, None),
    )
    assert collect_tuples(job.result(), "tpt_id_key", "points_lost") == [("a", 5)]
    assert job.alerts.versions().count() == 1
    feed_batch(
        job,
        make_scored_record("a", 4, "85.0001"),
        make_scored_record("b", 2, 80),
        replay=True,
    )
    feed_batch(job, make_scored_record("b", 1, 80), make_scored_record("a", 3, 85))
    assert collect_tuples(job.result()) == [
        ("b", "A", 80, at(seconds=1), 60, at(seconds=5), 20)
    ]


def test_fetch_and_score_calls_match_regardless_of_arrival_order(
    spark, odd_tables, tmp_path
):
    def make_fetch_call(key, documents=({},)):
        return call(
            1, key, TD_STATUS_0, "fetch", {"data": {schemas.TD_ROOT: documents}}
        )

    def make_score_call(key, seconds):
        return call(
            1, key, TD_STATUS_0, "score", status=None, started=at(seconds=seconds)
        )

    job = FetchScoreMatchJob(spark, str(tmp_path), odd_tables.rules())
    feed_batch(
        job,
        make_fetch_call("a"),
        make_score_call("b", 0),
        make_fetch_call("slow"),
        make_fetch_call("empty", []),
        make_score_call("early", -1),
    )
    assert collect_tuples(job.result(), "tpt_id_key", "matched") == [
        ("a", False),
        ("slow", False),
    ]
    feed_batch(
        job, make_score_call("a", 300), make_score_call("slow", 301), replay=True
    )
    feed_batch(
        job,
        make_fetch_call("a"),
        make_fetch_call("b"),
        make_fetch_call("early"),
        make_score_call("empty", 1),
    )
    assert collect_tuples(job.result(), "tpt_id_key", "matched", "scored_at") == [
        ("a", True, at(seconds=300)),
        ("b", True, at()),
        ("early", False, None),
        ("slow", False, None),
    ]


def test_service_health_counts_each_call_once(spark, tmp_path):
    calls = [
        call(n, "k", "R", "fetch", status=status)
        for n, status in enumerate([200] * 5 + [399, 400, None])
    ]
    job = ServiceHealthJob(spark, str(tmp_path))
    feed_batch(
        job,
        *calls[:7],
        calls[0],
        call(1, "k", "R", "score", status=500, started=at(90.99)),
    )
    feed_batch(job, *calls[5:], replay=True)
    assert collect_tuples(job.result()) == [
        ("fetch", at(), 8, 1, 1, 0.25, True),
        ("score", at(90), 1, 0, 1, 1.0, False),
    ]


def test_live_scoring_reloads_documents_between_batches(spark, tmp_path):
    key = "IR22XAB001"
    static_tables = make_config_tables(Random(0)) | {
        "field_testing": [(1, key, "2", 102, 200, "2022")]
    }
    job = LiveScoring(
        Tables(spark, write_tables(tmp_path / "tables", **static_tables)), str(tmp_path)
    )
    feed_batch(
        job, make_change(key, 5), make_change("stranger", 1), make_change(None, 1)
    )
    assert collect_tuples(job.result(), "outcome") == [("no_document",), ("unrouted",)]

    write_tables(
        tmp_path / "tables",
        **static_tables,
        plan_documents=[make_plan_document(key, schemas.PROTOCOL_ROOT)],
    )
    feed_batch(job, make_change(key, 2, 400), make_change(key, None, 400), replay=True)
    assert collect_tuples(
        job.result(), "tpt_id_key", "rule_name", "outcome", "score", "last_change"
    ) == [
        (key, PROTOCOL, "scored", 100.0, at(5)),
        ("stranger", "none", "unrouted", None, at(1)),
    ]
    assert collect_tuples(job.store.history(), "tpt_id_key") == [(key,)]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")), "reason"
    ) == [("no_key",), ("no_time",)]
