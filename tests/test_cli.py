"""Tests for the CLI commands, except the run commands, which are covered in ``test_runs``."""

import pytest

from fieldgauge.cli import main
from fieldgauge.sinks.results import ResultStore
from fieldgauge.sources import schemas
from tests.builders import at, make_rule_result, frame, make_record, write_parquet_file
from tests.comparing import collect_tuples


@pytest.fixture
def command(spark, odd_dir, tmp_path, capsys):
    def run_cli(*args) -> str:
        main(["--data", odd_dir, "--output", str(tmp_path), *map(str, args)], spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_query_writes_intermediate_tables_and_report(command, tmp_path):
    command("query", "approx_changed_keys")
    assert (tmp_path / "daily_key_sketches").is_dir() and (
        tmp_path / "reports" / "approx_changed_keys"
    ).is_dir()


def test_stream_processes_available_data_and_stops(command, tmp_path):
    write_parquet_file(
        tmp_path / "inbox" / "0.parquet",
        schemas.CHANGE_LOG_SCHEMA,
        [("somekey", at(), at())],
    )
    assert "|somekey|" in command("stream", "edit-sessions", tmp_path / "inbox")


def test_merge_results_is_idempotent(command, tmp_path):
    write_parquet_file(
        tmp_path / "batch.parquet",
        schemas.STORED_RESULTS_SCHEMA,
        [make_record("k", "2024-01-01T00:00:00.0Z", make_rule_result())],
    )
    assert "|inserted|1|" in command("merge-results", tmp_path / "batch.parquet")
    assert "|kept|1|" in command("merge-results", tmp_path / "batch.parquet")


def test_extract_accepts_timezone_aware_bounds(spark, command, tmp_path):
    snapshots = []
    for bounds in (
        ["2024-01-30T02:00", "2024-01-30T03:00"],
        ["2024-01-30T04:00+02:00", "2024-01-30T05:00+02:00"],
    ):
        command("extract", *bounds)
        snapshots.append(
            collect_tuples(spark.read.parquet(str(tmp_path / "changed_catalog")))
        )
    assert snapshots[0] == snapshots[1] != []


def nothing_there(root, selection, keys):
    """Return a successful response with no documents, as a stub for the document service."""
    return 200, f'{{"data": {{"{root}": []}}}}'


def test_stream_fetching_exhausts_retries_and_writes_phase_timings(
    spark, odd_tables, command, tmp_path
):
    rows = [
        (key, at(), at())
        for (key,) in collect_tuples(odd_tables.catalog(), "tpt_id_key")
    ]
    write_parquet_file(
        tmp_path / "inbox" / "0.parquet", schemas.CHANGE_LOG_SCHEMA, rows
    )
    transport = f"{__name__}:{nothing_there.__name__}"
    output = command(
        "stream-fetching",
        transport,
        tmp_path / "inbox",
        "--retry-hours",
        1,
        2,
        "--until",
        at(3),
    )
    assert "|given_up|no_document|NULL|2|" in output and "waiting" not in output
    timings_df = spark.read.parquet(
        str(tmp_path / "streams" / "fetching" / "phase_timings")
    )
    assert collect_tuples(
        timings_df.filter("phase = 'addBatch'"), "batch_id", "seconds > 0"
    ) == [(0, True)]


def test_consolidate_reports_superseded_directories(spark, command, tmp_path):
    records_df = frame(
        spark,
        schemas.STORED_RESULTS_SCHEMA,
        [make_record("k", "2024-01-01T00:00:00.0Z", make_rule_result())],
    )
    ResultStore(spark, str(tmp_path)).import_records(records_df)
    command("consolidate")
    [(superseded_dir,)] = collect_tuples(
        spark.read.parquet(str(tmp_path / "reports" / "superseded"))
    )
    assert "/results/run_id=" in superseded_dir and "|k|" in command("lookup", "k")


def test_write_items_and_read_items_round_trip(command, tmp_path):
    command("write-items", "--max-bytes", 500)
    output = command("read-items", tmp_path / "record_items")
    assert "|complete|" in output and "incomplete" not in output
