"""Tests for stored record lookup, compression, decompression and rescoring against a pure-Python reference."""

import json
import zlib
from datetime import datetime, timedelta

import pytest
from fieldgauge.operators import records
from fieldgauge.scoring.scorer import build_score_report
from fieldgauge.sources import schemas
from tests.builders import make_rule_result, frame, make_record
from tests.comparing import collect_tuples


@pytest.fixture(scope="module")
def stored(odd) -> list[dict]:
    return list(
        {
            (row["tpt_id_key"], row["timestamp"]): row for row in odd["stored_results"]
        }.values()
    )


def decompress_input(row):
    try:
        return zlib.decompress(row["compressed_input"]).decode()
    except (zlib.error, UnicodeDecodeError):
        return None


def is_compressed(row, rule_result):
    return rule_result["input"] == "{}" and row["compressed_input"] is not None


def recency_key(row):
    datetime_part, millis = row["timestamp"].removesuffix("Z").split(".")
    return row["trial_year"] or 0, datetime.fromisoformat(datetime_part) + timedelta(
        milliseconds=int(millis)
    )


def test_compression_round_trips_and_is_idempotent(spark):
    rows = [
        make_record("small", "2024-01-01T00:00:00.0Z", make_rule_result(text="é" * 5)),
        make_record(
            "large",
            "2024-01-01T00:00:00.0Z",
            make_rule_result("B", text="b" * 50),
            make_rule_result("A", text="é" * 6),
            make_rule_result("0"),
        ),
    ]
    original_df = frame(spark, schemas.STORED_RESULTS_SCHEMA, rows)
    compressed_df = records.compress_records(original_df, max_bytes=10)
    assert collect_tuples(compressed_df, "tpt_id_key", "moved_rule") == [
        ("large", "A"),
        ("small", None),
    ]
    compressed_df = compressed_df.select(*original_df.columns)
    assert collect_tuples(
        records.compress_records(compressed_df, max_bytes=10), "moved_rule"
    ) == [(None,), (None,)]
    assert collect_tuples(
        records.decompress_records(compressed_df), *original_df.columns
    ) == collect_tuples(original_df)
