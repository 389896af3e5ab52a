"""Tests that split records are reassembled byte for byte or quarantined. All corruption is simulated."""

import zlib
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import expr

from fieldgauge.operators import parts, records
from fieldgauge.sinks.items import read_items, write_items
from fieldgauge.sources import schemas
from tests.builders import make_rule_result, frame, make_record
from tests.comparing import collect_dicts, collect_tuples

TIMESTAMP = "2024-01-01T00:00:00.7Z"


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        make_record(
            "long",
            TIMESTAMP,
            make_rule_result("B", text='é"𝔸\\\n' * 700),
            make_rule_result("A", None, None),
            make_rule_result("C", "0.01", [None], ""),
        ),
        make_record(
            "zipped",
            TIMESTAMP,
            make_rule_result(text="{}"),
            year=None,
            compressed=Random(0).randbytes(3000),
        ),
        make_record("bare", TIMESTAMP, compressed=b""),
        make_record(
            "labels",
            TIMESTAMP,
            make_rule_result(gaps=[f"ü{n}" for n in range(900)]),
            None,
        ),
        make_record(None, None) | {"rule_results": None, "doc_type": None},
    ]
    return frame(spark, schemas.STORED_RESULTS_SCHEMA, rows)


@pytest.mark.parametrize("max_bytes", [131, 1000, 409_600])
def test_split_and_reassemble_round_trips_regardless_of_item_order(stored, max_bytes):
    items_df = parts.split_records(stored, max_bytes)
    for item in collect_dicts(items_df.withColumn("size", parts.item_bytes())):
        key_text = (item["tpt_id_key"] or "") + (item["timestamp"] or "")
        assert (
            len(
                key_text.encode()
                + item["record_sha256"]
                + item["checksum"]
                + item["payload"]
            )
            + 8
            == item["size"]
        )
        assert item["size"] == max_bytes or (
            item["size"] < max_bytes and item["part"] == item["n_parts"]
        )
    reassembled_df = parts.reassemble_records(
        items_df.union(items_df).orderBy("checksum")
    )
    assert collect_tuples(
        reassembled_df.filter("state = 'complete'"), *stored.columns
    ) == collect_tuples(stored)


def test_quarantine_reports_missing_and_corrupt_parts(spark, stored, tmp_path):
    items_df = parts.split_records(stored, 1000).filter(
        "(tpt_id_key = 'long' AND part IN (2, n_parts)) IS NOT TRUE"
    )
    corrupted_columns = {
        "payload": expr(
            "IF(tpt_id_key = 'zipped' AND part = 3, substr(payload, 2), payload)"
        ),
        "n_parts": expr("IF(tpt_id_key = 'bare', 2000000000, n_parts)"),
    }
    items_df.withColumns(corrupted_columns).write.parquet(str(tmp_path / "items"))
    read_items(spark, str(tmp_path / "items"), str(tmp_path))
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "quarantined_records")).drop("timestamp")
    ) == [
        ("bare", 2_000_000_000, [], [1]),
        ("long", 8, [2, 8], []),
        ("zipped", 4, [], [3]),
    ]
    complete_df = spark.read.parquet(str(tmp_path / "complete_records"))
    assert complete_df.dtypes == stored.dtypes and collect_tuples(
        complete_df, "tpt_id_key"
    ) == [(None,), ("labels",)]


def test_record_is_compressed_before_splitting(spark, tmp_path):
    first_input, second_input = "a" * 5000, "b" * 5000
    rows = [
        make_record("one", TIMESTAMP, make_rule_result(text=first_input)),
        make_record(
            "two",
            TIMESTAMP,
            make_rule_result("S", text=second_input),
            make_rule_result(text=first_input),
        ),
    ]
    write_items(
        frame(spark, schemas.STORED_RESULTS_SCHEMA, rows * 2),
        str(tmp_path),
        max_bytes=2000,
    )
    result_df = read_items(
        spark, str(tmp_path / "record_items"), str(tmp_path)
    ).withColumn("sha", records.inputs_digest())
    assert collect_tuples(result_df, "n_items", "compressed_input", "sha") == [
        (
            1,
            zlib.compress(first_input.encode()),
            sha256(first_input.encode()).hexdigest(),
        ),
        (
            3,
            zlib.compress(first_input.encode()),
            sha256((first_input + second_input).encode()).hexdigest(),
        ),
    ]


def test_raises_when_size_limit_is_too_small_for_payload(stored):
    with pytest.raises(Exception, match="no room"):
        parts.split_records(stored.filter("tpt_id_key = 'long'"), 80).collect()
