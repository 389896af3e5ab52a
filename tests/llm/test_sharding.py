"""Tests that shards are balanced by byte size and have contiguous slot numbers."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest

from fieldgauge.llm.sharding import assign_shards, write_shards
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed rows: a third share the same text, and many other texts appear twice."""
    rng = Random(1)
    texts = [random_prose(rng, int(rng.lognormvariate(2.5, 0.8))) for _ in range(1500)]
    return [
        *enumerate(
            texts
            + texts[:500]
            + ["the same text again and again, a thousand times"] * 1000
        )
    ]


def assert_valid_sharding(
    sharded_rows: list[dict], input_rows: list[tuple], n_shards: int
) -> None:
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        input_rows
    )
    assert all(
        row["size"] == len((row["text"] or "").encode()) + 16 for row in sharded_rows
    )
    assert {row["shard"] for row in sharded_rows} <= set(range(n_shards))
    mean_shard_size = sum(row["size"] for row in sharded_rows) / n_shards
    max_row_size = max(row["size"] for row in sharded_rows)
    for shard in range(n_shards):
        rows_in_shard = [row for row in sharded_rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in rows_in_shard) == list(
            range(len(rows_in_shard))
        )
        assert abs(sum(row["size"] for row in rows_in_shard) - mean_shard_size) <= max(
            mean_shard_size / 32, max_row_size
        )


def test_shards_are_balanced_and_split_only_oversized_groups(spark, rows):
    sharded_rows = collect_dicts(
        assign_shards(documents(spark, rows), 7, part_bytes=10_000)
    )
    assert_valid_sharding(sharded_rows, rows, 7)
    shards_by_text = defaultdict(set)
    size_by_text = Counter()
    for row in sharded_rows:
        shards_by_text[row["text"]].add(row["shard"])
        size_by_text[row["text"]] += row["size"]
    assert len(shards_by_text[rows[-1][1]]) > 1
    assert all(
        len(shards_by_text[text]) == 1
        for text, size in size_by_text.items()
        if size < size_by_text.total() / 7 / 32
    )


def test_shard_sizes_are_nearly_equal_for_many_small_texts(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "concat(id, repeat('x', int(id % 50))) AS text"
    )
    sizes = [
        size
        for _, size in collect_tuples(
            assign_shards(docs_df, 3).groupBy("shard").sum("size")
        )
    ]
    assert sizes == pytest.approx([sum(sizes) / 3] * 3, rel=1 / 512)


def test_shard_boundaries_match_exact_quantiles_of_sorted_rows(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat(id, repeat('x', int(id % 50))) AS text"
    )
    sharded_rows = collect_tuples(
        assign_shards(docs_df, 5), "xxhash64(text)", "shard", "slot", "size"
    )
    assert [row[1:3] for row in sharded_rows] == sorted(
        row[1:3] for row in sharded_rows
    )
    end_offsets = dict(
        zip(
            (row[1] for row in sharded_rows), accumulate(row[3] for row in sharded_rows)
        )
    )
    assert list(end_offsets.values()) == pytest.approx(
        [end_offsets[4] * n / 5 for n in range(1, 6)], abs=end_offsets[4] / 5 / 512
    )


def test_result_is_independent_of_input_partitioning(spark, rows):
    single_partition_df, multi_partition_df = (
        documents(spark, input_rows, n)
        for input_rows, n in ((rows[:600], 1), (rows[:600][::-1], 5))
    )
    assert collect_tuples(assign_shards(single_partition_df, 3)) == collect_tuples(
        assign_shards(multi_partition_df, 3)
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    duplicate_rows = [(None, None)] * 400 + [(1, "a")] * 200
    assert_valid_sharding(
        collect_dicts(assign_shards(documents(spark, duplicate_rows), 4)),
        duplicate_rows,
        4,
    )


@pytest.mark.parametrize("n_shards", [1, 40])
def test_handles_edge_case_rows_and_conflicting_columns(spark, n_shards):
    sharded_rows = collect_dicts(
        assign_shards(
            with_conflicting_columns(documents(spark, make_edge_case_rows())), n_shards
        )
    )
    assert_valid_sharding(sharded_rows, make_edge_case_rows(), n_shards)
    assert {(row["key"], row["part"], row["a.b"]) for row in sharded_rows} == {
        ("extra",) * 3
    }


def test_empty_table_has_no_shards(spark):
    assert collect_tuples(assign_shards(documents(spark, []), 4)) == []


def test_written_files_contain_consecutive_slots(spark, rows, tmp_path):
    write_shards(documents(spark, rows[:300]), str(tmp_path / "shards"), 3)
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(slots_per_file) == 3 and sum(map(len, slots_per_file)) == 300
    assert all(slots == list(range(len(slots))) for slots in slots_per_file)
