"""Range partitioning into shards of near-equal size, using splitters drawn from a size-weighted sample."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fieldgauge.frames import unique_column_names, with_column_evaluated_once
from fieldgauge.llm.expressions import literal_array
from fieldgauge.session import checkpoint

RANGES_PER_SHARD = 64
EDGE_REFINEMENT_FACTOR = 16
SAMPLES_PER_RANGE = 8
# Bounds the size of the sample and the splitters, the only data collected to the driver.
MAX_RANGES = 100_000

_MIN_LONG = -(2**63)

SortKey = tuple[int, int]
# Sorted keys, each weighted by the number of bytes it represents.
WeightedSample = list[tuple[SortKey, float]]


class _KeyRange(NamedTuple):
    """Exact statistics for the keys between two splitters."""

    number: int
    first: SortKey
    last: SortKey
    n_rows: int
    n_bytes: int


class _ShardPartition(NamedTuple):
    """Adjacent key ranges of one shard, sorted by a single task."""

    first: SortKey
    shard: int
    first_slot: int


def assign_shards(
    docs: DataFrame, n_shards: int, row_overhead: int = 16, part_bytes: int = 64 << 20
) -> DataFrame:
    """Add each row's ``size``, its zero-based ``shard`` and its ``slot``, a consecutive zero-based index in the shard.

    A row's size is its text's UTF-8 byte length (0 if null) plus ``row_overhead``. Rows are ordered by a hash of the
    text and then of the id, so identical texts are adjacent. Splitters divide that order into ranges. Oversized ranges
    are sampled and split again, and ranges containing a shard boundary are split more finely. Identical texts stay in
    one shard unless they exceed 1/32 of it. A shard deviates from the mean size by at most 1/512 of it, or by one
    document or group of identical texts if that is larger. The texts are shuffled once, into partitions of about
    ``part_bytes`` regardless of shard size.

    There are at most ``MAX_RANGES`` ranges. So beyond 1,562 shards the 1/512 bound grows proportionally, and beyond
    3.3 TB a task sorts up to 1/50,000 of all bytes (2 GB at 100 TB) and spills whatever does not fit in memory.

    Every row gets a unique slot, including duplicate rows and rows with a null id. Some shards are empty if there are
    too few rows. The result is independent of input partitioning, unless exact duplicates of one row make a range
    oversized: those can only be distinguished by their position.
    """
    if n_shards < 1 or row_overhead < 1:
        raise ValueError("n_shards and row_overhead must be positive")
    key_col, partition_col = unique_column_names(docs.columns, "key", "part")
    sized = docs.withColumn(
        "size", coalesce(octet_length("text"), lit(0)).cast("long") + row_overhead
    )
    keyed = sized.withColumn(key_col, _key(col("doc_id")))
    ranges, is_balanced = _compute_key_ranges(
        keyed.select(col(key_col).alias("key"), "size"), n_shards, part_bytes
    )
    if not is_balanced:
        keyed = checkpoint(
            sized.withColumn(key_col, _key(monotonically_increasing_id()))
        )
        ranges, _ = _compute_key_ranges(
            keyed.select(col(key_col).alias("key"), "size"), n_shards, part_bytes
        )

    first_keys, shards, first_slots = zip(
        *_group_into_partitions(ranges, n_shards, part_bytes)
    )
    partitioned = keyed.withColumn(
        partition_col, _find_range_index(col(key_col), first_keys[1:])
    ).repartitionById(len(first_keys), col(partition_col))
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col, "size"))
        - 1
    )
    return partitioned.withColumns(
        {
            "shard": literal_array(shards, "int")[col(partition_col)],
            "slot": literal_array(first_slots, "long")[col(partition_col)] + row_index,
        }
    ).drop(key_col, partition_col)


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write the rows to ``output_dir/shard=N`` as Parquet files of consecutive slots. The directory must not exist."""
    sharded = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(output_dir)


def _key(tie_breaker: Column) -> Column:
    return struct(xxhash64("text").alias("group"), xxhash64(tie_breaker).alias("tie"))


def _find_range_index(key: Column, splitters: Sequence[SortKey]) -> Column:
    """Count the sorted splitters that are less than or equal to ``key``, using binary search."""
    if not splitters:
        return lit(0)
    groups, tie_breakers = (literal_array(values, "long") for values in zip(*splitters))

    def advance(index: Column, step: Column) -> Column:
        probe = least(index + step, lit(len(splitters)))
        splitter = struct(
            groups[probe - 1].alias("group"), tie_breakers[probe - 1].alias("tie")
        )
        return when(splitter <= key, probe).otherwise(index)

    steps = [1 << power for power in reversed(range(len(splitters).bit_length()))]
    return aggregate(literal_array(steps, "int"), lit(0), advance)


def _compute_key_ranges(
    records: DataFrame, n_shards: int, part_bytes: int
) -> tuple[list[_KeyRange], bool]:
    """Return the non-empty ranges in key order, and whether every oversized range is a single row."""
    records = checkpoint(records)
    splitters: list[SortKey] = []
    ranges = _collect_range_stats(records, splitters)
    total_bytes = sum(key_range.n_bytes for key_range in ranges)
    coarse_bytes = total_bytes / min(
        MAX_RANGES,
        max(n_shards * RANGES_PER_SHARD, math.ceil(2 * total_bytes / part_bytes)),
    )

    def get_split_size(key_range: _KeyRange, end: int) -> float | None:
        """Return the target size in bytes to split a range into, or None if it should not be split."""
        if key_range.n_bytes > 2 * coarse_bytes:
            return coarse_bytes if key_range.first != key_range.last else None
        crosses_shard_boundary = (end - key_range.n_bytes) * n_shards // total_bytes < (
            end * n_shards - 1
        ) // total_bytes
        fine_bytes = coarse_bytes / EDGE_REFINEMENT_FACTOR
        return (
            fine_bytes
            if crosses_shard_boundary
            and key_range.n_bytes > 2 * fine_bytes
            and key_range.first[0] != key_range.last[0]
            else None
        )

    while True:
        end_offsets = accumulate(key_range.n_bytes for key_range in ranges)
        split_sizes = {
            key_range: size
            for key_range, end in zip(ranges, end_offsets)
            if (size := get_split_size(key_range, end))
        }
        if not split_sizes:
            return ranges, all(
                key_range.n_rows == 1 or key_range.n_bytes <= 2 * coarse_bytes
                for key_range in ranges
            )
        samples = _sample_keys_by_size(records, splitters, split_sizes)
        new_splitters = (
            _choose_splitters(key_range, samples[key_range.number], size)
            for key_range, size in split_sizes.items()
        )
        splitters = sorted(set(splitters).union(*new_splitters))
        ranges = _collect_range_stats(records, splitters)


def _collect_range_stats(
    records: DataFrame, splitters: Sequence[SortKey]
) -> list[_KeyRange]:
    indexed = records.withColumn("number", _find_range_index(col("key"), splitters))
    stats = indexed.groupBy("number").agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return sorted(
        _KeyRange(index, tuple(min_key), tuple(max_key), *totals)
        for index, min_key, max_key, *totals in stats.collect()
    )


def _sample_keys_by_size(
    records: DataFrame,
    splitters: Sequence[SortKey],
    split_sizes: dict[_KeyRange, float],
) -> dict[int, WeightedSample]:
    """Sample keys with probability proportional to size, and group them by range number."""
    intervals = [0.0] * (len(splitters) + 1)
    for key_range, size in split_sizes.items():
        intervals[key_range.number] = size / SAMPLES_PER_RANGE
    indexed = with_column_evaluated_once(
        records, "number", _find_range_index(col("key"), splitters)
    )
    eligible = indexed.withColumn(
        "step", literal_array(intervals, "double")[col("number")]
    ).filter("step > 0")
    key_sizes = eligible.groupBy("number", "step", "key").agg(
        F.sum("size").alias("size")
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(len(splitters)), "key"), 11) / 2.0**53
    )
    samples = defaultdict(list)
    for range_index, interval, key, size in sorted(
        key_sizes.filter(uniform_draw * col("step") < col("size")).collect()
    ):
        samples[range_index].append((tuple(key), max(size, interval)))
    return samples


def _choose_splitters(
    key_range: _KeyRange, sample: WeightedSample, target_bytes: float
) -> list[SortKey]:
    """Choose a splitter roughly every ``target_bytes``, returning at least one.

    While a range holds several distinct texts, each quantile snaps to the boundary of its group of duplicates. A group
    is therefore only split once it has been measured on its own and found to be oversized.
    """
    quantiles, current_bytes = [], 0.0
    for key, weight in sample:
        if current_bytes + weight > target_bytes:
            quantiles.append(key)
            current_bytes = 0.0
        current_bytes += weight
    if key_range.first[0] == key_range.last[0]:
        return [key for key in quantiles if key > key_range.first] or [key_range.last]
    group_counts = Counter(group for group, _ in quantiles)
    groups = [
        *group_counts,
        *(group + 1 for group, count in group_counts.items() if count > 1),
    ]
    return [
        (group, _MIN_LONG)
        for group in groups
        if key_range.first[0] < group <= key_range.last[0]
    ] or [(key_range.last[0], _MIN_LONG)]


def _group_into_partitions(
    ranges: Sequence[_KeyRange], n_shards: int, part_bytes: int
) -> list[_ShardPartition]:
    """Assign each range to the shard containing its byte midpoint, and pack adjacent ranges into partitions."""
    total_bytes = sum(key_range.n_bytes for key_range in ranges)
    partitions = []
    shard_row_counts = Counter()
    byte_offset = 0
    current_bytes = 0
    for key_range in ranges:
        shard = (2 * byte_offset + key_range.n_bytes) * n_shards // (2 * total_bytes)
        if (
            not partitions
            or partitions[-1].shard != shard
            or current_bytes + key_range.n_bytes > part_bytes
        ):
            partitions.append(
                _ShardPartition(key_range.first, shard, shard_row_counts[shard])
            )
            current_bytes = 0
        shard_row_counts[shard] += key_range.n_rows
        byte_offset += key_range.n_bytes
        current_bytes += key_range.n_bytes
    return partitions or [_ShardPartition((_MIN_LONG, _MIN_LONG), 0, 0)]
