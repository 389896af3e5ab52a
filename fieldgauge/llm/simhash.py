"""Near-duplicate detection using SimHash fingerprints and exact Hamming distance on bit planes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fieldgauge.llm.arrays import (
    WordBatch,
    sizes_to_offsets,
    segment_sums,
    runs,
    make_text_udf,
    chunk_long_text,
)
from fieldgauge.llm.bit_slices import find_near_pairs
from fieldgauge.llm.components import find_connected_components, union_components
from fieldgauge.llm.rows import select_rows_by_key, row_key
from fieldgauge.session import checkpoint
from fieldgauge.sizing import broadcast_if_small
from fieldgauge.skew import salted_join

HASH_SEED = 42
TILE_SIZE = 8192
MEAN_BUCKET_SIZE = 512

_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text, as a signed long.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    over half the space-joined shingles, duplicates included. A text with fewer than ``shingle_words`` words is one
    shingle; a null or blank text has fingerprint zero.
    """
    hash_batch, hash_long_text = (
        partial(func, shingle_words=shingle_words)
        for func in (_simhash_batch, _simhash_long_text)
    )
    return make_text_udf(hash_batch, hash_long_text, "long")(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row of (doc_id, fingerprint, component_id) per input row; other columns are ignored.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, with no false negatives.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null. Rows
    that share an id are linked based on their texts alone.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    members = salted_join(
        fingerprints,
        _find_representatives(fingerprints, max_distance, tile_size),
        "fingerprint",
        spread_by="key",
    )
    return members.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicates`` component: one with the smallest id, nulls last."""
    representatives = _find_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance, TILE_SIZE
    )
    return select_rows_by_key(docs, representatives.select("leader").distinct())


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build edges (high, low) over distinct ``fingerprint`` values, giving the same components as all near pairs.

    Near fingerprints share a bucket under one of the ``_bucket_masks``. A bucket larger than ``tile_size`` is hashed
    into tiles, and each pair of tiles is compared in its own cell, so no task holds more than two of its tiles at a
    time. Tasks return a spanning forest of their matches rather than every pair.
    """
    masks = _bucket_masks(distinct_fingerprints.count(), max_distance)
    bucket_keys = [
        xxhash64(lit(index), col("fingerprint").bitwiseAND(mask))
        for index, mask in enumerate(masks)
    ]
    bucketed = distinct_fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / tile_size).cast("int").alias("n_tiles")
    )
    tiled = bucketed.join(
        broadcast_if_small(checkpoint(tile_counts.filter("n_tiles > 1"))),
        "bucket",
        "left",
    ).selectExpr(
        "bucket",
        "fingerprint",
        "pmod(hash(fingerprint), ifnull(n_tiles, 1)) AS tile",
        "explode(sequence(0, ifnull(n_tiles, 1) - 1)) AS partner",
    )
    # Hash collisions between cells are harmless: they only cause extra comparisons.
    cells = tiled.selectExpr(
        "shiftleft(xxhash64(bucket, least(tile, partner), greatest(tile, partner)), 1) + int(tile != partner) AS cell",
        "tile > partner AS is_second",
        "fingerprint",
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "is_second")
    return sorted_cells.mapInArrow(
        partial(_build_cell_edges, radius=max_distance), "high long, low long"
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return checkpoint(
        docs.select(
            row_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )


def _find_representatives(
    rows: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the smallest row key in its component, returned as ``leader``."""
    distinct_fingerprints = checkpoint(
        rows.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = find_connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance, tile_size)
    ).toDF("fingerprint", "root")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = checkpoint(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(F.min("key").alias("leader"))
    return salted_join(
        with_roots, representatives, "root", spread_by="fingerprint"
    ).select("fingerprint", "leader")


def _bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two near fingerprints are equal under at least one mask.

    Bits are assigned round-robin to ``max_distance + k`` blocks, and each mask is a combination of k blocks. k grows
    with the number of fingerprints to keep buckets small; the matches found are the same for every k.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15")
    feasible_ks = (
        k
        for k in (1, 2, 3)
        if n_fingerprints <= MEAN_BUCKET_SIZE << 64 * k // (max_distance + k)
    )
    n_blocks = max_distance + next(feasible_ks, 4)
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, n_blocks - max_distance)
    ]


def _simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return _majority_vote(_compute_bit_votes(texts, shingle_words))


def _simhash_long_text(data: np.ndarray, shingle_words: int) -> pa.Array:
    return _majority_vote(
        sum(
            _compute_bit_votes(chunk, shingle_words)
            for chunk in chunk_long_text(data, 1, shingle_words - 1)
        )
    )


def _majority_vote(votes: np.ndarray) -> pa.Array:
    return pa.array(
        np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _compute_bit_votes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """For each text and bit, return the number of shingle hashes with the bit set minus the number with it unset."""
    words = WordBatch.of(pc.ascii_lower(texts))
    n_words = np.diff(words.text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = runs(words.text_offsets[:-1], n_shingles)
    starts = words.offsets[first_words]
    ends = (
        words.offsets[
            first_words + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        ]
        - 1
    )

    data = words.data.tobytes()
    offsets = sizes_to_offsets(n_shingles)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans],
            np.uint64,
        )
        low, high = np.searchsorted(
            offsets, [batch_start, batch_start + len(hashes) - 1], "right"
        )
        bit_counts[low - 1 : high] += _count_bits(
            hashes, (offsets[low - 1 : high + 1] - batch_start).clip(0, len(hashes))
        )
    return 2 * bit_counts - n_shingles[:, None]


def _count_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each bit is set per segment of under 65,536 hashes. Each uint64 packs four 16-bit counters."""
    sums = np.stack(
        [
            segment_sums(hashes >> shift & 0x0001_0001_0001_0001, offsets)
            for shift in range(16)
        ],
        axis=1,
    )
    return (
        sums.astype("<u8")
        .view("<u2")
        .reshape(-1, 16, 4)
        .transpose(0, 2, 1)
        .reshape(-1, 64)
    )


def _build_cell_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by cell, buffering only the last cell of a batch, which may be incomplete."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        pending = [rows[last_cell_start:]]
        if last_cell_start:
            yield _find_spanning_edges(rows[:last_cell_start], radius)
    for rows in pending:
        yield _find_spanning_edges(rows, radius)


def _find_spanning_edges(rows: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Build a spanning forest of near pairs. One-tile cells self-join; two-tile cells (odd ids) compare across tiles."""
    cells, is_second, fingerprints = (
        column.to_numpy(zero_copy_only=False) for column in rows.columns
    )
    indices = np.arange(len(cells))
    cell_ends = np.searchsorted(cells, cells, "right")
    n_second_before = sizes_to_offsets(is_second)
    second_tile_starts = np.where(
        is_second,
        cell_ends,
        cell_ends - (n_second_before[cell_ends] - n_second_before[indices]),
    )
    roots = indices.copy()
    for left, right in find_near_pairs(
        fingerprints.view(np.uint64),
        np.where(cells & 1, second_tile_starts, indices + 1),
        cell_ends,
        radius,
    ):
        roots = union_components(roots, left, right)
    has_edge = fingerprints != fingerprints[roots]
    src = fingerprints[has_edge]
    dst = fingerprints[roots[has_edge]]
    return pa.record_batch(
        [np.maximum(src, dst), np.minimum(src, dst)], ["high", "low"]
    )
