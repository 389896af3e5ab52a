"""Dictionary-encoded token blocks that look up corpus-wide counts through a request/response exchange with shards.

A table of all words or n-grams does not fit on one machine, and one row per occurrence would be far larger than the
corpus. Instead, each block of a few megabytes pre-aggregates its own n-gram counts, hash-partitions them, and sends one
packed request to each target shard. Each shard sums the counts it receives and responds to every request. An n-gram
takes one entry per block regardless of its frequency, and the number of shards scales with the corpus, so both blocks
and shards are bounded in size.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, monotonically_increasing_id, struct
from pyspark.sql.types import ArrayType, StructType

from fieldgauge.llm.arrays import (
    from_flat_bytes,
    to_flat_bytes,
    lists,
    split_byte_ranges,
)
from fieldgauge.llm.varints import pack, unpack
from fieldgauge.session import checkpoint

BLOCK_BYTES = 4 * 1024 * 1024
SHARD_TOKENS = 2_000_000

# Separator token appended to every text.
BREAK_TOKEN = b"\n"
_SPACE = b" "

BatchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class TokenBlocks:
    """A tokenized corpus. Each row of ``frame`` is one block and can be read as a ``TokenBlock``."""

    frame: DataFrame
    n_shards: int

    @classmethod
    def of(cls, docs_df: DataFrame, n_carried: int, breaks: str = "") -> TokenBlocks:
        """Tokenize ``text`` on ASCII whitespace, lowercasing A to Z and treating nulls as empty strings.

        Each character in ``breaks`` also becomes a ``BREAK_TOKEN``. The other columns of ``docs_df`` are stored as the
        blocks' rows. A long text spans several blocks, so each block starts with the preceding ``n_carried`` tokens.
        """
        schema = StructType.fromDDL(
            "n_tokens long, tokens binary, words binary, lengths array<long>"
        )
        schema.add("rows", ArrayType(docs_df.drop("text").schema.toNullable()))
        split_partition = partial(
            _split_into_blocks,
            breaks=breaks,
            n_carried=n_carried,
            block_bytes=BLOCK_BYTES,
        )
        # Requests refer to block IDs and positions within blocks, so these must stay stable when a task is rerun.
        blocks_df = checkpoint(
            docs_df.mapInArrow(split_partition, schema).withColumn(
                "block", monotonically_increasing_id()
            )
        )
        n_tokens = blocks_df.agg(F.sum("n_tokens")).first()[0] or 0
        return cls(
            blocks_df,
            max(
                -(-n_tokens // SHARD_TOKENS),
                docs_df.sparkSession.sparkContext.defaultParallelism,
            ),
        )

    def apply(
        self,
        block_fn: Callable[[TokenBlock], Iterable[pa.RecordBatch]],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return the resulting rows."""

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from block_fn(TokenBlock(batch.slice(row_index, 1)))

        return self.frame.mapInArrow(process_partition, schema)

    def answers(
        self,
        requests_df: DataFrame,
        shard_fn: BatchFunction,
        schema: str,
        *extra_keys: str,
    ) -> DataFrame:
        """Group requests by shard and ``extra_keys``, and apply ``shard_fn`` to each group, sorted by block."""

        def process_shard(table: pa.Table) -> pa.Table:
            [batch] = table.sort_by("block").combine_chunks().to_batches()
            return pa.Table.from_batches(shard_fn(batch))

        group_keys = ["shard", *extra_keys]
        return (
            requests_df.repartition(self.n_shards, *group_keys)
            .groupBy(*group_keys)
            .applyInArrow(process_shard, schema)
        )

    def with_answers(self, name: str, responses_df: DataFrame) -> TokenBlocks:
        """Join each block's responses as column ``name``. The blocks are shuffled only once across chained calls."""
        response_col = struct("shard", *responses_df.drop("block", "shard").columns)
        grouped_df = (
            responses_df.repartition(self.n_shards, "block")
            .groupBy("block")
            .agg(collect_list(response_col).alias(name))
        )
        blocks_df = (
            self.frame
            if "has_answers" in self.frame.columns
            else self.frame.repartition(self.n_shards, "block")
        )
        joined_df = blocks_df.join(grouped_df.hint("merge"), "block", "left")
        return replace(self, frame=joined_df.withColumn("has_answers", lit(True)))

    def without_words(self) -> TokenBlocks:
        return replace(self, frame=self.frame.drop("words"))


class TokenBlock:
    """A single block, whose ``tokens`` are indices into ``words``.

    The first ``n_carried`` tokens are carried over as context. The rest belong to ``rows``, with ``lengths`` giving
    each row's token count.
    """

    def __init__(self, row: pa.RecordBatch) -> None:
        self._row = row
        self.tokens, _ = unpack(row["tokens"])
        self.rows = row["rows"].flatten()
        self.lengths = row["lengths"].flatten().to_numpy()
        self.n_carried = len(self.tokens) - int(self.lengths.sum())

    @property
    def words(self) -> pa.Array:
        """The block's vocabulary: ``BREAK_TOKEN`` at index 0, followed by the distinct words."""
        return split_words(self._row["words"])

    def per_token(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value for all of its tokens, using zero for carried-over tokens."""
        return np.pad(np.repeat(row_values, self.lengths), (self.n_carried, 0))

    def parcels(
        self, shard_ids: np.ndarray, **columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        routing_columns = {
            "block": pa.repeat(self._row["block"][0], len(shard_ids)),
            "shard": shard_ids.astype(np.int64),
        }
        return pa.record_batch(routing_columns | columns)

    def answers(self, name: str) -> pa.RecordBatch:
        """Return the responses stored in column ``name``, sorted by shard."""
        return pa.RecordBatch.from_struct_array(self._row[name].flatten()).sort_by(
            "shard"
        )


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``values``, returning the run values and run offsets."""
    starts = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return values[starts], np.append(starts, len(values))


def partition_by_shard(
    hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition entries, returning the stable sort order by shard, the non-empty shard IDs and their offsets."""
    shard_ids = (hashes % n_shards).astype(np.min_scalar_type(n_shards))
    sort_order = np.argsort(shard_ids, kind="stable")
    return sort_order, *find_equal_runs(shard_ids[sort_order])


def sum_by_key(keys: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's key ID, assigned in order of first appearance, and the total count for each key."""
    key_ids = keys.dictionary_encode().indices.to_numpy()
    return key_ids, np.bincount(key_ids, counts).astype(np.int64)


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each non-empty segment of words into one space-separated binary value."""
    return pc.binary_join(lists(words, offsets), _SPACE)


def split_words(joined_words: pa.Array) -> pa.Array:
    return pc.split_pattern(joined_words, _SPACE).flatten()


def _build_translation_table(breaks: str) -> bytes:
    replacements = (
        string.ascii_lowercase.encode()
        + _SPACE * len(string.whitespace)
        + BREAK_TOKEN * len(breaks)
    )
    return bytes.maketrans(
        (string.ascii_uppercase + string.whitespace + breaks).encode(), replacements
    )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], breaks: str, n_carried: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    translation_table = _build_translation_table(breaks)
    carried_tokens = pa.array([BREAK_TOKEN] * n_carried, pa.binary())
    for rows in _coalesce_batches(batches, block_bytes):
        data, offsets = to_flat_bytes(rows["text"].fill_null(""))
        n_completed_rows = 0
        for start, end in split_byte_ranges(data, block_bytes, breaks):
            text_ends = (
                offsets[n_completed_rows + 1 : np.searchsorted(offsets, end, "right")]
                - start
            )
            chunk = np.insert(
                np.frombuffer(
                    data[start:end].tobytes().translate(translation_table), np.uint8
                ),
                text_ends,
                *BREAK_TOKEN,
            )
            tokens, token_starts = _tokenize(chunk)
            row_boundaries = np.searchsorted(
                token_starts, text_ends + np.arange(len(text_ends)), "right"
            )
            lengths = np.trim_zeros(
                np.diff(row_boundaries, prepend=0, append=len(tokens)), "b"
            )
            tokens = pa.concat_arrays([carried_tokens, tokens])
            yield _encode_block(
                tokens,
                lengths,
                rows.drop_columns("text").slice(n_completed_rows, len(lengths)),
            )
            carried_tokens = tokens[len(tokens) - n_carried :]
            n_completed_rows = n_completed_rows + len(text_ends)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``n_bytes``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= n_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _tokenize(data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split normalized text into word and break tokens, returning the tokens and their start offsets."""
    is_break = data == ord(BREAK_TOKEN)
    is_token = data != ord(_SPACE)
    follows_word = np.append(False, is_token[:-1] & ~is_break[:-1])
    is_start = is_break | (is_token & ~follows_word)
    token_bytes = data[is_token]
    offsets = np.append(np.flatnonzero(is_start[is_token]), len(token_bytes))
    return from_flat_bytes(token_bytes, offsets).cast(pa.binary()), np.flatnonzero(
        is_start
    )


def _encode_block(
    tokens: pa.Array, lengths: np.ndarray, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Dictionary-encode a block, giving frequent words low IDs so that they pack into single-byte varints."""
    encoded = pa.concat_arrays([pa.array([BREAK_TOKEN]), tokens]).dictionary_encode()
    token_ids = encoded.indices.to_numpy()[1:]
    frequency_order = np.append(
        0, 1 + np.argsort(-np.bincount(token_ids)[1:], kind="stable")
    )
    columns = {
        "n_tokens": [len(token_ids)],
        "tokens": pack(np.argsort(frequency_order)[token_ids], [0, len(token_ids)]),
        "words": join_words(
            encoded.dictionary.take(frequency_order), [0, len(frequency_order)]
        ),
        "lengths": lists(lengths, [0, len(rows)]),
        "rows": lists(rows.to_struct_array(), [0, len(rows)]),
    }
    return pa.record_batch(columns)
