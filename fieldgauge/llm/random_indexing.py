"""Word embeddings by random indexing (Kanerva et al., 2000), mean-pooled into one vector per document.

Each feature hashes to a fixed, sparse *index vector* with a few random signs. A word's *form vector* is the sum of the
index vectors of its word-shape features. Its *context vector* is the sum of those of its neighbours across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldgauge.llm.arrays import (
    WordBatch,
    map_text_slices,
    hash_segments,
    lists,
    segment_sums,
    runs,
    splitmix64,
    chunk_long_text,
)

FORM_WIDTH = 64
CONTEXT_WIDTH = 16
SIGNS_PER_INDEX = 4
# Words are hashed into this many context vectors, which bounds the table size regardless of vocabulary size.
N_WORD_SLOTS = 2**15
PASSAGE_WORDS = 512

N_FEATURES = FORM_WIDTH + CONTEXT_WIDTH + 3

_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
_BYTE_CLASS_TABLE = np.array(
    [
        (
            _UPPER
            if char.isupper()
            else (
                _DIGIT
                if char.isdigit()
                else _LOWER if char.isalpha() else _MARK * (char != " ")
            )
        )
        for char in map(chr, range(128))
    ]
    + [0] * 128,
    np.uint8,
)


def compute_context_vectors(docs: DataFrame) -> np.ndarray:
    """Return the L2-normalised context vector of each word slot, as columns. Sums are pre-aggregated per partition."""
    partial_sums = docs.select("text").mapInArrow(
        _sum_context_vectors, "slot long, sums array<long>"
    )
    totals = (
        partial_sums.groupBy("slot")
        .agg(*(F.sum(col("sums")[dim]) for dim in range(CONTEXT_WIDTH)))
        .toArrow()
    )
    vectors = np.zeros((CONTEXT_WIDTH, N_WORD_SLOTS))
    vectors[:, totals["slot"].to_numpy()] = [
        sums.to_numpy() for sums in totals.columns[1:]
    ]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1)).astype(np.float32)


def embed_documents(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Return one row per text: its mean word vector, plus three features that the mean does not capture.

    These are the fraction of words that repeat the previous word, the fraction that are new within their passage, and
    the inverse square root of the length. All three saturate, so a text far longer than any training example is still
    scored on its words.
    """
    return _mean_pool(_sum_word_features(texts, context_vectors))


def embed_long_document(data: np.ndarray, context_vectors: np.ndarray) -> np.ndarray:
    """Compute the same embedding as ``embed_documents`` from the bytes of one long text, in chunks."""
    return _mean_pool(
        sum(
            _sum_word_features(chunk, context_vectors)
            for chunk in chunk_long_text(data, PASSAGE_WORDS, 0)
        )
    )


def _mean_pool(totals: np.ndarray) -> np.ndarray:
    *sums, n_words = totals
    return np.vstack([sums / np.maximum(n_words, 1), (1 + n_words) ** -0.5]).T.astype(
        np.float32
    )


def _sum_word_features(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Return one column per text: the sum of its word vectors, then its repeated, new and total word counts."""
    words = WordBatch.of(texts)
    data, offsets, word_ids = words.distinct()
    vectors = np.concatenate(
        [
            _word_shape_vectors(data, offsets),
            context_vectors[:, _slots(hash_segments(data, offsets))],
        ]
    )
    n_words = np.diff(words.text_offsets)
    passage_starts = (
        np.arange(len(word_ids)) - runs(np.zeros_like(n_words), n_words) % PASSAGE_WORDS
    )
    passage_word_keys = passage_starts << 32 | word_ids
    n_repeats = segment_sums(
        (np.diff(passage_word_keys, prepend=-1) == 0).astype(np.int64),
        words.text_offsets,
    )

    unique_words, counts = np.unique(passage_word_keys, return_counts=True)
    starts = np.searchsorted(unique_words, words.text_offsets << 32)
    unique_words, counts = unique_words & 0xFFFFFFFF, counts.astype(np.float32)
    sums = [
        segment_sums(dimension.take(unique_words) * counts, starts)
        for dimension in vectors
    ]
    return np.array([*sums, n_repeats, np.diff(starts), n_words])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % N_WORD_SLOTS).astype(np.int64)


def _index_vector_entries(
    hashes: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the non-zero entries of the features' index vectors as (indices, signs)."""
    for entry in range(SIGNS_PER_INDEX):
        bits = (hashes >> 20 + 10 * entry & 0x3FF).astype(np.int64)
        yield (bits >> 1) % width, 1.0 - 2 * (bits & 1)


def _word_shape_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each word as a column: character classes, punctuation count, length, leading and trailing punctuation."""
    vectors = np.zeros((FORM_WIDTH, len(offsets) - 1), np.float32)
    if not len(data):
        return vectors
    char_classes = _BYTE_CLASS_TABLE[data]
    punctuation = np.where(char_classes == _MARK, data, 0)
    features = (
        np.bitwise_or.reduceat(char_classes, offsets[:-1]),
        np.minimum(segment_sums((punctuation > 0).astype(np.int32), offsets), 2),
        np.minimum(np.diff(offsets) // 3, 8),
        punctuation[offsets[:-1]],
        punctuation[offsets[1:] - 2],
    )
    for feature_index, values in enumerate(features):
        for indices, signs in _index_vector_entries(
            splitmix64(values, seed=feature_index), FORM_WIDTH
        ):
            vectors[indices, np.arange(len(indices))] += signs
    return vectors


def _sum_context_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(N_WORD_SLOTS * CONTEXT_WIDTH)
    for batch in batches:
        for chunks in map_text_slices(
            batch["text"],
            lambda texts: [texts],
            lambda data: chunk_long_text(data, 1, 1),
        ):
            for texts in chunks:
                _accumulate_neighbours(sums, WordBatch.of(texts))
    sums = sums.astype(np.int64).reshape(N_WORD_SLOTS, CONTEXT_WIDTH)
    slots = np.flatnonzero(sums.any(axis=1))
    slot_sums = lists(sums[slots].ravel(), np.arange(len(slots) + 1) * CONTEXT_WIDTH)
    yield pa.record_batch([slots, slot_sums], ["slot", "sums"])


def _accumulate_neighbours(sums: np.ndarray, words: WordBatch) -> None:
    data, offsets, word_ids = words.distinct()
    hashes = hash_segments(data, offsets)
    has_previous = np.ones(len(word_ids) + 1, bool)
    has_previous[words.text_offsets] = False
    right_positions = np.flatnonzero(has_previous)
    bigrams = word_ids[right_positions - 1].astype(np.int64), word_ids[
        right_positions
    ].astype(np.int64)
    for target_ids, neighbour_ids in (bigrams, bigrams[::-1]):
        row_offsets = (_slots(hashes) * CONTEXT_WIDTH).take(target_ids)
        for indices, signs in _index_vector_entries(hashes, CONTEXT_WIDTH):
            np.add.at(
                sums,
                row_offsets + indices.take(neighbour_ids),
                signs.take(neighbour_ids),
            )
