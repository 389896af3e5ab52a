"""Tokenisation of texts into sliding word windows, with feature hashing of words and their character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldgauge.llm.arrays import (
    SLICE_BYTES,
    WordBatch,
    from_flat_bytes,
    hash_segments,
    lists,
    sizes_to_offsets,
    runs,
    splitmix64,
    slice_by_size,
    chunk_long_text,
)

WINDOW_WORDS = 48
WINDOW_STRIDE = 40
GRAM_BYTES = 8
N_SLOTS = 2**19


class WordFeatures(NamedTuple):
    """Hashed features of distinct words: one hash slot per word, plus one for each of its character n-grams."""

    word_slots: np.ndarray
    gram_slots: np.ndarray
    gram_offsets: np.ndarray

    def take(self, word_ids: np.ndarray) -> WordFeatures:
        starts = self.gram_offsets[word_ids]
        sizes = self.gram_offsets[word_ids + 1] - starts
        return WordFeatures(
            self.word_slots[word_ids],
            self.gram_slots[runs(starts, sizes)],
            sizes_to_offsets(sizes),
        )


class WindowedTexts(NamedTuple):
    """Windows of word ids, padded with -1, that cover each text in full. Every text has at least one window."""

    spelling: WordFeatures
    windows: np.ndarray
    text_offsets: np.ndarray

    def worst_windows(self, scores: np.ndarray, n_windows: int) -> np.ndarray:
        """Return the indices of each text's ``n_windows`` highest-scoring windows, padded with -1."""
        text_ids = np.repeat(
            np.arange(len(self.text_offsets) - 1), np.diff(self.text_offsets)
        )
        positions = self.text_offsets[:-1, None] + np.arange(n_windows)
        top_windows = np.lexsort((-scores, text_ids)).take(positions, mode="clip")
        return np.where(positions < self.text_offsets[1:, None], top_windows, -1)


def read(texts: pa.Array) -> WindowedTexts:
    """Tokenise texts into windows. A word is a lowercased run of letters, digits and non-ASCII characters."""
    words = _words(texts)
    data, offsets, word_ids = words.distinct()
    starts, ends, text_offsets = _compute_window_bounds(words)
    positions = starts[:, None] + np.arange(WINDOW_WORDS)
    positions[positions >= ends[:, None]] = -1
    return WindowedTexts(
        _hash_word_features(data, offsets),
        np.append(word_ids, np.int32(-1))[positions],
        text_offsets,
    )


def extract_window_texts(texts: pa.Array, window_ids: np.ndarray) -> pa.ListArray:
    """Return the windows in each text's row of ``window_ids`` as strings, in document order.

    Passing one of these strings to ``read`` yields exactly that window.
    """
    words, window_ids = _words(texts), np.sort(window_ids, axis=1)
    starts, ends = (
        words.offsets[bounds[window_ids[window_ids >= 0]]]
        for bounds in _compute_window_bounds(words)[:2]
    )
    window_bytes = from_flat_bytes(
        words.data[runs(starts, ends - starts)], sizes_to_offsets(ends - starts)
    )
    return lists(
        window_bytes.cast(pa.binary()).view(pa.string()),
        sizes_to_offsets((window_ids >= 0).sum(axis=1)),
    )


def split_long_text(data: np.ndarray) -> Iterator[pa.Array]:
    """Split the bytes of one long text into chunks that together produce exactly the same windows."""
    return chunk_long_text(data, WINDOW_STRIDE, WINDOW_WORDS - WINDOW_STRIDE, _words)


def tokenize_in_slices(texts: pa.Array) -> WindowedTexts:
    """Run ``read`` slice by slice to bound working memory. The same word may get a different id in each slice."""
    slices = slice_by_size(pc.binary_length(texts), SLICE_BYTES)
    slice_features, windows, text_offsets = zip(*(read(texts[rows]) for rows in slices))
    word_slots, gram_slots, gram_offsets = zip(*slice_features)
    for word_ids, id_offset in zip(
        windows, sizes_to_offsets([len(slots) for slots in word_slots]).tolist()
    ):
        word_ids[word_ids >= 0] += id_offset

    def concat_offsets(offset_arrays: tuple[np.ndarray, ...]) -> np.ndarray:
        return sizes_to_offsets(
            np.concatenate([np.diff(offsets) for offsets in offset_arrays])
        )

    features = WordFeatures(
        np.concatenate(word_slots),
        np.concatenate(gram_slots),
        concat_offsets(gram_offsets),
    )
    return WindowedTexts(
        features, np.concatenate(windows), concat_offsets(text_offsets)
    )


def _words(texts: pa.Array) -> WordBatch:
    return WordBatch.of(pc.utf8_lower(texts), _is_word_byte)


def _compute_window_bounds(
    words: WordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word index of every window, and the offsets of each text's windows."""
    n_windows = 1 + -(
        -np.maximum(np.diff(words.text_offsets) - WINDOW_WORDS, 0) // WINDOW_STRIDE
    )
    starts = np.repeat(words.text_offsets[:-1], n_windows) + WINDOW_STRIDE * runs(
        np.zeros_like(n_windows), n_windows
    )
    ends = np.minimum(
        starts + WINDOW_WORDS, np.repeat(words.text_offsets[1:], n_windows)
    )
    return starts, ends, sizes_to_offsets(n_windows)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )


def _hash_word_features(data: np.ndarray, offsets: np.ndarray) -> WordFeatures:
    """Hash words and their n-grams into slots.

    One n-gram ends at each byte of a word, including its trailing space, and is truncated at the start of the word.
    """
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    grams = np.zeros(len(data), np.uint64)
    for lookback in range(GRAM_BYTES):
        grams = grams << 8 | np.where(positions >= lookback, np.roll(data, lookback), 0)
    slots = (
        (hashes % N_SLOTS).astype(np.int32)
        for hashes in (hash_segments(data, offsets), splitmix64(grams))
    )
    return WordFeatures(*slots, offsets)
