"""Texts as flat NumPy arrays, for the work that tasks do on Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working arrays take a few dozen times the text that they describe.
SLICE_BYTES = 1024 * 1024

T = TypeVar("T")


def make_text_udf(
    of_texts: Callable[[pa.Array], pa.Array],
    of_long_text: Callable[[np.ndarray], pa.Array],
    result_type: str,
) -> Callable[[Column | str], Column]:
    """A column function with one result for each text; see ``by_slices``."""

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map_text_slices(texts, of_texts, of_long_text)))

    return arrow_udf(over_slices, result_type)


def map_text_slices(
    texts: pa.Array,
    of_texts: Callable[[pa.Array], T],
    of_long_text: Callable[[np.ndarray], T],
) -> Iterator[T]:
    """Apply ``of_texts`` to about ``SLICE_BYTES`` of whole texts at a time, with null as empty.

    The bytes of a longer text go to ``of_long_text``, which is to work on it in parts.
    """
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    for part in slice_by_size(sizes, SLICE_BYTES):
        own = texts[part]
        n_long = int(sizes[part][:1].sum() > SLICE_BYTES)
        if n_long:
            yield of_long_text(to_flat_bytes(own[:1])[0])
        if len(own) > 1 or not n_long:
            yield of_texts(own[n_long:])


def split_byte_ranges(
    data: np.ndarray, n_bytes: int, breaks: str = ""
) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about ``n_bytes``, at least one, that meet at white space or at one of ``breaks``."""
    start = 0
    space = re.compile(rf"[\s{re.escape(breaks)}]".encode())
    while len(data) - start > 1.5 * n_bytes and (
        found := space.search(data.data, start + n_bytes)
    ):
        yield start, found.start()
        start = found.start()
    yield start, len(data)


def bytes_to_string_array(data: np.ndarray) -> pa.Array:
    return pa.array([data.tobytes()], pa.binary()).view(pa.string())


def slice_by_size(sizes: np.ndarray | pa.Array, limit: int) -> Iterator[slice]:
    """Consecutive slices, at least one, whose sizes add up to at most ``limit`` plus their first item."""
    bins = np.cumsum(np.asarray(sizes), dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(bins)) + 1).tolist(), len(bins)]
    return map(slice, edges, edges[1:])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start with each size, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run along the last axis; zero for an empty run."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        sums[..., filled] = np.add.reduceat(values, offsets[filled], axis=-1)
    return sums


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``, as binary values."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class WordBatch(NamedTuple):
    """The words of several texts, each followed by one space."""

    data: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> WordBatch:
        data, offsets = to_flat_bytes(texts)
        data = np.insert(data, offsets[1:], 0x20)
        inside = is_word_byte(data)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        data[ends], inside[ends] = 0x20, True
        first_words = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(data[inside], sizes_to_offsets(ends - starts + 1), first_words)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes and offsets of the distinct words, and for every word its number among them."""
        encoded = from_flat_bytes(self.data, self.offsets).dictionary_encode()
        return *to_flat_bytes(encoded.dictionary), encoded.indices.to_numpy()


def chunk_long_text(
    data: np.ndarray,
    step: int,
    overlap: int,
    split: Callable[[pa.Array], WordBatch] = WordBatch.of,
) -> Iterator[pa.Array]:
    """One long text as texts of about ``SLICE_BYTES``, each of which starts with the last ``overlap`` words before it.

    Every part but the last moves on by a multiple of ``step`` words, and the last by at least one. No word is cut.
    """
    held = data[:0]
    for start, end in split_byte_ranges(data, SLICE_BYTES):
        words = split(bytes_to_string_array(np.concatenate([held, data[start:end]])))
        n_passed = max(words.text_offsets[1] - overlap - 1, 0) // step * step
        if n_passed:
            yield bytes_to_string_array(words.data[: words.offsets[n_passed + overlap]])
        held = words.data[words.offsets[n_passed] :]
    yield bytes_to_string_array(held)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-mixed 64-bit hashes of integers, by the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def hash_segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes."""
    places = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return splitmix64(segment_sums(splitmix64(places << 8 | data), offsets))
