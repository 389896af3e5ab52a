"""Varint encoding (seven bits per byte) for sequences of non-negative integers, to reduce shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fieldgauge.llm.arrays import from_flat_bytes, to_flat_bytes, sizes_to_offsets


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence as one binary value.

    Integers are little-endian, with the continuation (high) bit set on every byte but the last.
    """
    remaining = values.astype(np.int64)
    max_bytes = max(1, -(-int(remaining.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(remaining), max_bytes), np.uint8)
    sizes = np.ones(len(remaining), np.uint8)
    for byte_index in range(max_bytes):
        has_more = (remaining > 127).view(np.uint8)
        encoded[:, byte_index] = remaining.astype(np.uint8) & 127 | has_more << 7
        sizes += has_more
        remaining >>= 7
    is_used = np.tri(max_bytes + 1, max_bytes, -1, bool).take(sizes, axis=0)
    return from_flat_bytes(
        encoded.compress(is_used.ravel()), sizes_to_offsets(sizes)[offsets]
    ).cast(pa.binary())


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into values and offsets."""
    data, offsets = to_flat_bytes(packed)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for lookback in range(1, sizes.max(initial=1)):
        values = np.where(
            sizes > lookback, values << 7 | data[ends - lookback] & 127, values
        )
    return values, np.searchsorted(ends, offsets)


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode and ``pack`` the sequences, which must be non-empty and in ascending order."""
    deltas = np.diff(values.astype(np.int64), prepend=0)
    starts = offsets[:-1]
    deltas[starts] = values[starts]
    return pack(deltas, offsets)


def unpack_ascending(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = unpack(packed)
    prefix_sums = sizes_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
