"""Vectorized Hamming distance search over 64-bit values, using a bit-sliced (vertical bit plane) layout."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fieldgauge.llm.arrays import runs, slice_by_size

LANES = 64
PLANES_PER_STEP = 8
BLOCKS_PER_BATCH = 8192

_ALL_LANES_MASK = np.uint64(2**64 - 1)


def find_near_pairs(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of pairs (i, j) with ``starts[i] <= j < ends[i]`` and Hamming distance <= ``radius``."""
    planes = _to_bit_planes(values)
    n_blocks = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    for batch_slice in slice_by_size(n_blocks, BLOCKS_PER_BATCH):
        probe_indices = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), n_blocks[batch_slice]
        )
        block_ids = runs(starts[batch_slice] // LANES, n_blocks[batch_slice])
        lane_masks = _lane_mask_from(
            starts[probe_indices] - block_ids * LANES
        ) & ~_lane_mask_from(ends[probe_indices] - block_ids * LANES)
        matches, lane_masks = _find_lanes_within_radius(
            planes, values[probe_indices], block_ids, lane_masks, radius
        )
        row_indices, lane_indices = np.nonzero(_unpack_bits(lane_masks))
        yield probe_indices[matches][row_indices], block_ids[matches][
            row_indices
        ] * LANES + lane_indices


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes: word ``[p, b]`` holds bit p of the 64 values in block b, one per lane."""
    bits = _unpack_bits(np.pad(values, (0, -len(values) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane >= LANES,
        np.uint64(0),
        _ALL_LANES_MASK << first_lane.clip(0, LANES - 1).astype(np.uint64),
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    block_ids: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the masked lanes of its block; return the matching probes' indices and lane masks.

    ``counter[d]`` holds bit d of every lane's running distance. A block is pruned once all its lanes exceed ``radius``.
    """
    active_indices = np.arange(len(probes))
    counter = np.zeros(
        (max(radius, PLANES_PER_STEP - 1).bit_length(), len(probes)), np.uint64
    )
    for first_bit in range(0, 64, PLANES_PER_STEP):
        carries = [
            planes[bit][block_ids] ^ -(probes >> bit & 1)
            for bit in range(first_bit, first_bit + PLANES_PER_STEP)
        ]
        for digit in counter:
            carries = _carry_save_add(digit, carries)
        lane_masks &= ~(carries[0] | _exceeds_limit(counter, radius))
        remaining = np.flatnonzero(lane_masks)
        active_indices, probes, block_ids, lane_masks, counter = (
            active_indices[remaining],
            probes[remaining],
            block_ids[remaining],
            lane_masks[remaining],
            counter[:, remaining],
        )
    return active_indices, lane_masks


def _carry_save_add(digit: np.ndarray, addends: list[np.ndarray]) -> list[np.ndarray]:
    """Add one-bit addends to ``digit`` in place, two at a time, and return the carries for the next digit."""
    carries = []
    for a, b in zip(addends[::2], [*addends[1::2], np.uint64(0)]):
        partial_sum = a ^ b
        carries.append(a & b | digit & partial_sum)
        digit ^= partial_sum
    return carries


def _exceeds_limit(counter: np.ndarray, limit: int) -> np.ndarray:
    greater_mask = np.zeros_like(counter[0])
    for position, digit in enumerate(counter):
        greater_mask = (
            digit & greater_mask if limit >> position & 1 else digit | greater_mask
        )
    return greater_mask
