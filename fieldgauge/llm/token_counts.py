"""Token counts that update incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree. A leaf is a run of pre-tokens, and every node holds the character and token counts
of its subtree. Leaves are split only at stable boundaries (see ``is_firm_cut``), such as the end of a run of letters,
because no pre-token depends on text beyond them. The tree is a flat array: node 1 is the root, node n has children 2n
and 2n + 1, and unused leaves are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size, when

from fieldgauge.frames import unique_column_names
from fieldgauge.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    slice_by_size,
    make_text_udf,
)
from fieldgauge.llm.bpe import Vocabulary

LEAF_CHARS = 256
CHARS, TOKENS = 0, 1

_TREE_TYPE = pa.list_(pa.int32())
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "token_tree": _TREE_TYPE, "n_reencoded_chars": pa.int64()}
)


class _Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class _EditRegion(NamedTuple):
    """A run of adjacent leaves affected by edits: its node range, its character range and the edits within it."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    edits: list[_Edit]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` (0 for null or empty text) and the ``token_tree`` column required by ``apply_edits``.

    Rows are processed independently. The result can be persisted and edited later.
    """
    tree_udf = make_text_udf(
        *(
            partial(fn, vocabulary=vocabulary)
            for fn in (_build_trees, _build_long_text_tree)
        ),
        "array<int>",
    )
    return docs.withColumn("token_tree", tree_udf("text")).withColumn(
        "n_tokens", _root_token_count()
    )


def apply_edits(
    counted_df: DataFrame, edits: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Apply edits to the output of ``count_tokens``, updating ``text``, ``token_tree`` and ``n_tokens``.

    ``edits`` is an array of (start, end, replacement) structs, in code points of the current text, end exclusive.
    Only leaves that contain an edit or an adjacent character are re-encoded; ``n_reencoded_chars`` reports their total
    length. Rows without edits are unchanged, and their text never leaves the JVM.

    Positions are clamped to the text, and null text is treated as empty. An edit with a null start or end is ignored,
    and a null replacement is a deletion. An edit that starts inside an earlier one only extends that edit's range.
    """

    @arrow_udf("text string, token_tree array<int>, n_reencoded_chars long")
    def edit_udf(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        slices = slice_by_size(pc.binary_length(texts), SLICE_BYTES)
        return pa.concat_arrays(
            [
                _apply_edits_batch(
                    texts[rows], trees[rows], edit_lists[rows], vocabulary
                )
                for rows in slices
            ]
        )

    edits_col, result_col = unique_column_names(counted_df.columns, "edits", "result")
    udf_inputs = [
        when(size(edits_col) > 0, col(name))
        for name in ("text", "token_tree", edits_col)
    ]
    edited_df = counted_df.withColumn(edits_col, edits).withColumn(
        result_col, edit_udf(*udf_inputs)
    )
    defaults = {
        "text": col("text"),
        "token_tree": col("token_tree"),
        "n_reencoded_chars": lit(0),
    }
    updated_df = edited_df.withColumns(
        {
            name: coalesce(col(result_col)[name], default)
            for name, default in defaults.items()
        }
    )
    return updated_df.withColumn("n_tokens", _root_token_count()).drop(
        edits_col, result_col
    )


def _root_token_count() -> Column:
    return col("token_tree")[2 + TOKENS].cast("long")


def _build_trees(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    return pa.array(
        [
            _build_segment_tree(leaves).ravel()
            for leaves in _encode_leaves(texts, vocabulary)
        ],
        _TREE_TYPE,
    )


def _build_long_text_tree(data: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    leaves = np.concatenate(
        [
            _encode_leaves(chunk, vocabulary)[0]
            for chunk in vocabulary.pre_tokenizer.parts(data)
        ]
    )
    return pa.array([_build_segment_tree(leaves).ravel()], _TREE_TYPE)


def _encode_leaves(texts: pa.Array, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Encode the texts and return the character and token counts of each text's leaves."""
    split = vocabulary.pre_tokenizer.split(texts)
    token_offsets = sizes_to_offsets(
        vocabulary.encode_pieces(split.pieces).value_lengths().to_numpy()
    )
    starts = split.char_offsets[:-1]
    boundaries = np.flatnonzero(
        vocabulary.pre_tokenizer.is_firm_cut(
            split.chars[starts - 1], split.chars[starts]
        )
    )
    text_starts = split.text_offsets[
        np.searchsorted(split.text_offsets, boundaries, "right") - 1
    ]
    buckets = (
        split.char_offsets[boundaries] - split.char_offsets[text_starts]
    ) // LEAF_CHARS
    is_first_in_bucket = (np.diff(buckets, prepend=0) != 0) | (
        np.diff(text_starts, prepend=-1) != 0
    )
    leaf_bounds = np.union1d(
        boundaries[is_first_in_bucket & (buckets > 0)], split.text_offsets
    )
    leaves = np.diff(
        np.stack([split.char_offsets[leaf_bounds], token_offsets[leaf_bounds]], axis=1),
        axis=0,
    )
    leaf_offsets = np.searchsorted(leaf_bounds, split.text_offsets).tolist()
    return [leaves[start:end] for start, end in zip(leaf_offsets, leaf_offsets[1:])]


def _build_segment_tree(leaves: np.ndarray) -> np.ndarray:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros((2 * capacity, 2), np.int32)
    tree[capacity : capacity + len(leaves)] = leaves
    _update_ancestor_sums(tree, capacity, 2 * capacity - 1)
    return tree


def _update_ancestor_sums(tree: np.ndarray, first: int, last: int) -> None:
    """Recompute the sums for all ancestors of nodes ``first`` through ``last``."""
    while first > 1:
        first, last = first // 2, last // 2
        tree[first : last + 1] = (
            tree[2 * first : 2 * last + 2 : 2] + tree[2 * first + 1 : 2 * last + 2 : 2]
        )


def _find_leaf(tree: np.ndarray, position: int) -> tuple[int, int]:
    """Return the node index and start offset of the leaf containing ``position``, which is clamped to the text."""
    position = max(0, min(position, int(tree[1, CHARS]) - 1))
    node, start = 1, 0
    while 2 * node < len(tree):
        node *= 2
        if position >= start + tree[node, CHARS]:
            start += int(tree[node, CHARS])
            node += 1
    return node, start


def _apply_edits_batch(
    texts: pa.Array, trees: pa.ListArray, edit_lists: pa.Array, vocabulary: Vocabulary
) -> pa.Array:
    """Apply edits to a batch of documents, encoding all affected regions in one call."""
    pending = {}
    for row, raw_edits in enumerate(edit_lists.to_pylist()):
        if raw_edits:
            text, tree = (
                texts[row].as_py(),
                trees[row].values.to_numpy().reshape(-1, 2).copy(),
            )
            edits = _to_disjoint_edits(raw_edits, len(text))
            regions = _find_edit_regions(tree, edits)
            patches = [
                _splice_text(text, region.start, region.end, region.edits)
                for region in regions
            ]
            pending[row] = (
                _splice_text(text, 0, len(text), edits),
                tree,
                regions,
                patches,
            )

    new_leaves = iter(
        _encode_leaves(
            pa.array(
                [
                    patch
                    for *_, row_patches in pending.values()
                    for patch in row_patches
                ],
                pa.string(),
            ),
            vocabulary,
        )
    )
    results = [None] * len(texts)
    for row, (text, tree, regions, patches) in pending.items():
        results[row] = (
            text,
            _replace_leaves(tree, regions, new_leaves).ravel(),
            sum(map(len, patches)),
        )
    return pa.array(results, _EDIT_RESULT_TYPE)


def _to_disjoint_edits(raw_edits: list[dict | None], length: int) -> list[_Edit]:
    valid_edits = [
        edit
        for edit in raw_edits
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    edits = []
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], 0), length)
        end = min(max(edit["end"], start), length)
        if edits and start < edits[-1].end:
            edits[-1] = edits[-1]._replace(end=max(end, edits[-1].end))
        else:
            edits.append(_Edit(start, end, edit["replacement"] or ""))
    return edits


def _find_edit_regions(tree: np.ndarray, edits: list[_Edit]) -> list[_EditRegion]:
    """Group edits into leaf regions, padding each edit by one character per side so region boundaries stay valid."""
    regions = []
    for edit in edits:
        first_leaf, start = _find_leaf(tree, edit.start - 1)
        last_leaf, last_start = _find_leaf(tree, edit.end)
        if not regions or regions[-1].last_leaf < first_leaf:
            regions.append(_EditRegion(first_leaf, last_leaf, start, start, []))
        regions[-1] = regions[-1]._replace(
            last_leaf=last_leaf, end=last_start + int(tree[last_leaf, CHARS])
        )
        regions[-1].edits.append(edit)
    return regions


def _splice_text(text: str, start: int, end: int, edits: list[_Edit]) -> str:
    pieces = []
    for edit in edits:
        pieces += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join(pieces) + text[start:end]


def _replace_leaves(
    tree: np.ndarray, regions: list[_EditRegion], new_leaves: Iterator[np.ndarray]
) -> np.ndarray:
    """Write each region's new leaves into its existing slots, merging up to two leaves per slot if needed.

    If a region still overflows, the tree is rebuilt from the leaf counts.
    """
    overflows = []
    for region, leaves in zip(regions, new_leaves):
        slots = tree[region.first_leaf : region.last_leaf + 1]
        slots[:] = 0
        if len(leaves) > 2 * len(slots):
            overflows.append((np.full(len(leaves), region.first_leaf), leaves))
        elif len(leaves):
            np.add.at(
                slots,
                np.arange(len(leaves)) * len(slots) // len(leaves),
                leaves.astype(np.int32),
            )
        _update_ancestor_sums(tree, region.first_leaf, region.last_leaf)
    if not overflows:
        return tree
    insert_indices, overflow_leaves = map(np.concatenate, zip(*overflows))
    leaves = np.insert(tree, insert_indices, overflow_leaves, axis=0)[len(tree) // 2 :]
    return _build_segment_tree(leaves[leaves[:, CHARS] > 0])
