"""Per-partition NumPy computations on Arrow batches; Spark combines the partial results.

The module is pickled by value, so executors do not need this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def count_label_sets(
    batches: Iterable[pa.RecordBatch], max_size: int
) -> Iterator[pa.RecordBatch]:
    """Given rows of (rule_name, labels, n), sum ``n`` over the rows that contain each small label itemset.

    Counting by matrix multiplication avoids enumerating the 34,000 triples of a row with sixty labels.
    """
    for batch in batches:
        for rule_name in batch["rule_name"].unique():
            rows = batch.filter(pc.equal(batch["rule_name"], rule_name))
            distinct_labels = rows["labels"].flatten().unique().sort()
            indicator_matrix = np.zeros((len(rows), len(distinct_labels)))
            indicator_matrix[
                pc.list_parent_indices(rows["labels"]),
                pc.index_in(rows["labels"].flatten(), distinct_labels),
            ] = 1
            for itemsets, counts in _count_itemsets(
                indicator_matrix, rows["n"].to_numpy().astype(float), max_size
            ):
                offsets = pa.array(
                    np.arange(len(itemsets) + 1) * itemsets.shape[1], pa.int32()
                )
                labels = pa.ListArray.from_arrays(
                    offsets, distinct_labels.take(itemsets.ravel())
                )
                columns = [
                    pa.repeat(rule_name, len(labels)),
                    labels,
                    counts.astype(np.int64),
                ]
                yield pa.record_batch(columns, ["rule_name", "labels", "n"])


def _count_itemsets(
    indicator_matrix: np.ndarray, weights: np.ndarray, max_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of itemsets, as up to three ascending column indices each, with their weighted counts."""

    def count_pairs(
        matrix: np.ndarray, row_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cooccurrence = np.triu((matrix.T * row_weights) @ matrix, k=1)
        return np.argwhere(cooccurrence), cooccurrence[cooccurrence > 0]

    yield np.empty((1, 0), int), weights.sum(keepdims=True)
    yield np.arange(indicator_matrix.shape[1])[:, None], weights @ indicator_matrix
    yield count_pairs(indicator_matrix, weights)
    for first_idx in range(indicator_matrix.shape[1] if max_size > 2 else 0):
        row_mask = indicator_matrix[:, first_idx] > 0
        pairs, counts = count_pairs(
            indicator_matrix[row_mask, first_idx + 1 :], weights[row_mask]
        )
        yield np.insert(pairs + first_idx + 1, 0, first_idx, axis=1), counts


def local_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Given edges (a, b, rank_a, rank_b), map each node to the lowest-ranked node of its local connected component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_tables(
        edges.select([side, f"rank_{side}"]).rename_columns(["node", "rank"])
        for side in "ab"
    )
    ranked_nodes = endpoints.group_by(["rank", "node"], use_threads=False).aggregate([])
    nodes = ranked_nodes.sort_by([("rank", "ascending"), ("node", "ascending")])[
        "node"
    ].combine_chunks()
    a, b = (pc.index_in(edges[side], nodes).to_numpy() for side in "ab")

    parent = np.arange(len(nodes))
    while not np.array_equal(parent[a], parent[b]):
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    yield pa.record_batch([nodes, nodes.take(parent)], ["node", "component"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
