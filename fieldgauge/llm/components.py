"""Local and distributed connected components for graphs with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from fieldgauge.session import checkpoint
from fieldgauge.skew import salted_join

# The session's partition count is sized for documents, and there are far fewer edges than documents.
EDGES_PER_TASK = 200_000


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the edges (left, right) into the union-find ``roots`` and return the smallest id in each node's component."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node except the root, which is the smallest node in its component.

    ``edges`` has columns (high, low) with high > low. Large-star and small-star steps alternate until only stars remain
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and long chains
    converge in a logarithmic number of steps.
    """
    edges = checkpoint(edges.distinct())
    n_tasks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // EDGES_PER_TASK,
    )

    def coalesce_and_checkpoint(df: DataFrame) -> DataFrame:
        return checkpoint(df.coalesce(n_tasks))

    edges = edges.coalesce(n_tasks)
    while True:
        adjacency = edges.selectExpr(
            "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
        )
        nodes = adjacency.groupBy("node").agg(
            F.min("other").alias("least"), count("*").alias("degree")
        )
        internal_nodes = coalesce_and_checkpoint(
            nodes.filter("least < node AND degree > 1").select(
                col("node").alias("low"), "least"
            )
        )
        if internal_nodes.isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        joined = salted_join(edges, internal_nodes, "low", spread_by="high", how="left")
        edges = coalesce_and_checkpoint(
            _small_star(
                coalesce_and_checkpoint(
                    joined.select("high", coalesce("least", "low").alias("low"))
                )
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges,
        edges.groupBy("high").agg(F.min("low").alias("least")),
        "high",
        spread_by="low",
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
