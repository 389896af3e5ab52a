"""Shortest paths and connected components for graphs of any depth, in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from fieldgauge.functions.batches import local_components
from fieldgauge.session import checkpoint
from fieldgauge.sizing import can_broadcast, table_bytes
from fieldgauge.skew import salt_column, salted_join


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable (node, ancestor) pair with its minimum number of ``hops``.

    ``edges`` must hold distinct (node, ancestor) pairs without self-loops, and should be checkpointed.
    ``is_origin`` is true when the ancestor has no parent. The transitive closure is first computed over the
    small set of parent nodes, then extended to every node with a single join.
    """
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS has_parent), struct(ancestor node, false has_parent)))"
    )
    self_paths = checkpoint(
        endpoints.groupBy("node")
        .agg(
            expr("NOT bool_and(has_parent) AS is_parent"),
            expr("NOT bool_or(has_parent) AS is_origin"),
        )
        .filter("is_parent")
        .selectExpr("node", "node AS ancestor", "is_origin", "0 AS hops")
    )
    n_bytes = self_paths.selectExpr(table_bytes()).first()[0]
    one_hop_paths = edges.withColumn("hops", lit(1))
    parent_edges = one_hop_paths.join(
        broadcast(self_paths) if can_broadcast(n_bytes) else self_paths,
        "node",
        "left_semi",
    )
    parent_paths, path_bytes = _transitive_closure(
        checkpoint(_extend_paths(parent_edges, self_paths, n_bytes))
    )
    all_paths = _extend_paths(
        one_hop_paths, self_paths.unionByName(parent_paths), n_bytes + path_bytes
    )
    return all_paths.select("node", "ancestor", "hops", "is_origin")


def _transitive_closure(one_hop_paths: DataFrame) -> tuple[DataFrame, int]:
    """Return all shortest paths and their size in bytes.

    Each iteration doubles ``max_hops`` and checkpoints only the new paths. This works because any shortest path
    of up to twice that length that is not yet known is a path of exactly ``max_hops`` followed by a known path.
    """
    known_paths = one_hop_paths
    new_paths = one_hop_paths
    max_hops = 1
    n_bytes = 0
    while True:
        n_longest, new_bytes = new_paths.selectExpr(
            f"count_if(hops = {max_hops})", table_bytes()
        ).first()
        n_bytes += new_bytes
        if not n_longest:
            return known_paths, n_bytes
        extended = _extend_paths(
            new_paths.filter(col("hops") == max_hops),
            known_paths,
            n_bytes,
            rivals=known_paths,
        )
        new_paths = checkpoint(extended.filter(col("hops") > max_hops))
        known_paths = known_paths.unionByName(new_paths)
        max_hops = 2 * max_hops


def _extend_paths(
    prefixes: DataFrame,
    suffixes: DataFrame,
    suffix_bytes: int,
    rivals: DataFrame | None = None,
) -> DataFrame:
    """Join prefix paths to suffix paths and keep the shortest per pair, including any existing paths in ``rivals``."""
    next_paths = suffixes.selectExpr(
        "node ancestor", "ancestor end", "is_origin", "hops more"
    )
    prefixes = prefixes.drop("is_origin")
    if can_broadcast(suffix_bytes):
        joined = prefixes.join(broadcast(next_paths), "ancestor")
    else:
        joined = salted_join(prefixes, next_paths, "ancestor", spread_by="node")
    extended = joined.filter("node != end").selectExpr(
        "node", "end AS ancestor", "is_origin", "hops + more AS hops"
    )
    paths = extended if rivals is None else extended.unionByName(rivals)
    return paths.groupBy("node", "ancestor", "is_origin").agg(
        F.min("hops").alias("hops")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the (node, ancestor) links with the id of its connected ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). In each iteration, every task contracts
    the components within its partition, and the edges between contracted groups form the next, smaller
    graph. The edges of high-degree nodes are salted across several tasks to limit skew.
    """
    edges = links.selectExpr("node AS a", "ancestor AS b")
    mappings = []
    while not mappings or not edges.isEmpty():
        seed = len(mappings)
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        mapping = checkpoint(
            symmetric_edges.withColumn(
                "share", salt_column(symmetric_edges, "a", spread_by="b")
            )
            .hint("rebalance", "a", "share")
            .selectExpr(
                "*", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
            )
            .mapInArrow(local_components, "node string, component string")
            .groupBy("node")
            .agg(
                expr(
                    f"min_by(component, struct(xxhash64({seed}, component), component)) AS component"
                )
            )
        )
        mappings.append(mapping)
        source_mapped = checkpoint(
            salted_join(edges, mapping.toDF("a", "x"), "a", spread_by="b")
            .select("x", "b")
            .distinct()
        )
        contracted_edges = salted_join(
            source_mapped, mapping.toDF("b", "y"), "b", spread_by="x"
        ).filter("x != y")
        edges = checkpoint(
            contracted_edges.selectExpr(
                "least(x, y) AS a", "greatest(x, y) AS b"
            ).distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = salted_join(
            mapping,
            labels.toDF("component", "final"),
            "component",
            spread_by="node",
            how="left",
        )
        labels = labels.selectExpr("node", "ifnull(final, component) AS component")
    return labels
