"""Exact top-k search by integer inner product, with MaxScore pruning inside shards."""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldgauge.llm.arrays import runs
from fieldgauge.session import checkpoint

SHARD_SIZE = 32_768
QUERY_BLOCK_SIZE = 8_192

# "exact" is an order-preserving binary encoding of the score, so scores that overflow a long still sort correctly.
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("query", "query_id", "vec_id", "score"), pa.int64())
    | {"exact": pa.binary()}
)

_SEED_TERMS_FRACTION = 0.25
_SEEDS_PER_RESULT = 8


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to the long range, or null if x is null or not finite."""

    def quantise_component(component: Column) -> Column:
        return when(
            F.abs(component) < math.inf, floor(component.cast("double") * scale)
        )

    return transform(vector, quantise_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = SHARD_SIZE,
    block_size: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` top results (query_id, rank, vec_id, score) per query, breaking ties by the smaller id.

    Both inputs have the columns ``vec_id`` and ``vector``, an array of integers; other columns are ignored. A query
    never matches its own id. Missing trailing components count as zero. A row is dropped if its id, its vector or a
    component is null. Duplicate rows of ``vectors`` are separate results, while ``queries`` is deduplicated. A score
    that overflows a long is ranked exactly, but clamped to the long range in the output.

    Each pair of query block and vector shard is searched in a task of bounded size, and the per-shard results are
    merged. Nothing is broadcast or collected.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distinct_queries = checkpoint(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    # Cap duplicates at k, since further copies of a row can never appear in the top k.
    capped_counts = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id", "vector")
        .agg(least(count("*"), lit(k)).cast("int").alias("n"))
    )
    corpus = checkpoint(
        capped_counts.select(
            explode(array_repeat("vec_id", "n")).alias("vec_id"), "vector"
        )
    )

    n_blocks = max(1, math.ceil(distinct_queries.count() / block_size))
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(max(corpus.count() / shard_size, n_cores / n_blocks))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    blocks = _partition_and_replicate(
        distinct_queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = _partition_and_replicate(
        corpus, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    shard_results = blocks.cogroup(shards).applyInArrow(
        search, from_arrow_schema(_RESULT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("exact"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


class InvertedIndex:
    """The inverted index of one shard. A term is a dimension, and its posting list holds every vector's weight."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.lists = np.ascontiguousarray(vectors.T)
        self.highest, self.lowest = self.lists.max(axis=1, initial=0), self.lists.min(
            axis=1, initial=0
        )

    def best(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the query's top ``k`` vectors, excluding ``query_id``.

        The lowest-impact terms, whose upper bounds sum to less than half the threshold, are non-essential. Essential
        posting lists are traversed in full. Non-essential ones are probed in descending order of upper bound, only for
        candidates that can still reach the threshold. Using half the threshold rather than all of it traverses a few
        more lists, but leaves far fewer candidates to probe.
        """
        upper_bounds = np.maximum(query * self.highest, query * self.lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms], kind="stable")]
        cumulative_bounds = [0, *accumulate(upper_bounds[terms].tolist())]
        candidates = np.flatnonzero(self.ids != query_id)
        if not len(candidates):
            return candidates, candidates

        n_unscored = int(len(terms) * (1 - _SEED_TERMS_FRACTION))
        scores = self._traverse(query, terms[n_unscored:])
        threshold = self._score_to_beat(query, candidates, scores[candidates], k)
        n_non_essential = min(
            n_unscored, max(0, bisect_left(cumulative_bounds, threshold // 2) - 1)
        )
        scores = (scores + self._traverse(query, terms[n_non_essential:n_unscored]))[
            candidates
        ]

        for n_remaining in range(n_non_essential, -1, -1):
            is_competitive = scores >= threshold - cumulative_bounds[n_remaining]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            if n_remaining:
                scores += self._probe(query, terms[n_remaining - 1], candidates)
        top_indices = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def _traverse(self, query: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return np.einsum("t,tv->v", query[terms], self.lists[terms])

    def _probe(
        self, query: np.ndarray, term: int, candidates: np.ndarray
    ) -> np.ndarray:
        return query[term] * self.lists[term][candidates]

    def _score_to_beat(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        partial_scores: np.ndarray,
        k: int,
    ) -> int:
        """Return a threshold that k candidates (all, if fewer) reach, by fully scoring the best partial matches."""
        n_seeds = min(len(candidates), _SEEDS_PER_RESULT * k)
        seeds = candidates[np.argpartition(partial_scores, -n_seeds)[-n_seeds:]]
        return int(np.sort(query @ self.lists[:, seeds])[-k:][0])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.where(
        col("vec_id").isNotNull() & forall("vector", lambda weight: weight.isNotNull())
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash each row into one of ``n_partitions`` partitions and replicate it for every partition of the other side."""
    partition_id = pmod(xxhash64("vec_id", "vector"), lit(n_partitions)).cast("int")
    return df.select(
        "*",
        partition_id.alias(partition_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    queries, vectors = _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    n_dims = min(queries.shape[1], vectors.shape[1])
    if (
        n_dims
        * math.prod(
            np.abs(matrix, dtype=float).max(initial=0) for matrix in (queries, vectors)
        )
        >= 2**62
    ):
        queries, vectors = queries.astype(object), vectors.astype(object)
    index = InvertedIndex(shard["vec_id"].to_numpy(), vectors[:, :n_dims])
    results = [
        (
            query_key,
            query_id,
            vec_id,
            min(max(score, -(2**63)), 2**63 - 1),
            (score + 2**159).to_bytes(20),
        )
        for query_key, query_id, query in zip(
            block["query"].to_pylist(), block["vec_id"].to_pylist(), queries[:, :n_dims]
        )
        for vec_id, score in zip(
            *(array.tolist() for array in index.best(query, query_id, k))
        )
    ]
    return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix.ravel()[
        runs(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix
