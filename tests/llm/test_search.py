"""Test that MaxScore top-k search returns exactly the same results as brute-force scoring."""

from random import Random

import numpy as np
import pytest

from fieldgauge.llm.search import InvertedIndex, quantise, top_k
from tests.builders import frame
from tests.comparing import assert_rows_equal, collect_dicts, collect_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            results.append(
                (query_id, rank, vec_id, min(max(-neg_score, -(2**63)), 2**63 - 1))
            )
    return results


@pytest.mark.parametrize(
    ("low", "high", "share"), [(-90, 90, 1), (0, 9, 0.1), (-1, 1, 0.5), (-9, -1, 1)]
)
def test_single_shard_search_matches_brute_force(low, high, share):
    random = Random(high)
    vectors = [
        (n, [random.randint(low, high) * (random.random() < share) for _ in range(24)])
        for n in range(400)
    ]
    random.shuffle(vectors)
    index = InvertedIndex(*map(np.array, zip(*vectors)))
    for query_id, query in [
        *vectors[:30],
        *((n, [-x for x in vector]) for n, vector in vectors[:30]),
        (-1, [0] * 24),
    ]:
        expected = [
            row[2:] for row in brute_force_top_k([(query_id, query)], vectors, 5)
        ]
        assert list(zip(*index.best(np.array(query), query_id, 5))) == expected


def test_skips_most_postings_of_non_essential_terms():
    class ProbeCountingIndex(InvertedIndex):
        n_lists = n_probes = 0

        def _probe(self, query, term, candidates):
            self.n_lists += 1
            self.n_probes += len(candidates)
            return super()._probe(query, term, candidates)

    vectors = np.random.default_rng(0).normal(0, 32, (5000, 64)).astype(np.int64)
    index = ProbeCountingIndex(np.arange(len(vectors)), vectors)
    for query_id in range(20):
        index.best(vectors[query_id], query_id, 5)
    assert index.n_lists > 20 * 10 and index.n_probes < 0.05 * index.n_lists * len(
        vectors
    )


@pytest.mark.parametrize(("shard_size", "block_size"), [(10**6, 10**6), (40, 7)])
def test_shard_merge_handles_ties_duplicates_and_edge_cases(
    spark, shard_size, block_size
):
    random = Random(14)
    valid_rows = [
        (n, [random.randint(-4, 4) for _ in range(8)]) for n in range(-20, 200)
    ]
    valid_rows += [
        *((n, valid_rows[0][1]) for n in range(300, 400)),
        (500, []),
        (510, [7]),
        (520, [2**31, *[3] * 11]),
    ]
    valid_rows += [valid_rows[10]] * 9
    valid_rows += [
        (620, [2**40] * 8),
        (621, [2**50] * 8),
        (622, [2**63 - 1] * 8),
        (630, [-(2**63)] * 8),
    ]
    invalid_rows = [(None, [9] * 8), (600, None), (610, [9, None])]
    df = frame(spark, VECTOR_SCHEMA, valid_rows + invalid_rows).selectExpr(
        "*", "'x' AS shard", "'x' AS query", "'x' AS score"
    )
    queries = list(
        {
            vec_id: (vec_id, vector)
            for vec_id, vector in valid_rows
            if vec_id % 10 == 0
        }.values()
    )
    actual = top_k(df.filter("vec_id % 10 = 0"), df, 5, shard_size, block_size)
    assert_rows_equal(actual, brute_force_top_k(queries, valid_rows, 5))


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    df = frame(spark, VECTOR_SCHEMA, [(1, [1]), (2, [-2])])
    assert collect_tuples(top_k(df, df, 5)) == [(1, 1, 2, -2), (2, 1, 1, -2)]
    assert (
        collect_tuples(top_k(df, df.limit(0), 5))
        == collect_tuples(top_k(df.limit(0), df, 5))
        == []
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = frame(
        spark,
        "v array<float>",
        [([0.5, -0.001, None, float("nan"), float("-inf"), 3e38],), (None,)],
    )
    quantised = [
        row["q"] for row in collect_dicts(df.select(quantise("v", 256).alias("q")))
    ]
    assert quantised == [[128, -1, None, None, None, 2**63 - 1], None]
