"""Tests for SimHash fingerprints, edges and connected components against brute-force references."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fieldgauge.llm import simhash
from fieldgauge.llm.bit_slices import find_near_pairs
from fieldgauge.llm.components import find_connected_components
from tests.builders import frame
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
    words,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_hamming_components(values, radius: int = 4) -> dict:
    return reference_components(
        values,
        [
            (a, b)
            for a in values
            for b in values
            if ((a ^ b) % 2**64).bit_count() <= radius
        ],
    )


def make_clustered_values(rng: Random, n_values: int) -> list[int]:
    """Generate random walks that flip a few bits per step, producing chains and many Hamming distances near the radius."""
    values = [rng.getrandbits(64) for _ in range(5)]
    while len(values) < n_values:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return list(dict.fromkeys(values))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(4)
    texts = [random_prose(rng, 40_000)]
    for _ in range(12):
        tokens = words(random_prose(rng, 400))
        for _ in range(rng.randint(1, 12)):
            tokens[rng.randrange(len(tokens))] = "changed"
            texts.append(" ".join(tokens))
    texts += [texts[1].upper(), *[texts[2]] * 80]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    fingerprints = [
        (doc_id, to_signed_int64(reference_fingerprint(text))) for doc_id, text in rows
    ]
    components = reference_hamming_components({value for _, value in fingerprints})
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 8, 13])
def test_bit_sliced_distances_match_popcount(radius):
    rng = Random(radius)
    values = make_clustered_values(rng, 700)
    starts, ends = (
        np.array([rng.randint(0, len(values)) for _ in values]) for _ in range(2)
    )
    batches = find_near_pairs(np.array(values, np.uint64), starts, ends, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, value in enumerate(values)
        for j in range(starts[i], ends[i])
        if (value ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("tile_size", "mean_bucket_size"), [(8192, 512), (9, 512), (40, 0)]
)
def test_edges_preserve_connectivity_for_any_tile_and_bucket_size(
    spark, monkeypatch, configure, tile_size, mean_bucket_size
):
    monkeypatch.setattr(simhash, "MEAN_BUCKET_SIZE", mean_bucket_size)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    values = [to_signed_int64(value) for value in make_clustered_values(Random(5), 500)]
    fingerprints_df = frame(spark, "fingerprint long", [(value,) for value in values])
    assert reference_components(
        values,
        collect_tuples(simhash.build_fingerprint_edges(fingerprints_df, 4, tile_size)),
    ) == reference_hamming_components(values)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = Random(6).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((1300, leaf) for leaf in range(1000, 1600) if leaf != 1300),
        (7000, 7001),
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    roots_df = find_connected_components(
        frame(spark, "high long, low long", [(max(edge), min(edge)) for edge in edges])
    )
    assert_rows_equal(
        roots_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_document_components_match_brute_force(spark, rows, expected):
    assert len({row[2] for row in expected}) + 20 < len({row[1] for row in expected})
    assert_rows_equal(
        simhash.find_near_duplicates(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


def test_deduplication_keeps_one_row_per_component(spark, rows, expected):
    components = reference_hamming_components({value for _, value, _ in expected})
    canonical_ids = {
        components[value]: canonical_id for _, value, canonical_id in expected
    }
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(canonical_id,) for canonical_id in canonical_ids.values()],
    )


def test_empty_table_has_no_components(spark):
    assert collect_tuples(simhash.find_near_duplicates(documents(spark, []))) == []
