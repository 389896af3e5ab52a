"""Tests that skew-aware sequence and graph operators match a single-process sort or graph search."""

from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from fieldgauge.operators import graphs
from fieldgauge.operators.sequences import (
    join_next_event,
    collapse_streaks,
    with_previous,
)
from tests.builders import at, frame
from tests.comparing import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def histories() -> dict[str, list[tuple]]:
    """Return dense and sparse histories with streaks both within and across time buckets."""
    rng = Random(1)
    history_by_key = {}
    for key, n_rows, repeat_probability in [
        ("hot", 600, 0.6),
        ("steady", 300, 0.98),
        ("rare", 6, 0.5),
        ("single", 1, 0),
    ]:
        state, history_by_key[key] = None, []
        for minute in sorted(rng.sample(range(-300, 600), n_rows)):
            state = (
                state if rng.random() < repeat_probability else rng.choice([None, 1, 2])
            )
            history_by_key[key].append((at(minutes=minute), state))
    return history_by_key


@pytest.fixture
def rows(spark, histories):
    return frame(
        spark,
        "k string, t timestamp, s int",
        [(k, *row) for k, history in histories.items() for row in history],
    )


def test_with_previous(rows, histories):
    expected = [
        (key, t, *previous)
        for key, history in histories.items()
        for previous, (t, _) in pairwise([(None, None), *history])
    ]
    assert_rows_equal(
        with_previous(rows, ["k"], ["t"]).selectExpr(
            "k", "t", "previous.t AS pt", "previous.s"
        ),
        expected,
    )


def test_collapse_streaks(rows, histories):
    expected = []
    for key, history in histories.items():
        streaks = [
            (state, [t for t, _ in group])
            for state, group in groupby(history, key=lambda row: row[1])
        ]
        for (state, times), (_, next_times) in pairwise([*streaks, (None, [None])]):
            expected.append(
                (key, state, times[0], times[-1], next_times[0], len(times))
            )
    actual_df = collapse_streaks(rows, ["k"], ["t"], col("s"))
    assert_rows_equal(
        actual_df.selectExpr(
            "k", "state", "first.t AS a", "last.t AS b", "following.t AS c", "n_rows"
        ),
        expected,
    )


def test_join_next_event(spark, rows, histories):
    events = [
        ("hot", at(minutes=minute), n)
        for minute in (-200, 0, 1, 59, 60, 400)
        for n in (2, 1, 1)
    ]
    events += [("rare", at(-99), 5), ("other", at(), 6)]
    expected = [
        (
            key,
            t,
            *min(
                (event[1:] for event in events if event[0] == key and event[1] >= t),
                default=(None, None),
            ),
        )
        for key in ("hot", "rare")
        for t, _ in histories[key]
    ]
    actual_df = join_next_event(
        rows, frame(spark, "k string, e timestamp, n int", events), "k", "t", ["e", "n"]
    )
    assert_rows_equal(actual_df.select("k", "t", "event.*"), expected)


@pytest.fixture(scope="module")
def links() -> set[tuple[str, str]]:
    """Return the edges of a long chain, a cycle, a high-degree node and a random subgraph."""
    rng = Random(3)
    edges = [(f"c{n:02}", f"c{n + 1:02}") for n in range(40)] + [
        (f"r{n}", f"r{(n + 1) % 8}") for n in range(8)
    ]
    edges += [(f"leaf{n}", "r0") for n in range(50)]
    edges += [(f"t{rng.randrange(90)}", f"t{rng.randrange(90)}") for _ in range(80)]
    return {(a, b) for a, b in edges if a != b}


def reference_distances(start, edges):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {b for a, b in edges if a in frontier} - set(
            distances
        ), hops + 1
    return distances


@pytest.mark.parametrize("broadcast_limit", [0, 10**8])
def test_shortest_paths(spark, links, monkeypatch, broadcast_limit):
    monkeypatch.setattr("fieldgauge.sizing.MAX_BROADCAST_BYTES", broadcast_limit)
    expected = [
        (a, b, hops)
        for a in {a for a, _ in links}
        for b, hops in reference_distances(a, links).items()
        if hops
    ]
    children = {node for node, _ in links}
    paths_df = graphs.shortest_paths(
        frame(spark, "node string, ancestor string", links)
    )
    assert_rows_equal(
        paths_df,
        [
            (node, ancestor, hops, ancestor not in children)
            for node, ancestor, hops in expected
        ],
    )


def test_connected_components_across_multiple_partitions_and_iterations(
    spark, links, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    undirected_edges = links | {(b, a) for a, b in links}
    labels = collect_tuples(
        graphs.connected_components(
            frame(spark, "node string, ancestor string", links)
        ),
        "component",
        "node",
    )
    components = sorted(
        tuple(node for _, node in group)
        for _, group in groupby(labels, key=lambda row: row[0])
    )
    assert components == sorted(
        {
            tuple(sorted(reference_distances(a, undirected_edges)))
            for a, _ in undirected_edges
        }
    )
