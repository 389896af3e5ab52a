"""Test that corpus mixing meets each source's target word count to the nearest word."""

from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from fieldgauge.llm.mixing import cyclic_weights, mix_corpus, plan_mix
from tests.builders import frame
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
    words,
)

WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = Random(2)
    sources = random.choices(
        ["B", "a", "hot", "Ｚ", "𝔸", "", None], [1, 2, 12, 2, 3, 1, 3], k=400
    )
    base_rows = [
        (doc_id, random_prose(random, random.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *base_rows,
        *((*row, "odd") for row in make_edge_case_rows()),
        (-1, " ", "wordless"),
    ]


def reference_targets(rows: list[tuple]) -> dict:
    """Compute per-source targets in exact arithmetic by iteratively redistributing the excess from capped sources."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def make_mix_plan(docs):
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), 1.5, 2)


def test_each_source_is_sampled_up_to_its_target(spark, rows):
    plan = collect_dicts(
        make_mix_plan(with_conflicting_columns(documents(spark, rows)))
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in plan
    ) == Counter(rows)
    assert all(
        row["size"] == len(words(row["text"])) and row["cell"] == "extra"
        for row in plan
    )
    for source, target in reference_targets(rows).items():
        source_rows = sorted(
            (row for row in plan if row["source"] == source),
            key=lambda row: (row["position"], row["size"]),
        )
        word_to_row = [
            index for index, row in enumerate(source_rows) for _ in range(row["size"])
        ]
        expected_taken = Counter((word_to_row * 2)[: int(target + Fraction(1, 2))])
        assert [row["taken"] for row in source_rows] == [
            expected_taken[index] for index in range(len(source_rows))
        ]
        assert all(
            row["position"] == word_to_row.index(index)
            for index, row in enumerate(source_rows)
            if row["size"]
        )
        assert all(
            (row["source_size"], row["target"])
            == (len(word_to_row), pytest.approx(target))
            for row in source_rows
        )


def test_plan_is_independent_of_partitioning(spark, rows, configure):
    expected = collect_tuples(make_mix_plan(documents(spark, rows, 1)))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_tuples(make_mix_plan(documents(spark, rows[::-1], 4))) == expected


def test_cyclic_weights_follow_source_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    sources = [*sorted(f"host-{number}" for number in range(500)), "Ｚ", "𝔸", None]
    weights = cyclic_weights(
        documents(spark, [(0, "text", source) for source in sources * 2]), (5, 2, 1)
    )
    actual = collect_tuples(weights.withColumn("task", spark_partition_id()))
    assert {source: weight for source, weight, _ in actual} == dict(
        zip(sources, cycle((5, 2, 1)))
    )
    assert (
        len(actual) == len(sources)
        and len({partition_id for *_, partition_id in actual}) > 1
    )


def test_duplicate_rows_are_spread_across_partitions_with_stable_positions(
    spark, rows, configure
):
    docs = with_conflicting_columns(
        documents(spark, [*rows, *[(None, "one row again", "hot")] * 2000])
    )
    columns = ("doc_id", "text", "source", "position", "taken")
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    )
    single_partition_rows = collect_tuples(make_mix_plan(docs), *columns)
    configure({"spark.sql.shuffle.partitions": "16"})
    multi_partition_rows = collect_tuples(
        make_mix_plan(docs).withColumn("task", spark_partition_id()), *columns, "task"
    )
    assert Counter(row[:-1] for row in multi_partition_rows) == Counter(
        single_partition_rows
    )
    assert (
        max(Counter(partition_id for *_, partition_id in multi_partition_rows).values())
        < 800
    )


def test_mixed_corpus_matches_target_word_counts(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    mixed = mix_corpus(docs, cyclic_weights(docs, (5, 2, 1)), 1.5, 2)
    assert mixed.dtypes == docs.dtypes
    word_counts, n_truncated = Counter(), Counter()
    for doc_id, text, source, size in collect_tuples(
        mixed, "doc_id", "text", "source", "size"
    ):
        assert size == "extra" and any(
            row[0] == doc_id and (row[1] or "").startswith(text) for row in rows
        )
        word_counts[source] += len(words(text))
        n_truncated[source] += (doc_id, text, source) not in rows
    assert all(
        abs(word_counts[source] - target) <= 0.5
        for source, target in reference_targets(rows).items()
    )
    assert max(n_truncated.values()) == 1


def test_skips_unweighted_sources_and_enforces_caps_when_budget_is_unreachable(spark):
    docs = documents(
        spark, [(1, "a b c", "kept"), (2, "d e", "zero"), (3, "f", "unlisted")]
    )
    weights = frame(
        spark,
        WEIGHT_SCHEMA,
        [("kept", 1.0), ("zero", 0.0), ("absent", 9.0), (None, None)],
    )
    assert collect_tuples(
        plan_mix(docs, weights, 5, 1.5), "doc_id", "target", "taken"
    ) == [(1, 4.5, 4), (2, 0, 0), (3, 0, 0)]


@pytest.mark.parametrize("given", [[], [(1, None), (2, "")]])
def test_corpus_without_words_returns_empty_mix(spark, given):
    docs = documents(spark, given)
    assert collect_tuples(make_mix_plan(docs), "target", "taken") == [(0, 0)] * len(
        given
    )
    assert collect_tuples(mix_corpus(docs, cyclic_weights(docs, [1]), 1.5, 2)) == []
