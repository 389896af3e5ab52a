"""Test that radix partitioning groups rows if and only if their whitespace-normalised texts are equal."""

import re
from collections import defaultdict
from random import Random

import pytest

from fieldgauge.llm import exact_dedup
from fieldgauge.session import glob_paths, shared_dir
from tests.comparing import assert_rows_equal, get_physical_plan, collect_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return texts that end at, just before or just after a prefix range boundary, or differ only in the last byte."""
    random = Random(3)
    prefix = "ab" * 20_000
    texts = [
        prefix[: end + offset]
        for _, end in exact_dedup.PREFIX_RANGES[:4]
        for offset in (-1, 0, 0, 1)
    ]
    texts += [prefix + "x", prefix + "y", prefix + "x", "a" * 63 + "é", "a" * 63 + "è"]
    texts += ["one\ntwo", "one \r\n two", "one two "]
    texts += [random_prose(random, 20) for _ in range(100)] + ["a hot text"] * 200
    random.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def group_by_text(rows: list[tuple]) -> list[list[tuple]]:
    by_text = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        by_text[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return list(by_text.values())


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_duplicate_groups_match_reference(spark, rows, monkeypatch, broadcast_limit):
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_ROWS", broadcast_limit)
    actual = exact_dedup.find_exact_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [
        (doc_id, group[0][0], len(group), index == 0, "extra")
        for group in group_by_text(rows)
        for index, (doc_id, _) in enumerate(group)
    ]
    assert_rows_equal(
        actual.select("doc_id", "keep_id", "group_size", "kept", "group"), expected
    )
    assert not glob_paths(spark, f"{shared_dir(spark)}/digits-*")


def test_keeps_one_unchanged_row_per_group(spark, rows, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput.* text#.*\nArguments: hash",
                get_physical_plan(deduplicated),
            )
        )
        == 1
    )
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [group[0] for group in group_by_text(rows)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(exact_dedup.drop_exact_duplicates(documents(spark, []))) == []
