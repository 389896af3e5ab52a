"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from fieldgauge.llm.token_counts import LEAF_CHARS, apply_edits, count_tokens
from tests.builders import frame
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
)

TOKEN_COUNTS_SCHEMA = """
    doc_id long, text string, token_tree array<int>, edits array<struct<start int, end int, replacement string>>
"""
TEXT_FRAGMENTS = [
    "",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    "é",
    "𝔸",
    "7",
    "word",
    "<|endof",
    "text|>",
]


def apply_edits_and_collect(
    spark, vocabulary, rows: list[dict], edit_lists: list
) -> list[dict]:
    df = frame(
        spark,
        TOKEN_COUNTS_SCHEMA,
        [row | {"edits": edits} for row, edits in zip(rows, edit_lists)],
    )
    return collect_dicts(apply_edits(df, col("edits"), vocabulary))


def assert_valid_token_counts(row: dict, tokenizer) -> None:
    text = row["text"] or ""
    tree = np.reshape(row["token_tree"], (-1, 2))
    assert row["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert tree[1].tolist() == [len(text), row["n_tokens"]]
    assert np.array_equal(tree[1 : len(tree) // 2], tree[2::2] + tree[3::2])


def random_edits(rng: Random, row: dict) -> list[tuple]:
    """Generate non-overlapping edits, most of them at or near leaf boundaries."""
    length = len(row["text"] or "")
    leaf_lengths = row["token_tree"][len(row["token_tree"]) // 2 :: 2]
    near_boundaries = [
        int(boundary) + offset
        for boundary in np.cumsum([0, *leaf_lengths])
        for offset in (-2, -1, 0, 1, 2)
    ]
    positions = {
        position
        for position in [*near_boundaries, rng.randint(0, length)]
        if 0 <= position <= length
    }
    starts = sorted(
        rng.sample(sorted(positions), min(len(positions), rng.randint(0, 4)))
    )
    edits = []
    for start, max_end in zip(starts, [*starts[1:], length]):
        replacement = (
            random_prose(rng, 300)
            if rng.random() < 0.1
            else "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 2)))
        )
        edits.append(
            (start, min(max_end, start + rng.choice([0, 1, 2, 700])), replacement)
        )
    return edits


def test_counts_stay_correct_across_edit_batches(spark, vocabulary, library):
    rng = Random(9)
    texts = [random_prose(rng, rng.randint(0, 500)) for _ in range(100)]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 900))) for _ in range(150)
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS[4:], k=rng.randint(0, 900)))
        for _ in range(100)
    ]
    rows = collect_dicts(
        count_tokens(
            documents(spark, [*enumerate(texts), *make_edge_case_rows()]), vocabulary
        )
    )
    for _ in range(5):
        edit_lists = [random_edits(rng, row) for row in rows]
        edited_rows = apply_edits_and_collect(spark, vocabulary, rows, edit_lists)
        for old_row, edits, new_row in zip(rows, edit_lists, edited_rows, strict=True):
            text = old_row["text"] or ""
            for start, end, replacement in reversed(edits):
                text = text[:start] + replacement + text[end:]
            assert new_row["text"] == (text if edits else old_row["text"])
            assert_valid_token_counts(old_row, library)
            assert_valid_token_counts(new_row, library)
        rows = edited_rows


def test_small_edit_to_long_text_reencodes_few_characters(spark, vocabulary, library):
    rows = collect_dicts(
        count_tokens(
            documents(spark, [(1, random_prose(Random(10), 50_000))]), vocabulary
        )
    )
    [edited_row] = apply_edits_and_collect(
        spark, vocabulary, rows, [[(100_000, 100_003, "new words")]]
    )
    assert_valid_token_counts(edited_row, library)
    assert 0 < edited_row["n_reencoded_chars"] < 3 * LEAF_CHARS


@pytest.mark.parametrize(
    "piece", ["日本語の文章です。", '{"id":17,"ok":[true]},', "f(x);"]
)
def test_text_without_whitespace_is_split_into_small_leaves(
    spark, vocabulary, library, piece
):
    rows = collect_dicts(
        count_tokens(
            documents(spark, [(1, piece * (180_000 // len(piece)))]), vocabulary
        )
    )
    [edited_row] = apply_edits_and_collect(
        spark, vocabulary, rows, [[(90_000, 90_001, "字")]]
    )
    assert_valid_token_counts(edited_row, library)
    assert 0 < edited_row["n_reencoded_chars"] < 3 * LEAF_CHARS


def test_handles_null_out_of_range_and_overlapping_edits(spark, vocabulary, library):
    cases = [
        (None, "0123456789"),
        ([None, (None, 3, "x"), (3, None, "x")], "0123456789"),
        ([(8, 99, "end"), (-5, 2, None)], "234567end"),
        (
            [
                (1, 4, "a"),
                (2, 6, "b"),
                (3, 5, "c"),
                (6, 6, "d"),
                (6, 6, "e"),
                (9, 2, "f"),
            ],
            "0ade678f9",
        ),
    ]
    [row] = collect_dicts(
        count_tokens(documents(spark, [(1, "0123456789")]), vocabulary)
    )
    edited_rows = apply_edits_and_collect(
        spark, vocabulary, [row] * len(cases), [edits for edits, _ in cases]
    )
    assert [new_row["text"] for new_row in edited_rows] == [text for _, text in cases]
    for new_row in edited_rows:
        assert_valid_token_counts(new_row, library)


def test_handles_conflicting_columns_and_empty_tables(spark, vocabulary):
    edits = expr("array(named_struct('start', 0, 'end', 0, 'replacement', 'one '))")
    for rows, expected in (([(1, "two")], [(2, "extra", "extra")]), ([], [])):
        counts_df = count_tokens(
            with_conflicting_columns(documents(spark, rows)), vocabulary
        )
        assert (
            collect_tuples(
                apply_edits(counts_df, edits, vocabulary), "n_tokens", "edits", "result"
            )
            == expected
        )
