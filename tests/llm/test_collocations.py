"""Test phrase mining against a brute-force count of all n-grams."""

import re
import string
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from fieldgauge.llm import blocks, collocations, queries
from fieldgauge.llm.collocations import (
    find_collocations,
    frequent_phrases,
    top_collocations,
)
from tests.builders import frame
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose, with_conflicting_columns

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXT_SCHEMA = "lang string, text string"


def count_ngrams(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def reference_collocations(rows, min_count, n_phrases, covered_percent=100):
    counts = count_ngrams(rows, 5)
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    covered = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * count >= covered_percent * counts[lang, words[start:end]]
    }
    scored = []
    for (lang, words), count in candidates.items():
        total, splits = counts[lang, ()], [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * count * total // (split[0] * split[1])
        )
        if (lang, words) not in covered:
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    left,
                    right,
                    total,
                    1000 * count * total // (left * right),
                )
            )
    ranks = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= n_phrases:
            yield lang, ranks[lang], *rest


@pytest.fixture(scope="module")
def rows():
    random = Random(0)
    phrases = [
        "New York City",
        "new\tyork",
        "as well as É é",
        "one two three four five six",
        "ha ha ha ha ha ha ha",
    ]
    languages = ["en", "en", "de", "und", None, ""]

    def make_text(n_parts):
        return " ".join(
            random.choice([random_prose(random, 8), random.choice(phrases), "x;y:z!?"])
            for _ in range(n_parts)
        )

    base_rows = [
        (random.choice(languages), make_text(random.randint(0, 9))) for _ in range(150)
    ]
    return [
        *base_rows,
        *base_rows[:5],
        ("en", make_text(300)),
        ("en", "la " * 900),
        *[(None, text) for text in EDGE_CASE_TEXTS * 4],
    ]


@pytest.mark.parametrize(
    ("n_bits", "block_bytes"), [(40, 10**6), (40, 150), (9, 3000), (3, 10**6)]
)
def test_counts_are_exact_regardless_of_hash_collisions_and_block_size(
    spark, rows, monkeypatch, n_bits, block_bytes
):
    monkeypatch.setattr(collocations, "FINGERPRINT_BITS", n_bits)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    actual = frequent_phrases(
        frame(spark, TEXT_SCHEMA, rows).repartition(3), max_words=4, min_count=3
    )
    assert_rows_equal(
        actual,
        [
            (lang, " ".join(words), n)
            for (lang, words), n in count_ngrams(rows, 4).items()
            if n >= 3
        ],
    )


@pytest.mark.parametrize(("covered_percent", "n_phrases"), [(100, 1000), (60, 7)])
def test_scores_and_ranks_match_reference(spark, rows, covered_percent, n_phrases):
    docs = with_conflicting_columns(frame(spark, TEXT_SCHEMA, rows))
    actual = top_collocations(
        find_collocations(docs, min_count=4, covered_percent=covered_percent), n_phrases
    )
    assert_rows_equal(
        actual, reference_collocations(rows, 4, n_phrases, covered_percent)
    )


def test_long_text_without_whitespace_is_split_at_punctuation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    docs = frame(spark, TEXT_SCHEMA, [("en", "a,b;" * 5000)])
    assert max(
        collect_tuples(
            blocks.TokenBlocks.of(docs, 4, collocations.PHRASE_DELIMITERS).frame,
            "n_tokens",
        )
    ) < (1600,)
    assert collect_tuples(frequent_phrases(docs), "phrase", "count") == [
        ("", 10_000),
        ("a", 5000),
        ("b", 5000),
    ]


def test_score_is_exact_when_products_exceed_64_bits(spark, monkeypatch):
    count = 3 * 10**13 + 1
    left = 7 * 10**13 + 3
    right = 9 * 10**13 + 7
    total = 10**15 + 9
    counts = [
        ("en", "", total),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", count),
    ]
    counts_df = frame(spark, "lang string, phrase string, count long", counts)
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert collect_tuples(find_collocations(counts_df), "score") == [
        (1000 * count * total // (left * right),)
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " . "], ["too rare"]])
def test_returns_no_rows_when_no_phrase_is_frequent(spark, texts):
    assert (
        collect_tuples(
            top_collocations(
                find_collocations(
                    frame(spark, TEXT_SCHEMA, [("en", text) for text in texts])
                ),
                5,
            )
        )
        == []
    )


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    expected = list(
        reference_collocations(
            zip(table["lang"].to_pylist(), table["text"].to_pylist()), 100, 2000
        )
    )
    actual = queries.strongest_collocations(spark, data_dir)
    assert expected and {
        dtype for name, dtype in actual.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert_rows_equal(actual, expected)
