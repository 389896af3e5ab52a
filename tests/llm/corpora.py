"""Small synthetic corpora for the tests."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "One  two\tthree",
    " one two three four ",
    "İstanbul ÀÉ straße\xa0ǅ 𝔸𝔹 日本語 next\x85line \x00 \x1c end",
    "it's they'RE we'll've ''s 'tis\n'd  's",
    "a<|endoftext|> b  <|endoftext|><|endoftext|>'s <|endoftext",
    "x" * 3000,
]

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "key_",
        "KEY__",
        "part",
        "cell",
        "before",
        "place",
        "row",
        "group",
        "digit",
        "length",
        "content",
        "a.b",
    ),
    *(
        "edits",
        "result",
        "n_words",
        "other_0",
        "fingerprint",
        "size",
        "shard",
        "score",
        "kept",
        "target",
        "secrets",
    ),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_prose(rng: Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with common stop words."""
    syllables = [
        "an",
        "er",
        "th",
        "on",
        "ing",
        "re",
        "st",
        "ou",
        "é",
        "ble",
        "ch",
        "la",
    ]

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    return "".join(
        random_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return frame(spark, DOCUMENT_SCHEMA, make_document_rows(rows)).repartition(
        n_partitions
    )


def make_document_rows(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, None, (*source, "web")[0], text and len(text) or 0)
        for doc_id, text, *source in rows
    ]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows for the edge-case texts, followed by null ids, a duplicate row and a duplicate id with different text."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        (None, "no id"),
        (None, "no id"),
        (None, "one"),
        rows[5],
        (first_id + 5, "same id again"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*",
        "map(1, 2) AS unordered",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )
