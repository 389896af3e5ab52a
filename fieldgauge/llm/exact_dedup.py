"""Exact deduplication by most-significant-digit radix partitioning. Compares raw bytes rather than hashes."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring,
    when,
)

from fieldgauge.frames import union_all
from fieldgauge.llm.expressions import WHITESPACE_PATTERN, column, text_or_empty
from fieldgauge.llm.rows import select_rows_by_key, row_key
from fieldgauge.session import checkpoint, scratch_table
from fieldgauge.skew import salted_join

# Byte ranges used as radix digits. They grow by a factor of eight, so the number of passes is logarithmic in the
# longest common prefix, and together they cover Spark's maximum value length.
PREFIX_RANGES = list(pairwise([0, *(64 * 8**level for level in range(9)), 2**31 - 1]))

# Each broadcast row holds two longs. Above this limit, fall back to a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space, treating null as empty."""
    return regexp_replace(
        text_or_empty(),
        rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))",
        " ",
    )


def find_exact_duplicates(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """Group rows with identical ``content``, which defaults to the normalised text.

    Returns every row without its text, adding ``keep_id`` (the id of the retained row), ``group_size`` and ``kept``
    (whether this row is retained). Exactly one row per group is kept, even among fully identical rows: one with the
    smallest id, nulls last. Null content is treated as empty.

    The content is written once to a scratch table, with one column per radix digit. Each pass reads one column and
    splits the unresolved groups by it. A row is resolved as soon as it is unique or its group's content is fully
    compared, so most rows only need the first, short digit.
    """
    content = coalesce(
        (normalised_text() if content is None else content).cast("binary"), lit(b"")
    )
    passthrough_cols = docs.drop("text", "keep_id", "group_size", "kept").columns
    passthrough = struct(
        *(column(name).alias(f"c{i}") for i, name in enumerate(passthrough_cols))
    )
    digits = docs.select(
        "doc_id", passthrough.alias("carried"), content.alias("content")
    ).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "carried",
        length("content").alias("length"),
        *(
            substring("content", start + 1, end - start).alias(f"to_{end}")
            for start, end in PREFIX_RANGES
        ),
    )
    with scratch_table(digits, "digits") as table:
        flagged = table.join(_find_duplicate_groups(table), "row", "left").select(
            "carried.*",
            when(col("group").isNull(), col("doc_id")).otherwise(col("keep_id")),
            coalesce("group_size", lit(1)),
            coalesce("group", "row") == col("row"),
        )
        return checkpoint(flagged).toDF(
            *passthrough_cols, "keep_id", "group_size", "kept"
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, unchanged."""
    flagged = find_exact_duplicates(
        docs.select("doc_id", "text", row_key().alias("key"))
    )
    return select_rows_by_key(docs, flagged.filter("kept").select("key"))


def _find_duplicate_groups(table: DataFrame) -> DataFrame:
    """Return (row, group, keep_id, group_size) for rows with duplicates. ``group`` is the retained row's ``row`` id."""
    resolved = []
    candidates = table.withColumn("group", lit(0).cast("long"))
    for start, end in PREFIX_RANGES:
        digits = candidates.select(
            "row", "doc_id", "length", "group", col(f"to_{end}").alias("digit")
        )
        members = checkpoint(_split(checkpoint(digits) if start else digits, end))
        resolved.append(members.filter("ended").drop("ended"))
        unresolved = members.filter("not ended").select("row", "group")
        n_unresolved = unresolved.count()
        if not n_unresolved:
            break
        candidates = table.join(
            broadcast(unresolved) if n_unresolved <= MAX_BROADCAST_ROWS else unresolved,
            "row",
        )
    return union_all(resolved)


def _split(digits: DataFrame, end: int) -> DataFrame:
    """Split each group by the current radix digit and drop singleton groups."""
    groups = digits.groupBy("group", "digit").agg(
        coalesce(min_by("row", "doc_id"), F.min("row")).alias("leader"),
        F.min("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        (F.max("length") <= end).alias("ended"),
    )
    members = salted_join(
        digits,
        checkpoint(groups.filter("group_size > 1")),
        ["group", "digit"],
        spread_by="row",
    )
    return members.select(
        "row", col("leader").alias("group"), "keep_id", "group_size", "ended"
    )
