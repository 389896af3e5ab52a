"""Join strategy selection based on the measured size of one side."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

from fieldgauge.functions.keys import KEY
from fieldgauge.functions.sql_text import identifier, sql_in
from fieldgauge.session import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_FILTER_BYTES = 256 * 1024 * 1024
MAX_LISTED_KEYS = 100

# Per-row hash table overhead, in addition to the size of the row's values as strings.
_ROW_OVERHEAD_BYTES = 48

# Four keys per 64-bit word and five bits per key give a Bloom filter false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_WORDS_PER_ROW = 512


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is small enough. Measuring evaluates it, so it should be cheap to compute."""
    return (
        broadcast(lookup_df)
        if lookup_df.selectExpr(_can_broadcast_sql("*")).first()[0]
        else lookup_df
    )


def table_bytes(columns: str = "*") -> str:
    """Return a SQL aggregate that estimates the broadcast size of ``columns`` in bytes."""
    return f"ifnull(sum(octet_length(string(struct({columns}))) + {_ROW_OVERHEAD_BYTES}), 0)"


def can_broadcast(n_bytes: int) -> bool:
    return n_bytes <= MAX_BROADCAST_BYTES


class KeySet:
    """A checkpointed ``frame`` with one row per key, and its size statistics. It may have additional columns.

    ``digest`` is an order-independent checksum of the rows.
    """

    def __init__(self, frame: DataFrame) -> None:
        self.frame = checkpoint(frame)
        stats = self.frame.selectExpr(
            "count(*)",
            _can_broadcast_sql("*"),
            _can_broadcast_sql(KEY),
            "bit_xor(xxhash64(*))",
        ).first()
        self.n_keys, self._rows_fit, self._keys_fit, self.digest = stats

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return broadcast(self.frame) if self._rows_fit else self.frame.hint("merge")

    def prefilter(self, df: DataFrame, column: str = KEY) -> DataFrame:
        """Filter ``df`` to these keys without a shuffle. False positives may remain, so an exact join must follow.

        Small key sets become an IN predicate that lets the Parquet reader skip row groups. Larger sets use a broadcast
        semi join, and sets too large to broadcast use a Bloom filter.
        """
        if not self._keys_fit:
            word_index, bitmask = self._place_of(identifier(column))
            might_contain = f"_row = {word_index} div {_WORDS_PER_ROW} AND ({bitmask} & ~_words[int({word_index} % {_WORDS_PER_ROW})]) = 0"
            return df.join(
                broadcast(self._bloom_filter), expr(might_contain), "left_semi"
            )
        if self.can_list(MAX_LISTED_KEYS):
            return df.filter(sql_in(column, self.listed))
        return df.join(
            broadcast(self.frame.select(col(KEY).alias(column))), column, "left_semi"
        )

    def only(self, df: DataFrame, column: str = KEY) -> DataFrame:
        """Filter ``df`` to exactly these keys. Intended for tables whose rows are too wide to shuffle.

        Bloom filter false positives are found by scanning only ``column``, then removed with an anti join.
        """
        prefiltered_df = self.prefilter(df, column)
        if self._keys_fit:
            return prefiltered_df
        candidate_keys_df = prefiltered_df.select(col(column).alias(KEY))
        false_positives = KeySet(
            candidate_keys_df.join(
                self.frame.hint("merge"), KEY, "left_anti"
            ).distinct()
        )
        return prefiltered_df.dropna(subset=column).join(
            false_positives.for_join().toDF(column), column, "left_anti"
        )

    def can_list(self, max_keys: int) -> bool:
        return self._keys_fit and self.n_keys <= max_keys

    @cached_property
    def listed(self) -> list[str]:
        """The sorted non-null keys, collected to the driver. Check ``can_list`` first."""
        return sorted(self.hashes)

    @cached_property
    def hashes(self) -> dict[str, int]:
        """The XXH64 hash of each ``listed`` key, collected once and reused across table lookups."""
        return dict(self.frame.dropna(subset=KEY).select(KEY, xxhash64(KEY)).collect())

    @property
    def _n_words(self) -> int:
        return min(self.n_keys // _KEYS_PER_WORD + 1, MAX_FILTER_BYTES // 8)

    def _place_of(self, key: str) -> tuple[str, str]:
        """Return SQL expressions for a key's word index in the Bloom filter and its bitmask within that word."""
        bitmask = " | ".join(
            f"shiftleft(1L, hash({key}) >> {6 * n})" for n in range(_BITS_PER_KEY)
        )
        return f"pmod(xxhash64({key}), {self._n_words})", f"({bitmask})"

    @cached_property
    def _bloom_filter(self) -> DataFrame:
        """The Bloom filter's words, grouped into numbered rows.

        Its size is capped at ``MAX_FILTER_BYTES``; beyond that, more keys only raise the false positive rate.
        """
        zero_words_df = self.frame.sparkSession.range(self._n_words).selectExpr(
            "id AS word", "0L AS bits"
        )
        bitmasks_df = self.frame.selectExpr(*self._place_of(KEY))
        words_df = (
            zero_words_df.union(bitmasks_df)
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
        )
        words_by_row = words_df.groupBy(expr(f"word div {_WORDS_PER_ROW} AS _row"))
        return checkpoint(
            words_by_row.agg(
                expr("sort_array(collect_list(struct(word, bits))).bits AS _words")
            )
        )


def _can_broadcast_sql(columns: str) -> str:
    """Return a SQL aggregate that checks whether ``columns`` fit within the broadcast limit."""
    return f"{table_bytes(columns)} <= {MAX_BROADCAST_BYTES}"
