"""Collocation mining: find phrases whose words co-occur far more often than their individual frequencies predict.

Most n-grams in a corpus are rare, so their text is only materialized once they are known to be frequent. Each block
sends the shards a Rabin-Karp fingerprint, a count and a pointer for each of its n-grams. A pointer identifies the block
and the entry in its inverted index that lists the occurrences. The shards return the pointers of frequent fingerprints,
and each block compares those occurrences word by word before building the phrase text. The shards then aggregate by
text across blocks. A hash collision can therefore make a rare phrase a candidate, but never changes a final count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    split,
    xxhash64,
)

from fieldgauge.llm.arrays import (
    from_flat_bytes,
    to_flat_bytes,
    hash_segments,
    sizes_to_offsets,
    runs,
)
from fieldgauge.llm.blocks import (
    TokenBlock,
    TokenBlocks,
    sum_by_key,
    partition_by_shard,
    find_equal_runs,
)
from fieldgauge.llm.varints import pack, pack_ascending, unpack, unpack_ascending
from fieldgauge.session import checkpoint, shuffle_partitions
from fieldgauge.skew import salted_join

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"

# A fingerprint and a position within a block are packed into 64 bits, so a single sort builds the index.
FINGERPRINT_BITS = 40
_POSITION_BITS = 24
_HASH_BASE = 0x9E3779B97F4A7C15

_PARTIAL_COUNTS_SCHEMA = "block long, shard long, length long, first_entry long, fingerprints binary, counts binary"
_ENTRY_REFS_SCHEMA = "block long, shard long, length long, entries binary"
_PHRASE_TEXTS_SCHEMA = (
    "block long, shard long, spellings binary, sizes binary, counts binary"
)

# Separates the phrase from its language in a serialized phrase. It never occurs within a phrase.
_PHRASE_SEPARATOR = "\n"
_SALT_BUCKETS_PER_MERGE = 64


def frequent_phrases(
    docs: DataFrame, max_words: int = 5, min_count: int = 100
) -> DataFrame:
    """Return (lang, phrase, count) for phrases of up to ``max_words`` seen at least ``min_count`` times in a language.

    Text is split on ``PHRASE_DELIMITERS`` and then into words on spaces and tabs, with ASCII letters lowercased.
    Overlapping occurrences are all counted, and the empty phrase is counted once per word. Null text is treated as
    empty and a null ``lang`` as 'und'. Duplicate rows are counted separately, and no other columns are read. Text is
    processed in blocks, so it can be of any length.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("max_words and min_count must be at least 1")
    texts = docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    blocks = TokenBlocks.of(texts, n_carried=max_words - 1, breaks=PHRASE_DELIMITERS)
    miner = _PhraseMiner(max_words, min_count, FINGERPRINT_BITS, blocks.n_shards)
    pointers = blocks.answers(
        blocks.apply(miner.parcels, _PARTIAL_COUNTS_SCHEMA),
        miner.frequent_pointers,
        _ENTRY_REFS_SCHEMA,
        "length",
    )
    phrase_texts = blocks.with_answers("pointers", pointers).apply(
        miner.spellings, _PHRASE_TEXTS_SCHEMA
    )
    parts = split(col("spelling").cast("string"), _PHRASE_SEPARATOR, 2)
    frequent = blocks.answers(
        phrase_texts, miner.frequent_spellings, "spelling binary, count long"
    )
    return frequent.select(parts[1].alias("lang"), parts[0].alias("phrase"), "count")


def find_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    covered_percent: int = 100,
) -> DataFrame:
    """Score the ``frequent_phrases`` of two or more words, returning (lang, phrase, a, l, r, n, score).

    ``a`` is the phrase count and ``n`` the total word count of its language. Splitting a phrase into two parts with
    counts ``l`` and ``r`` scores exactly ``floor(1000 a n / (l r))``. The lowest-scoring split is used, with ties going
    to the leftmost. A phrase is dropped if a longer frequent phrase containing it has at least ``covered_percent``
    percent of its count.
    """
    counts = checkpoint(frequent_phrases(docs, max_words, min_count))
    multiword = counts.filter("contains(phrase, ' ')")
    candidates = multiword.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    splits = candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
    for name, part_sql in {
        "n": _part("1", "0"),
        "l": _part("1", "cut"),
        "r": _part("cut + 1", "size(words)"),
    }.items():
        part_counts = counts.selectExpr("lang", "phrase AS part", f"count AS {name}")
        splits = salted_join(
            splits.withColumn("part", expr(part_sql)),
            part_counts,
            ["lang", "part"],
            "phrase",
        ).drop("part")
    score_sql = "1000 * CAST(a AS decimal(19)) * n div (CAST(l AS decimal(19)) * r)"
    min_score_split = expr(f"min(struct({score_sql} AS score, cut, l, r)) AS weakest")

    ngrams_sql = f"transform(sequence(1, size(words) - n + 1), i -> {_part('i', 'n')})"
    subphrases_sql = f"transform(sequence(2, size(words)), n -> {ngrams_sql})"
    superphrase_counts = (
        candidates.selectExpr(
            "lang",
            "a",
            f"explode(array_remove(flatten({subphrases_sql}), phrase)) AS phrase",
        )
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("cover"))
    )
    return (
        splits.groupBy("lang", "phrase")
        .agg(F.max("a").alias("a"), F.max("n").alias("n"), min_score_split)
        .join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(f"cover IS NULL OR 100 * cover < {int(covered_percent)} * a")
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def top_collocations(collocations: DataFrame, n_phrases: int) -> DataFrame:
    """Return the top ``n_phrases`` per language with their ``rank``, by descending score and count, then byte order.

    The top phrases are first selected within salt buckets of each language, which are then merged a few dozen at a time.
    """

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window).cast("long")).filter(
            col("rank") <= n_phrases
        )

    candidates = collocations
    n_buckets = shuffle_partitions(collocations.sparkSession)
    while n_buckets > 1:
        candidates = select_top_n(
            candidates.withColumn("share", pmod(xxhash64("phrase"), n_buckets)),
            "lang",
            "share",
        )
        n_buckets //= _SALT_BUCKETS_PER_MERGE
    return select_top_n(candidates, "lang").select(
        "lang", "rank", *collocations.drop("lang").columns
    )


def _part(start: str, n_words: str) -> str:
    return f"array_join(slice(words, {start}, {n_words}), ' ')"


class _NGramIndex(NamedTuple):
    """An inverted index of a block's n-grams of one length, mapping sorted fingerprints to their end positions."""

    length: int
    fingerprints: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _PhraseMiner:
    """The per-block and per-shard stages of frequent phrase mining."""

    max_words: int
    min_count: int
    n_bits: int
    n_shards: int

    def parcels(self, block: TokenBlock) -> Iterator[pa.RecordBatch]:
        """Emit partial counts, range-partitioned by fingerprint.

        Each shard's index entries are consecutive, so only the first pointer needs to be sent.
        """
        for index in self._indexes(block):
            shards, offsets = find_equal_runs(
                index.fingerprints // -(-(2**self.n_bits) // self.n_shards)
            )
            yield block.parcels(
                shards,
                length=np.full(len(shards), index.length),
                first_entry=offsets[:-1],
                fingerprints=pack_ascending(index.fingerprints, offsets),
                counts=pack(np.diff(index.offsets), offsets),
            )

    def frequent_pointers(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fingerprints, offsets = unpack_ascending(batch["fingerprints"])
        key_indices, totals = sum_by_key(
            pa.array(fingerprints), unpack(batch["counts"])[0]
        )
        frequent = np.flatnonzero((totals >= self.min_count)[key_indices])
        row_indices = np.searchsorted(offsets, frequent, "right") - 1
        entries = (
            batch["first_entry"].to_numpy()[row_indices]
            + frequent
            - offsets[row_indices]
        )
        matched_rows, offsets = find_equal_runs(row_indices)
        routing_keys = batch.select(["block", "shard", "length"]).take(matched_rows)
        yield routing_keys.append_column("entries", pack_ascending(entries, offsets))

    def spellings(self, block: TokenBlock) -> Iterator[pa.RecordBatch]:
        texts, fingerprints, counts = zip(*self._spelled(block))
        order, shards, offsets = partition_by_shard(
            np.concatenate(fingerprints), self.n_shards
        )
        data, text_offsets = to_flat_bytes(pa.concat_arrays(texts).take(order))
        yield block.parcels(
            shards,
            spellings=from_flat_bytes(data, text_offsets[offsets]).cast(pa.binary()),
            sizes=pack(np.diff(text_offsets), offsets),
            counts=pack(np.concatenate(counts)[order], offsets),
        )

    def frequent_spellings(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data = to_flat_bytes(batch["spellings"])[0]
        sizes = unpack(batch["sizes"])[0]
        encoded = from_flat_bytes(data, sizes_to_offsets(sizes)).dictionary_encode()
        totals = np.bincount(encoded.indices, unpack(batch["counts"])[0]).astype(
            np.int64
        )
        phrase_counts = pa.record_batch(
            {"spelling": encoded.dictionary.cast(pa.binary()), "count": totals}
        )
        yield phrase_counts.filter(totals >= self.min_count)

    def _spelled(
        self, block: TokenBlock
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (texts, fingerprints, counts) for each language's empty phrase, then for the candidate n-grams."""
        words, pointers, (languages, lang_ids) = (
            block.words,
            block.answers("pointers"),
            _get_token_languages(block),
        )
        suffixes = pc.binary_join_element_wise("", languages, _PHRASE_SEPARATOR).cast(
            pa.binary()
        )
        n_words = np.bincount(
            lang_ids[block.n_carried :], block.tokens[block.n_carried :] != 0
        ).astype(np.int64)
        yield suffixes, hash_segments(*to_flat_bytes(languages)), n_words
        for index in self._indexes(block):
            entries, _ = unpack_ascending(
                pointers.filter(pc.equal(pointers["length"], index.length))["entries"]
            )
            sizes = index.offsets[entries + 1] - index.offsets[entries]
            ends = index.ends[runs(index.offsets[entries], sizes)]
            ngrams = np.stack(
                [
                    lang_ids[ends],
                    *(
                        block.tokens[ends + shift]
                        for shift in range(1 - index.length, 1)
                    ),
                ]
            )
            for (lang_id, *word_ids), *stats in _count_distinct_ngrams(
                ngrams, np.repeat(index.fingerprints[entries], sizes)
            ):
                text = pc.binary_join_element_wise(*map(words.take, word_ids), b" ")
                yield pc.binary_join_element_wise(
                    text, suffixes.take(lang_id), b""
                ), *stats

    def _indexes(self, block: TokenBlock) -> Iterator[_NGramIndex]:
        """Yield an index for each n-gram length.

        With prefix sums of the word hashes times powers of the base, each n-gram's polynomial hash is one difference.
        """
        languages, lang_ids = _get_token_languages(block)
        positions = np.arange(len(block.tokens))
        powers, inverses = (
            np.full(len(positions), pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()
            for sign in (1, -1)
        )
        prefix_hashes = np.append(
            np.uint64(0),
            np.cumsum(
                hash_segments(*to_flat_bytes(block.words))[block.tokens] * powers
            ),
        )
        language_hashes = hash_segments(*to_flat_bytes(languages))
        words_since_break = positions - np.maximum.accumulate(
            np.where(block.tokens == 0, positions, -1)
        )
        words_since_break[: block.n_carried] = 0
        for length in range(1, self.max_words + 1):
            ends = np.flatnonzero(words_since_break >= length)
            starts = ends + 1 - length
            hashes = (prefix_hashes[ends + 1] - prefix_hashes[starts]) * inverses[
                starts
            ] + language_hashes[lang_ids[ends]]
            keys = np.sort(
                hashes >> (64 - self.n_bits) << _POSITION_BITS | ends.view(np.uint64)
            )
            yield _NGramIndex(
                length,
                *find_equal_runs(keys >> _POSITION_BITS),
                (keys & (2**_POSITION_BITS - 1)).view(np.int64),
            )


def _get_token_languages(block: TokenBlock) -> tuple[pa.Array, np.ndarray]:
    """Return the block's distinct languages and the language index of each token."""
    encoded = block.rows.field("lang").dictionary_encode()
    return encoded.dictionary, block.per_token(encoded.indices.to_numpy())


def _count_distinct_ngrams(
    numbers: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams (the columns of ``numbers``) with their fingerprints and counts.

    Each n-gram is compared with the first one that has the same fingerprint. Mismatches are hash collisions and are
    compared again in the next pass.
    """
    while len(fingerprints):
        distinct_fingerprints, offsets = find_equal_runs(fingerprints)
        representatives = numbers[:, offsets[:-1]]
        is_match = (
            numbers == np.repeat(representatives, np.diff(offsets), axis=1)
        ).all(axis=0)
        yield representatives, distinct_fingerprints, np.add.reduceat(
            is_match, offsets[:-1], dtype=np.int64
        )
        numbers = numbers[:, ~is_match]
        fingerprints = fingerprints[~is_match]
