"""Score texts with a distributed n-gram model that is trained on the corpus and may be as large as the corpus.

The model is never materialised on a single node. In one request/response round per n-gram length, each block sends its
local n-gram counts to the shards and receives the global counts. It then builds the part of the automaton reachable
from its texts and traverses it. Words are keyed by their text, and longer n-grams by the shard-assigned ids of their
context and last word, so all counts are exact. An n-gram that occurs in only one block gets no id: that block counts
all longer n-grams containing it locally.

An id is ``rank * n_shards + shard``, where the rank is by count within the shard. Ids grow with the number of shards,
so requests and responses omit the part that can be derived from the shard they are routed to or from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from fieldgauge.llm.arrays import (
    from_flat_bytes,
    to_flat_bytes,
    hash_segments,
    sizes_to_offsets,
    segment_sums,
    splitmix64,
)
from fieldgauge.llm.automaton import NGramAutomaton, NGrams, DirichletSmoothing
from fieldgauge.llm.blocks import (
    TokenBlock,
    TokenBlocks,
    sum_by_key,
    partition_by_shard,
    find_equal_runs,
    join_words,
    split_words,
)
from fieldgauge.llm.varints import pack, pack_ascending, unpack, unpack_ascending
from fieldgauge.session import checkpoint

# Additive smoothing constant for the unigram baseline.
BASE_PSEUDO_COUNT = 0.1

_WORD_COUNTS_SCHEMA = (
    "block long, shard long, numbers binary, words binary, counts binary"
)
_NGRAM_COUNTS_SCHEMA = (
    "block long, shard long, contexts binary, words binary, counts binary"
)
_NGRAM_TOTALS_SCHEMA = "block long, shard long, counts binary, ranks binary"
_WORD_TOTALS_SCHEMA = (
    f"{_NGRAM_TOTALS_SCHEMA}, numbers binary, n_training long, n_known long"
)
_SCORE_SUMS_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    learn_from: Column | None = None,
    order: int = 3,
    min_state_count: int = 1,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
) -> DataFrame:
    """Score each row of ``docs`` with a model trained on the rows where ``learn_from`` is true (default: all rows).

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. A context of up to
    ``order - 1`` tokens, which may begin with the start of a text, is a state if it occurs in the training data. For
    any other context, the model backs off to the longest suffix that is a state. A higher ``min_state_count`` prunes
    contexts that occur fewer than that many times.

    Output columns: ``doc_id``; ``n_tokens``; ``n_known``, the in-vocabulary token count; ``train_tokens``, the same in
    every row; ``score``, the log10 probability of the text; and ``base_score``, the same under a unigram model with
    additive smoothing. A null text is treated as empty and has one token. Duplicate rows are each counted, ids may be
    null or duplicated, and other columns are dropped. With no training rows, every token is out of vocabulary and both
    scores are 0. Texts are processed in blocks, so they can be of any length.
    """
    if order < 1 or min_state_count < 1:
        raise ValueError("order and min_state_count must be at least 1")
    is_training = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    rows = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        is_training.alias("is_training"),
        "text",
    )
    blocks = TokenBlocks.of(rows, n_carried=order - 1)
    model = _DistributedNGramModel(order, min_state_count, smoothing, blocks.n_shards)

    requests = blocks.apply(model.word_parcels, _WORD_COUNTS_SCHEMA)
    word_totals = checkpoint(
        blocks.answers(requests, model.count_words, _WORD_TOTALS_SCHEMA)
    )
    n_training, n_known = word_totals.selectExpr(
        "ifnull(sum(n_training), 0)", "ifnull(sum(n_known), 0)"
    ).first()
    blocks = blocks.without_words().with_answers(
        "length_1", word_totals.drop("n_training", "n_known")
    )
    for length in range(2, order + 1):
        requests = blocks.apply(
            partial(model.gram_parcels, length=length), _NGRAM_COUNTS_SCHEMA
        )
        responses = blocks.answers(
            requests, partial(model.count_grams, length=length), _NGRAM_TOTALS_SCHEMA
        )
        blocks = blocks.with_answers(f"length_{length}", responses)

    sums_schema = StructType.fromDDL(_SCORE_SUMS_SCHEMA)
    schema = StructType(
        [*rows.select("row", "doc_id").schema, *sums_schema]
    ).toNullable()
    return (
        blocks.apply(
            partial(model.score, n_training=n_training, n_known=n_known), schema
        )
        .groupBy("row", "doc_id")
        .agg(*[F.sum(name).alias(name) for name in sums_schema.names])
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            f"{n_training}L AS train_tokens",
            "base_score",
            "score",
        )
    )


class _NGramLevel(NamedTuple):
    """A block's n-grams of one length. ``at`` holds the index of the n-gram ending at each token, or -1.

    Only n-grams that also occur in another block (``is_shared``) can have a global id in ``ids``.
    """

    grams: NGrams
    is_shared: np.ndarray
    ids: np.ndarray
    at: np.ndarray


@dataclass(frozen=True)
class _DistributedNGramModel:
    """The per-block and per-shard steps of n-gram counting and scoring."""

    order: int
    min_state_count: int
    smoothing: DirichletSmoothing
    n_shards: int

    def word_parcels(self, block: TokenBlock) -> Iterator[pa.RecordBatch]:
        words = block.words
        order, shards, offsets = partition_by_shard(
            hash_segments(*to_flat_bytes(words)), self.n_shards
        )
        yield block.parcels(
            shards,
            numbers=pack_ascending(order, offsets),
            words=join_words(words.take(order), offsets),
            counts=pack(
                _count_training_ngrams(block, block.tokens, len(words))[order], offsets
            ),
        )

    def count_words(self, requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Aggregate a shard's word counts. The first response also has its training token count and vocabulary size."""
        responses, totals = self._answer(
            requests, split_words(requests["words"]), min_named=0
        )
        is_first = np.arange(len(requests)) == 0
        shard_stats = {
            "n_training": is_first * totals.sum(),
            "n_known": is_first * np.count_nonzero(totals),
        }
        yield pa.record_batch(
            responses | {"numbers": requests["numbers"]} | shard_stats
        )

    def gram_parcels(self, block: TokenBlock, length: int) -> Iterator[pa.RecordBatch]:
        levels = self._levels(block, length - 1)
        prefix, suffix, word, ngram_at = _extend_ngrams(block, levels)
        requested, shards, offsets = self._route(levels, prefix, suffix, word)
        yield block.parcels(
            shards,
            contexts=pack_ascending(levels[-1].ids[prefix[requested]], offsets),
            words=pack(levels[0].ids[word[requested]] // self.n_shards, offsets),
            counts=pack(
                _count_training_ngrams(block, ngram_at, len(word))[requested], offsets
            ),
        )

    def count_grams(
        self, requests: pa.RecordBatch, length: int
    ) -> Iterator[pa.RecordBatch]:
        pairs = np.stack(
            [unpack_ascending(requests["contexts"])[0], unpack(requests["words"])[0]],
            axis=1,
        )
        keys = from_flat_bytes(
            pairs.ravel().view(np.uint8), np.arange(len(pairs) + 1) * pairs.strides[0]
        )
        yield pa.record_batch(self._answer(requests, keys, self._min_count(length))[0])

    def score(
        self, block: TokenBlock, n_training: int, n_known: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each row's partial token counts and scores for this block."""
        levels = [level.grams for level in self._levels(block, self.order)]
        log_probs = NGramAutomaton.of(
            levels, n_training, n_known, self.smoothing
        ).traverse(block.tokens)
        counts = levels[0].count
        tokens = block.tokens[block.n_carried :]
        offsets = sizes_to_offsets(block.lengths)
        base_log_probs = np.log10(
            (counts + BASE_PSEUDO_COUNT)
            / (n_training + BASE_PSEUDO_COUNT * (n_known + 1))
        )
        sums = {
            "n_tokens": block.lengths,
            "n_known": segment_sums(np.sign(counts)[tokens], offsets),
            "base_score": segment_sums(base_log_probs[tokens], offsets),
            "score": segment_sums(log_probs, offsets),
        }
        yield pa.record_batch(
            {name: block.rows.field(name) for name in ("row", "doc_id")} | sums
        )

    def _min_count(self, length: int) -> float:
        """Return the minimum count for an n-gram of this length to be a state."""
        return self.min_state_count if length < self.order else np.inf

    def _route(
        self,
        levels: list[_NGramLevel],
        prefix: np.ndarray,
        suffix: np.ndarray,
        word: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply ``partition_by_shard`` to n-grams that may occur in other blocks, sorting each request by context id.

        The shard key is the whole n-gram, so the arcs of a frequent context are spread over all shards. For a given
        context, words of equal rank go to different shards, so within a shard the rank alone identifies the word.
        """
        prev_level = levels[-1]
        candidates = np.flatnonzero(
            prev_level.is_shared[prefix] & prev_level.is_shared[suffix]
        )
        contexts, order = _sort_with_indices(prev_level.ids[prefix[candidates]])
        candidates = candidates[order]
        ranks, word_shards = np.divmod(
            levels[0].ids[word[candidates]].view(np.uint64), self.n_shards
        )
        shifts = splitmix64(splitmix64(contexts) + ranks) % self.n_shards
        order, shards, offsets = partition_by_shard(word_shards + shifts, self.n_shards)
        return candidates[order], shards, offsets

    def _answer(
        self, requests: pa.RecordBatch, keys: pa.Array, min_named: float
    ) -> tuple[dict, np.ndarray]:
        """Sum the counts by key, and return the response columns and each key's total.

        A key sent by only one block gets 0. Any other key gets its total plus 1, and also its rank if the total is at
        least ``min_named``.
        """
        counts, offsets = unpack(requests["counts"])
        key_indices, totals = sum_by_key(keys, counts)
        is_shared = np.bincount(key_indices) > 1
        has_id = is_shared & (totals >= min_named)
        ranked_keys = np.flatnonzero(has_id)
        ranked_entries = np.flatnonzero(has_id[key_indices])
        ranks = np.zeros_like(totals)
        ranks[ranked_keys[np.argsort(-totals[ranked_keys], kind="stable")]] = np.arange(
            len(ranked_keys)
        )
        counts = np.where(is_shared, totals + 1, 0)[key_indices]
        ranks = ranks[key_indices[ranked_entries]]
        packed = {
            "counts": pack(counts, offsets),
            "ranks": pack(ranks, np.searchsorted(ranked_entries, offsets)),
        }
        return {name: requests[name] for name in ("block", "shard")} | packed, totals

    def _levels(self, block: TokenBlock, max_length: int) -> list[_NGramLevel]:
        """Build the block's n-gram levels from the shard responses, whose entries are in request order."""

        def decode_responses(
            length: int, requested: np.ndarray, ngram_at: np.ndarray, n_grams: int
        ) -> tuple[np.ndarray, ...]:
            responses = block.answers(f"length_{length}")
            encoded_totals, ids = np.zeros((2, n_grams), np.int64)
            encoded_totals[requested], _ = unpack(responses["counts"])
            is_shared = encoded_totals > 0
            counts = np.where(
                is_shared,
                encoded_totals - 1,
                _count_training_ngrams(block, ngram_at, n_grams),
            )
            is_frequent = counts >= self._min_count(length)
            has_id = is_shared & (is_frequent | (length == 1))
            ranks, offsets = unpack(responses["ranks"])
            ids[requested[has_id[requested]]] = ranks * self.n_shards + np.repeat(
                responses["shard"].to_numpy(), np.diff(offsets)
            )
            return counts, is_frequent, is_shared, ids

        # The end-of-text token doubles as the start context of the next text. Contexts never extend back past it.
        requested, _ = unpack_ascending(block.answers("length_1")["numbers"])
        counts, is_state, is_shared, ids = decode_responses(
            1, requested, block.tokens, len(requested)
        )
        empty = np.zeros_like(counts)
        levels = [
            _NGramLevel(
                NGrams(empty, empty, np.arange(len(counts)), counts, is_state),
                is_shared,
                ids,
                block.tokens,
            )
        ]
        for length in range(2, max_length + 1):
            prefix, suffix, word, ngram_at = _extend_ngrams(block, levels)
            requested, _, _ = self._route(levels, prefix, suffix, word)
            counts, is_frequent, is_shared, ids = decode_responses(
                length, requested, ngram_at, len(word)
            )
            levels.append(
                _NGramLevel(
                    NGrams(prefix, suffix, word, counts, is_frequent & (word != 0)),
                    is_shared,
                    ids,
                    ngram_at,
                )
            )
        return levels


def _extend_ngrams(
    block: TokenBlock, levels: list[_NGramLevel]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Extend the last level's states by one token.

    Return each new n-gram's prefix, suffix and last word, and the index of the n-gram ending at each token, or -1.
    """
    prev_level = levels[-1]
    n_words = len(levels[0].ids)
    ends = 1 + np.flatnonzero(
        np.append(prev_level.grams.is_state, False)[prev_level.at[:-1]]
    )
    codes, order = _sort_with_indices(
        prev_level.at[ends - 1] * n_words + block.tokens[ends]
    )
    (codes, offsets), ends, ngram_at = (
        find_equal_runs(codes),
        ends[order],
        np.full(len(block.tokens), -1),
    )
    ngram_at[ends] = np.repeat(np.arange(len(codes)), np.diff(offsets))
    prefix, word = np.divmod(codes, n_words)
    return prefix, prev_level.at[ends[offsets[:-1]]], word, ngram_at


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers, and return the sorted values and their stable argsort indices.

    NumPy's sort is much faster than its argsort, so each index is packed into the low bits of its value if it fits.
    """
    n_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + n_bits > 63:
        order = np.argsort(values, kind="stable")
        return values[order], order
    packed = np.sort(values << n_bits | np.arange(len(values)))
    return packed >> n_bits, packed & (2**n_bits - 1)


def _count_training_ngrams(
    block: TokenBlock, ngram_at: np.ndarray, n_grams: int
) -> np.ndarray:
    is_training = block.per_token(
        block.rows.field("is_training").to_numpy(zero_copy_only=False)
    )
    return np.bincount(ngram_at[is_training & (ngram_at >= 0)], minlength=n_grams)
