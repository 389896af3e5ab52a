"""Test the n-gram automaton against the smoothing formula applied token by token to raw counts."""

import re
import string
import zlib
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fieldgauge.llm import blocks, queries, varints
from fieldgauge.llm.arrays import sizes_to_offsets
from fieldgauge.llm.automaton import NGramAutomaton, NGrams, DirichletSmoothing
from fieldgauge.llm.language_model import _sort_with_indices, score_texts
from tests.comparing import assert_rows_equal, get_physical_plan, collect_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
    words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BEGIN, END = 0, 1


def reference_scores(rows, is_training, order=3, min_state_count=1):
    tokenised = [
        (doc_id, (BEGIN, *words((text or "").translate(ASCII_LOWERCASE_MAP)), END))
        for doc_id, text in rows
    ]

    def get_contexts(tokens, position):
        return [
            tokens[position - n : position] for n in range(min(order - 1, position) + 1)
        ]

    context_counts = Counter()
    ngram_counts = Counter()
    for doc_id, tokens in tokenised:
        for position in range(1, len(tokens) * is_training(doc_id)):
            for context in get_contexts(tokens, position):
                context_counts[context] += 1
                ngram_counts[context, tokens[position]] += 1
    n_training = context_counts[()]
    vocab_size = sum(not context for context, _ in ngram_counts)

    def compute_log_prob(tokens, position):
        prob = 1 / (vocab_size + 1)
        for context in get_contexts(tokens, position):
            if context_counts[context] >= (min_state_count if context else 1):
                prior_mass = 4 * context_counts[context] ** 0.75
                prob = (ngram_counts[context, tokens[position]] + prior_mass * prob) / (
                    context_counts[context] + prior_mass
                )
        return log10(prob)

    for doc_id, tokens in tokenised:
        counts = [ngram_counts[(), token] for token in tokens[1:]]
        base_score = sum(
            log10((count + 0.1) / (n_training + 0.1 * (vocab_size + 1)))
            for count in counts
        )
        score = sum(
            compute_log_prob(tokens, position) for position in range(1, len(tokens))
        )
        yield doc_id, len(counts), np.count_nonzero(
            counts
        ), n_training, base_score, score


@given(st.lists(st.lists(st.integers(0, 2**62), min_size=1, max_size=5), max_size=5))
def test_varint_encoding_round_trips(runs):
    offsets = sizes_to_offsets([len(run) for run in runs])
    codecs = {
        list: (varints.pack, varints.unpack),
        sorted: (varints.pack_ascending, varints.unpack_ascending),
    }
    for order_fn, (pack, unpack) in codecs.items():
        values = [value for run in runs for value in order_fn(run)]
        decoded = unpack(pack(np.array(values, np.int64), offsets))
        assert [array.tolist() for array in decoded] == [values, offsets.tolist()]


@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, 63).map(lambda n_bits: 2**n_bits - 1),
        max_size=20,
    )
)
def test_sort_is_stable_for_any_integer_magnitude(values):
    sorted_values, indices = _sort_with_indices(np.array(values, np.int64))
    assert list(zip(sorted_values.tolist(), indices.tolist())) == sorted(
        zip(values, range(len(values)))
    )


@pytest.mark.parametrize(
    ("order", "min_state_count", "block_bytes"),
    [(1, 1, 10**6), (2, 1, 700), (3, 3, 10**6), (3, 1, 90), (5, 2, 2000)],
)
def test_scores_match_reference_regardless_of_block_size(
    spark, monkeypatch, order, min_state_count, block_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    random = Random(order)
    rows = [(n, random_prose(random, random.randint(0, 60))) for n in range(60)]
    rows += [
        (100, random_prose(random, 2000)),
        (101, "ha " * 700),
        (103, "a" + " " * 900 + "b"),
        *rows[:9],
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumns(
        {"row": lit(1), "is_training": lit(False)}
    )
    scored = score_texts(docs, col("doc_id") % 3 > 0, order, min_state_count)
    assert_rows_equal(
        scored,
        reference_scores(
            rows, lambda doc_id: bool(doc_id and doc_id % 3), order, min_state_count
        ),
    )


def test_transition_probabilities_sum_to_one_for_every_state():
    """The vocabulary is the end token, a, b and the unknown token. Counts come from 'a b', 'a b' and 'a a'."""

    def make_ngrams(*rows):
        return NGrams(*map(np.array, zip(*rows)))

    levels = [
        make_ngrams(
            (0, 0, 0, 3, True),
            (0, 0, 1, 4, True),
            (0, 0, 2, 2, True),
            (0, 0, 3, 0, False),
        ),
        make_ngrams(
            (0, 1, 1, 3, True),
            (1, 0, 0, 1, False),
            (1, 1, 1, 1, False),
            (1, 2, 2, 2, True),
            (2, 0, 0, 2, False),
        ),
        make_ngrams((0, 2, 1, 1, False), (0, 3, 2, 2, False), (3, 4, 0, 2, False)),
    ]
    automaton = NGramAutomaton.of(
        levels, n_training=9, n_known=3, smoothing=DirichletSmoothing()
    )
    assert automaton.failure_targets.tolist() == [0, 0, 0, 0, 2, 3]
    for state in range(6):
        _, log_probs = automaton.step(np.full(4, state), np.arange(4))
        assert (10**log_probs).sum() == pytest.approx(1)


def test_context_seen_once_predicts_next_token(spark):
    """The last two texts have equal unigram and bigram frequencies, but only one duplicates a training text."""
    rows = [(1, "a b c"), (2, "d b e"), (3, "a b c"), (4, "a b e")]
    scored = score_texts(documents(spark, rows), col("doc_id") < 3).checkpoint()
    assert_rows_equal(scored, reference_scores(rows, lambda doc_id: doc_id < 3))
    scores = dict(collect_tuples(scored, "doc_id", "score"))
    assert scores[3] > scores[4] + 0.1


def test_handles_empty_training_set_and_empty_input(spark):
    assert collect_tuples(
        score_texts(documents(spark, [(1, "a b"), (2, None)]), lit(False))
    ) == [
        (1, 3, 0, 0, 0.0, 0.0),
        (2, 1, 0, 0, 0.0, 0.0),
    ]
    assert collect_tuples(score_texts(documents(spark, []))) == []


def test_query_matches_reference_and_beats_baseline_on_held_out_texts(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/documents.parquet")
        .select([0, 1])
        .to_pylist()
    ]
    scored = queries.language_model_scores(spark, data_dir).checkpoint()
    assert_rows_equal(
        scored.drop("held_out"),
        reference_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 > 0
        ),
    )
    [(base_score, score)] = collect_tuples(
        scored.filter("held_out"), "sum(base_score)", "sum(score)"
    )
    assert base_score < score < 0


def test_blocks_are_shuffled_once_without_broadcast(spark):
    scored = score_texts(
        documents(spark, [(n, random_prose(Random(n), 50)) for n in range(20)]),
        min_state_count=2,
    )
    scored.collect()
    final_plan = get_physical_plan(scored).split("== Initial Plan ==")[0]
    assert (
        len(re.findall("Scan ExistingRDD", final_plan)) == 2
        and "Broadcast" not in final_plan
    )


def test_ngram_shuffle_is_compact_and_exact_across_many_shards(spark, monkeypatch):
    exchanges = []
    original_answers = blocks.TokenBlocks.answers
    random = Random(0)

    def spy_answers(self, requests, *args):
        exchanges.append((requests, original_answers(self, requests, *args)))
        return exchanges[-1][1]

    def count_payload_bytes(df):
        return sum(
            len(value) for row in df.drop("block", "shard").collect() for value in row
        )

    monkeypatch.setattr(blocks.TokenBlocks, "answers", spy_answers)
    monkeypatch.setattr(blocks, "SHARD_TOKENS", 2500)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 80_000)
    texts = [
        " ".join(f"w{random.randrange(1500)}" for _ in range(1000)) for _ in range(20)
    ]
    rows = list(enumerate(texts * 2))
    assert_rows_equal(
        score_texts(documents(spark, rows).coalesce(1), order=2),
        reference_scores(rows, lambda _: True, order=2),
    )
    requests, responses = exchanges[-1]
    n_bigrams = count_payload_bytes(requests.select("counts"))
    assert (
        count_payload_bytes(requests) < 3.2 * n_bigrams
        and count_payload_bytes(responses) < 3 * n_bigrams
    )
