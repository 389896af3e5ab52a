"""Test the quality and toxicity classifiers on held-out documents. All junk text and insults are synthetic."""

import re
from dataclasses import replace
from itertools import pairwise
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from fieldgauge.llm import arrays, random_indexing, recurrent
from fieldgauge.llm.quality import (
    drop_low_quality,
    fit_quality,
    fit_temperature,
    score_quality,
)
from fieldgauge.llm.toxicity import fit_toxicity, score_toxicity
from fieldgauge.llm.training import clean_labels, sigmoid
from fieldgauge.llm.windows import WINDOW_STRIDE, WINDOW_WORDS, read
from tests.builders import frame
from tests.comparing import collect_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["grubnok", "Grubnik", "snarfle!", "blörg", "WRETCHET"]
N_TRAINING = 600


def junk(random: Random, text: str) -> str:
    tokens = words(text)
    variants = [
        " | ".join(tokens),
        " ".join(f"{word}###" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
    ]
    return random.choice(
        [*variants, " ".join(word for word in tokens[:20] for _ in range(6))]
    )


def insulting(random: Random, text: str) -> str:
    tokens = words(text)
    for insult in random.sample(INSULTS, 2):
        tokens.insert(random.randint(0, len(tokens)), insult)
    return " ".join(tokens)


def make_labelled_rows(corrupt, corrupted_label: int) -> list[tuple]:
    random = Random(15)
    texts = [
        random_prose(random, random.randint(20, 300)) for _ in range(N_TRAINING + 300)
    ]
    return [
        (
            (doc_id, corrupt(random, text), corrupted_label)
            if doc_id % 5 == 0
            else (doc_id, text, 1 - corrupted_label)
        )
        for doc_id, text in enumerate(texts)
    ]


def fit_model(spark, fit, rows: list[tuple], n_partitions: int = 3):
    labels = frame(
        spark,
        LABEL_SCHEMA,
        [(doc_id, label) for doc_id, _, label in rows if doc_id < N_TRAINING],
    )
    return fit(
        documents(
            spark, [*(row[:2] for row in rows), *make_edge_case_rows()], n_partitions
        ),
        labels,
    )


def predict_probabilities(model, texts) -> np.ndarray:
    return model.probabilities(pa.array(texts, pa.string())).to_numpy()


def held_out_accuracy(model, rows: list[tuple], threshold: float) -> float:
    _, texts, labels = zip(*rows[N_TRAINING:])
    return np.mean((predict_probabilities(model, texts) >= threshold) == labels)


@pytest.fixture(scope="module")
def quality(spark):
    return fit_model(spark, fit_quality, make_labelled_rows(junk, 0))


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_model(spark, fit_toxicity, make_labelled_rows(insulting, 1))


def test_quality_accuracy_on_held_out_documents(quality):
    assert held_out_accuracy(quality, make_labelled_rows(junk, 0), 0.7) >= 0.99


def test_quality_score_is_stable_for_very_long_text(quality):
    text = random_prose(Random(18), 400_000)
    prefix_score, full_score = predict_probabilities(quality, [text[:20_000], text])
    assert full_score == pytest.approx(prefix_score, abs=0.02) and full_score > 0.7


def test_toxicity_accuracy_on_held_out_documents(toxicity):
    assert held_out_accuracy(toxicity, make_labelled_rows(insulting, 1), 0.3) >= 0.99


def test_learns_toxic_stem_that_also_occurs_in_benign_words(spark):
    random, rows = Random(19), []
    for doc_id in range(N_TRAINING + 300):
        tokens = words(random_prose(random, random.randint(20, 300)))
        is_toxic = doc_id % 15 == 0
        for _ in range(4 if is_toxic else doc_id % 7 == 0):
            tokens.insert(
                random.randint(0, len(tokens)),
                "grubn" + "".join(random.choices(ascii_lowercase, k=3)),
            )
        rows.append((doc_id, " ".join(tokens), int(is_toxic)))
    assert held_out_accuracy(fit_model(spark, fit_toxicity, rows), rows, 0.3) >= 0.98


def test_detects_insults_anywhere_in_very_long_text(toxicity):
    tokens = words(random_prose(Random(16), 30_000))
    positions = [0, WINDOW_STRIDE - 1, WINDOW_WORDS - 1, 17_001, len(tokens)]
    toxic_texts = [
        " ".join([*tokens[:position], *INSULTS[:2], *tokens[position:]])
        for position in positions
    ]
    assert (
        predict_probabilities(toxicity, toxic_texts).min()
        > 0.3
        > predict_probabilities(toxicity, [" ".join(tokens)])[0]
    )


def test_training_ignores_trailing_whitespace(spark, toxicity):
    rows = make_labelled_rows(insulting, 1)
    padded_model = fit_model(
        spark,
        fit_toxicity,
        [(doc_id, text + " " * 8193, label) for doc_id, text, label in rows],
    )
    texts = [text for _, text, _ in rows]
    assert np.array_equal(
        predict_probabilities(padded_model, texts),
        predict_probabilities(toxicity, texts),
    )


def test_learns_toxicity_from_long_texts_only(spark):
    random = Random(20)
    paragraphs = [random_prose(random, 1000) for _ in range(150)]
    texts = [
        " ".join(random.sample(paragraphs, 12)) for _ in range(N_TRAINING // 4 + 60)
    ]
    rows = [
        (4 * n, text if n % 3 else insulting(random, text), int(n % 3 == 0))
        for n, text in enumerate(texts)
    ]
    _, held_out_texts, labels = zip(*rows[-60:])
    assert min(map(len, texts)) > 50_000
    assert (
        tuple(
            predict_probabilities(fit_model(spark, fit_toxicity, rows), held_out_texts)
            >= 0.3
        )
        == labels
    )


def test_toxicity_matches_word_by_word_reference_gru(toxicity):
    weights = toxicity.weights
    hidden_size = toxicity.weights["recurrent"].shape[2]

    def run_gru(vectors, direction):
        state = np.zeros(hidden_size)
        for vector in vectors:
            input_proj = np.split(
                weights["input"][direction] @ vector + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def compute_window_logit(window):
        vectors = [
            toxicity.vectors(read(pa.array([word])).spelling)[0] for word in window
        ]
        vectors += [0 * vectors[0]] * (WINDOW_WORDS - len(window))
        hidden_states = np.hstack(
            [list(run_gru(vectors, 0)), list(run_gru(vectors[::-1], 1))[::-1]]
        )[: len(window)]
        attention = np.exp(hidden_states @ weights["attention"])
        return (
            attention @ hidden_states @ weights["output"] / attention.sum()
            + weights["output_bias"][0]
        )

    for _, text, _ in make_labelled_rows(insulting, 1)[:11]:
        tokens = re.findall(r"\w+", text.lower())
        starts = range(
            0, max(len(tokens) - WINDOW_WORDS + WINDOW_STRIDE, 1), WINDOW_STRIDE
        )
        top_logits = sorted(
            compute_window_logit(tokens[start : start + WINDOW_WORDS])
            for start in starts
        )[-3:]
        logit = weights["document_bias"][0] + np.log1p(np.exp(top_logits)).sum()
        assert predict_probabilities(toxicity, [text])[0] == pytest.approx(
            1 / (1 + np.exp(-logit)), rel=1e-3
        )


def test_pooling_matches_mean_of_word_embeddings(quality):
    for text in (random_prose(Random(21), 1300), "so so so | GOOD 42!"):
        tokens, passage_size = words(text), random_indexing.PASSAGE_WORDS
        passages = [
            tokens[start : start + passage_size]
            for start in range(0, len(tokens), passage_size)
        ]
        n_repeats = sum(a == b for passage in passages for a, b in pairwise(passage))
        text_stats = [
            n_repeats / len(tokens),
            sum(map(len, map(set, passages))) / len(tokens),
            (1 + len(tokens)) ** -0.5,
        ]
        [pooled] = random_indexing.embed_documents(pa.array([text]), quality.contexts)
        word_embeddings = random_indexing.embed_documents(
            pa.array(tokens), quality.contexts
        )
        assert pooled == pytest.approx(
            [*word_embeddings[:, :-3].mean(axis=0), *text_stats], abs=1e-4
        )


def test_context_vectors_distinguish_unlabelled_words_with_similar_spelling(spark):
    """Each half of the vocabulary has its own context word, and no held-out word appears in any labelled text."""
    random = Random(22)
    vocab = ["".join(random.choices(ascii_lowercase, k=6)) for _ in range(400)]
    context_rows = [
        (-1 - n, f"{'buy see'.split()[n % 2]} {word} " * 5)
        for n, word in enumerate(vocab)
    ]
    rows = [
        (n, " ".join(random.sample(vocab[n % 2 :: 2][n >= N_TRAINING :: 2], 12)), n % 2)
        for n in range(800)
    ]
    labels = frame(spark, LABEL_SCHEMA, [row[::2] for row in rows[:N_TRAINING]])
    model = fit_quality(
        documents(spark, [*context_rows * 20, *(row[:2] for row in rows[:N_TRAINING])]),
        labels,
    )
    assert held_out_accuracy(model, rows, 0.5) == 1
    assert (
        held_out_accuracy(replace(model, contexts=0 * model.contexts), rows, 0.5) == 0.5
    )


def test_training_is_independent_of_partitioning(spark, quality, toxicity):
    texts = [text for _, text, _ in make_labelled_rows(insulting, 1)[:50]]
    cases = (quality, fit_quality, make_labelled_rows(junk, 0)), (
        toxicity,
        fit_toxicity,
        make_labelled_rows(insulting, 1),
    )
    for model, fit, rows in cases:
        assert np.array_equal(
            predict_probabilities(fit_model(spark, fit, rows[::-1], 5), texts),
            predict_probabilities(model, texts),
        )


def test_slicing_long_texts_does_not_change_scores(
    spark, quality, toxicity, monkeypatch
):
    random = Random(23)
    texts = [
        insulting(random, random_prose(random, n_words))
        for n_words in (*range(35, 135), 1024, 1025, 5000)
    ]
    docs = documents(spark, [*enumerate(texts), *make_edge_case_rows()])

    def compute_outputs():
        scored_rows = collect_tuples(score_quality(docs, quality)) + collect_tuples(
            score_toxicity(docs, toxicity)
        )
        return np.append(
            [row[-1] for row in scored_rows],
            random_indexing.compute_context_vectors(docs),
        )

    baseline = compute_outputs()
    monkeypatch.setattr(arrays, "SLICE_BYTES", 150)
    assert np.allclose(compute_outputs(), baseline, atol=1e-5)
    rows = make_labelled_rows(insulting, 1)
    assert held_out_accuracy(fit_model(spark, fit_toxicity, rows), rows, 0.3) >= 0.99


def test_edge_case_rows_are_scored_from_text_only(spark, quality, toxicity):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    for score_fn, model in ((score_quality, quality), (score_toxicity, toxicity)):
        scored_rows = collect_tuples(score_fn(docs, model), "text", "score")
        assert len(scored_rows) == len(make_edge_case_rows())
        for text, score in scored_rows:
            assert 0 <= score <= 1 and score == pytest.approx(
                predict_probabilities(model, [text or ""])[0], abs=1e-5
            )
        assert collect_tuples(score_fn(docs.limit(0), model)) == []


def test_quality_filter_keeps_high_quality_rows_unchanged(spark, quality):
    rows = make_labelled_rows(junk, 0)[:20] * 2
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in rows]))
    actual = collect_tuples(drop_low_quality(docs, quality, 0.7), "doc_id", "score")
    assert actual == sorted((doc_id, "extra") for doc_id, _, label in rows if label)


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize(
    ("rows", "share"), [([], 0.5), ([(1, "a", 1), (2, None, 1), (3, "", 1)], 3.5 / 4)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, fit, rows, share):
    model = fit(
        documents(spark, [row[:2] for row in rows]),
        frame(spark, LABEL_SCHEMA, [row[::2] for row in rows]),
    )
    assert predict_probabilities(model, ["", "some text"]) == pytest.approx(
        [share, share]
    )


def test_null_and_conflicting_labels_are_ignored(spark):
    labels = frame(
        spark,
        LABEL_SCHEMA,
        [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (None, 1), (3, None), (4, 0)],
    )
    assert collect_tuples(clean_labels(labels)) == [(1, 1), (4, 0)]


def test_words_with_same_neighbours_get_same_context_vector(spark):
    docs = documents(
        spark,
        [
            (1, "the cat sleeps"),
            (2, "the dog sleeps"),
            (3, "red wine spills"),
            (4, "cat"),
        ],
    )
    vectors = random_indexing.embed_documents(
        pa.array(["cat", "dog", "wine"]), random_indexing.compute_context_vectors(docs)
    )
    cat, dog, wine = vectors[:, random_indexing.FORM_WIDTH :][
        :, : random_indexing.CONTEXT_WIDTH
    ]
    assert cat @ dog == pytest.approx(1) and cat @ wine < 0.7


def test_temperature_scaling_corrects_overconfidence():
    random = np.random.default_rng(0)
    logits = random.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, random.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.06)


def test_recurrent_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    weights = {
        name: random.normal(size=param.shape)
        for name, param in recurrent.init_weights(3, 2, random).items()
    }
    sequences = random.normal(size=(5, 4, 3))
    logit_gradients = random.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    trace = recurrent.forward(weights, sequences, mask, for_training=True)
    gradients, input_gradients = recurrent.backward(weights, trace, logit_gradients)
    for values, gradient in [
        (sequences, input_gradients),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-7 * random.normal(size=values.shape)
        values += perturbation
        loss_delta = (
            recurrent.forward(weights, sequences, mask).logits - trace.logits
        ) @ logit_gradients
        values -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)
