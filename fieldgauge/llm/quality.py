"""A quality classifier: pooled random-indexing vectors, a two-layer network, and temperature calibration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from fieldgauge.llm.arrays import lists, make_text_udf
from fieldgauge.llm.random_indexing import (
    N_FEATURES,
    compute_context_vectors,
    embed_documents,
    embed_long_document,
)
from fieldgauge.llm.training import (
    Adam,
    Weights,
    clean_labels,
    sample_by_hash,
    build_examples,
    log_odds,
    sigmoid,
)

N_HIDDEN = 32
N_STEPS = 2000
BATCH_SIZE = 128
CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class QualityModel:
    """Word context vectors, network weights and calibration temperature: about 2 MB, regardless of corpus size."""

    contexts: np.ndarray
    weights: Weights
    temperature: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return self._judge(embed_documents(texts, self.contexts))

    def score(self) -> Column:
        return _map_document_vectors(self._judge, self.contexts, "double")

    def _judge(self, vectors: np.ndarray) -> pa.Array:
        _, logits = _forward(self.weights, vectors)
        return pa.array(sigmoid(logits / self.temperature))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Compute word context vectors from all ``docs``, and train the network on ``labels`` (doc_id, label).

    At most ``max_examples`` labelled documents are sampled, and only their pooled vectors are collected to the driver.
    A fifth of them is held out to fit the temperature. Labels that are null, conflicting or match no document are
    ignored. Unless both classes are present, every text scores the smoothed prior of label 1.
    """
    contexts = compute_context_vectors(docs)

    def to_list_array(vectors: np.ndarray) -> pa.Array:
        return lists(vectors.ravel(), np.arange(len(vectors) + 1) * N_FEATURES)

    examples = build_examples(
        docs, sample_by_hash(clean_labels(labels), max_examples, seed)
    )
    table = (
        examples.withColumn(
            "text", _map_document_vectors(to_list_array, contexts, "array<float>")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = (
        table["text"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    targets = table["label"].to_numpy()

    rng = np.random.default_rng(seed)
    is_calibration = rng.permutation(len(targets)) < int(
        CALIBRATION_FRACTION * len(targets)
    )
    weights = _train(vectors[~is_calibration], targets[~is_calibration], rng)
    return QualityModel(
        contexts,
        weights,
        fit_temperature(
            _forward(weights, vectors[is_calibration])[1], targets[is_calibration]
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, based only on the full text. Null text is treated as empty."""
    return docs.withColumn("score", model.score())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged and including duplicates."""
    return docs.filter(model.score() >= lit(min_score))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 unless both classes are present.

    Targets are smoothed as in Platt (1999); otherwise perfectly classified examples would drive it to zero.
    """
    n_positive = targets.sum()
    n_negative = len(targets) - targets.sum()
    if not (n_positive and n_negative):
        return 1.0
    smoothed = np.where(
        targets, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - smoothed * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=loss))


def _map_document_vectors(
    func: Callable[[np.ndarray], pa.Array], contexts: np.ndarray, result_type: str
) -> Column:
    """Return a column that applies ``func`` to the pooled vector of each row's text."""
    return make_text_udf(
        lambda texts: func(embed_documents(texts, contexts)),
        lambda data: func(embed_long_document(data, contexts)),
        result_type,
    )("text")


def _forward(weights: Weights, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(vectors @ weights["hidden"] + weights["hidden_bias"])
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def _train(
    vectors: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Weights:
    """Fit on standardised vectors, and fold the standardisation into the first layer."""
    weights = {
        "hidden": rng.normal(0, 0.3 * N_FEATURES**-0.5, (N_FEATURES, N_HIDDEN)),
        "hidden_bias": np.zeros(N_HIDDEN),
        "output": np.zeros(N_HIDDEN),
        "output_bias": np.array(
            [log_odds(targets.sum(), len(targets) - targets.sum())]
        ),
    }
    if len(np.unique(targets)) < 2:
        return weights
    mean = vectors.mean(axis=0)
    std = vectors.std(axis=0) + 0.01
    standardised = (vectors - mean) / std
    optimiser = Adam(weights, decay=0.01)
    for step in range(N_STEPS):
        batch = rng.integers(len(targets), size=BATCH_SIZE)
        hidden, logits = _forward(weights, standardised[batch])
        logit_grad = (sigmoid(logits) - targets[batch]) / BATCH_SIZE
        hidden_grad = np.outer(logit_grad, weights["output"]) * (1 - hidden**2)
        gradients = {
            "hidden": standardised[batch].T @ hidden_grad,
            "hidden_bias": hidden_grad.sum(axis=0),
            "output": logit_grad @ hidden,
            "output_bias": logit_grad.sum(),
        }
        optimiser.step(gradients, rate=0.01 * (1 - step / N_STEPS))
    scaled_weights = weights["hidden"] / std[:, None]
    return weights | {
        "hidden": scaled_weights,
        "hidden_bias": weights["hidden_bias"] - mean @ scaled_weights,
    }
