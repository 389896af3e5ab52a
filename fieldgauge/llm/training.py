"""Shared classifier utilities: sampling of labelled examples and basic numerical optimisation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

Weights = dict[str, np.ndarray]


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 label per ``doc_id``, dropping nulls and ids with conflicting labels."""
    binary_labels = labels.select(
        "doc_id", (col("label").cast("int") != 0).cast("int").alias("label")
    ).dropna()
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def sample_by_hash(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Sample up to ``n_rows`` rows deterministically by a hash of ``doc_id``."""
    return df.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(n_rows)


def build_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return (doc_id, label, text) for a bounded sample of labels. Duplicate ids resolve to the minimum text."""
    joined_df = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return joined_df.groupBy("doc_id", "label").agg(
        coalesce(F.min("text"), lit("")).alias("text")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_odds(n_positive: float, n_negative: float) -> float:
    """Return the smoothed log odds of the positive class, or 0 if both counts are zero."""
    return float(np.log((n_positive + 0.5) / (n_negative + 0.5)))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay. Updates ``weights`` in place."""

    def __init__(self, weights: Weights, decay: float = 0.0) -> None:
        self.weights = weights
        self.decay = decay
        self.n_steps = 0
        self.means = {name: np.zeros_like(param) for name, param in weights.items()}
        self.squares = {name: np.zeros_like(param) for name, param in weights.items()}

    def step(self, gradients: Weights, rate: float) -> None:
        self.n_steps += 1
        bias_correction = (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, param in self.weights.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            gradient = gradients[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= rate * (
                bias_correction * first_moment / (np.sqrt(second_moment) + 1e-6)
                + self.decay * param
            )
