"""Toxicity classifier: a recurrent network over word and character n-gram embeddings, run on sliding windows.

Each window contributes a non-negative score, and a document's logit sums the top-k window scores. As a result,
scattered insults accumulate, a short insult is not diluted by a long document, and length alone is not a signal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from fieldgauge.llm.arrays import (
    map_text_slices,
    lists,
    sizes_to_offsets,
    segment_sums,
    make_text_udf,
)
from fieldgauge.llm.recurrent import backward, forward, init_weights
from fieldgauge.llm.training import (
    Adam,
    Weights,
    clean_labels,
    sample_by_hash,
    build_examples,
    log_odds,
    sigmoid,
)
from fieldgauge.llm.windows import (
    N_SLOTS,
    WindowedTexts,
    WordFeatures,
    read,
    tokenize_in_slices,
    split_long_text,
    extract_window_texts,
)
from fieldgauge.session import checkpoint

EMBEDDING_DIM = 4
N_HIDDEN = 8
TOP_K_WINDOWS = 3

N_EPOCHS = 4
# Freeze the embeddings at first. Otherwise they memorise the examples before the network learns to aggregate them.
N_FROZEN_EMBEDDING_EPOCHS = 2
STEPS_PER_EPOCH = 100
BATCH_SIZE = 32
NETWORK_RATE = 0.02
VECTOR_RATE = 0.3
WEIGHT_DECAY = 0.05
MAX_GRADIENT_NORM = 0.5
# Probability that a text is labelled toxic regardless of its content. Without it, the model overfits to such texts.
LABEL_NOISE_RATE = 0.05

_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed word and character n-gram embeddings plus the network weights: 17 MB regardless of corpus size."""

    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    weights: Weights

    def probabilities(self, texts: pa.Array) -> pa.Array:
        logits, _ = self.judge(read(texts))
        return pa.array(sigmoid(logits.astype(np.float64)))

    def long_probability(self, data: np.ndarray) -> pa.Array:
        logits = np.concatenate(
            [self.window_logits(read(chunk)) for chunk in split_long_text(data)]
        )
        top_logits = np.sort(logits)[::-1][None, :TOP_K_WINDOWS]
        return pa.array(
            sigmoid(self.document_logits(top_logits, np.True_).astype(np.float64))
        )

    def judge(self, windowed: WindowedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows and return each text's logit and the indices of its top-k windows."""
        logits = self.window_logits(windowed)
        top_windows = windowed.worst_windows(logits, TOP_K_WINDOWS)
        return self.document_logits(logits[top_windows], top_windows >= 0), top_windows

    def window_logits(self, windowed: WindowedTexts) -> np.ndarray:
        embeddings = self.vectors(windowed.spelling)
        logits = np.empty(len(windowed.windows), np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            word_ids = windowed.windows[batch].T
            logits[batch] = forward(
                self.weights, embeddings.take(word_ids, axis=0), word_ids >= 0
            ).logits
        return logits

    def document_logits(
        self, window_logits: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        return self.weights["document_bias"] + (
            np.logaddexp(0, window_logits) * mask
        ).sum(axis=1)

    def vectors(self, features: WordFeatures) -> np.ndarray:
        """Concatenate each word's embedding with the scaled sum of its n-gram embeddings; append a zero padding row."""
        embeddings = np.zeros(
            (len(features.word_slots) + 1, 2 * EMBEDDING_DIM), np.float32
        )
        if len(features.word_slots):
            gram_sums = np.add.reduceat(
                self.gram_vectors.take(features.gram_slots, axis=0),
                features.gram_offsets[:-1],
            )
            embeddings[:-1, :EMBEDDING_DIM] = self.word_vectors.take(
                features.word_slots, axis=0
            )
            embeddings[:-1, EMBEDDING_DIM:] = (
                gram_sums / np.sqrt(np.diff(features.gram_offsets))[:, None]
            )
        return embeddings


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 3000,
    windows_per_text: int = 32,
    max_bytes_per_class: int = 16 * 1024 * 1024,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model from ``labels`` (doc_id, label).

    Up to ``max_per_class`` documents per class are sampled by a hash of their id, regardless of length. Executors
    count features over the full texts and use those counts to select each text's ``windows_per_text`` highest-scoring
    windows. Only these windows are collected to the driver for training, for as many sampled documents as it takes to
    reach ``max_bytes_per_class``. Labels that are null, conflicting or match no document are ignored. Unless both
    classes have examples, the model predicts the smoothed positive rate for every text.
    """
    valid_labels = checkpoint(
        clean_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    clean_df, toxic_df = (
        sample_by_hash(valid_labels.filter(col("label") == label), max_per_class, seed)
        for label in (0, 1)
    )
    examples = checkpoint(build_examples(docs, clean_df.union(toxic_df)))
    priors = _FeaturePriors.of(examples, windows_per_text)

    excerpt = make_text_udf(priors.excerpts, priors.long_excerpt, "array<string>")(
        "text"
    )
    class_window = Window.partitionBy("label").orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    )
    preceding_bytes = F.sum(octet_length(array_join("excerpt", ""))).over(
        class_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    excerpts = examples.select("doc_id", "label", excerpt.alias("excerpt")).withColumn(
        "before", zeroifnull(preceding_bytes)
    )
    table = (
        excerpts.filter(col("before") < max_bytes_per_class).toArrow().sort_by("doc_id")
    )
    model = _train(
        table["excerpt"].combine_chunks(),
        table["label"].to_numpy(),
        priors,
        np.random.default_rng(seed),
    )
    # Training batches are class-balanced, so correct the bias for the actual class prior.
    model.weights["document_bias"] += log_odds(
        *valid_labels.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, based only on the full text. Null text is scored as empty."""
    return docs.withColumn(
        "score",
        make_text_udf(model.probabilities, model.long_probability, "double")("text"),
    )


def _train(
    excerpts: pa.Array,
    targets: np.ndarray,
    priors: _FeaturePriors,
    rng: np.random.Generator,
) -> ToxicityModel:
    weights = init_weights(2 * EMBEDDING_DIM, N_HIDDEN, rng) | {
        "document_bias": np.zeros(1, np.float32)
    }
    model = ToxicityModel(*np.zeros((2, N_SLOTS, EMBEDDING_DIM), np.float32), weights)
    if len(np.unique(targets)) < 2:
        # Force every window's contribution to zero.
        weights["output_bias"][:] = -np.inf
        return model
    # Cancel out the contribution that windows make before any training.
    weights["document_bias"][:] = -TOP_K_WINDOWS * np.log(2)
    model.word_vectors[:, 0], model.gram_vectors[:, 0] = (
        priors.of_words,
        priors.of_grams,
    )
    windowed = tokenize_in_slices(excerpts.flatten())._replace(
        text_offsets=sizes_to_offsets(excerpts.value_lengths().to_numpy())
    )
    return min(_train_epochs(model, windowed, targets, rng), key=itemgetter(0))[1]


def _train_epochs(
    model: ToxicityModel,
    windowed: WindowedTexts,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[tuple[float, ToxicityModel]]:
    """Yield the document-level loss and a snapshot of the model after each epoch.

    Labels are per document, so each epoch trains on every document's top-k windows as of the start of that epoch.
    """
    initial_scores = (
        model.vectors(windowed.spelling).sum(axis=1)[windowed.windows].max(axis=1)
    )
    top_windows = windowed.worst_windows(initial_scores, TOP_K_WINDOWS)
    clean_indices, toxic_indices = (
        np.flatnonzero(targets == label) for label in (0, 1)
    )
    optimiser = Adam(model.weights, WEIGHT_DECAY)
    for epoch in range(N_EPOCHS):
        embedding_lr = 0.0 if epoch < N_FROZEN_EMBEDDING_EPOCHS else VECTOR_RATE
        for _ in range(STEPS_PER_EPOCH):
            batch = np.concatenate(
                [
                    rng.choice(indices, BATCH_SIZE // 2)
                    for indices in (clean_indices, toxic_indices)
                ]
            )
            lr_scale = 1 - optimiser.n_steps / (N_EPOCHS * STEPS_PER_EPOCH)
            gradients = _train_step(
                model,
                windowed,
                top_windows[batch],
                targets[batch],
                embedding_lr * lr_scale,
            )
            optimiser.step(gradients, NETWORK_RATE * lr_scale)
        logits, top_windows = model.judge(windowed)
        toxic_loss = -np.log(_apply_label_noise(sigmoid(logits[toxic_indices])))
        yield np.logaddexp(
            0, logits[clean_indices]
        ).mean() + toxic_loss.mean(), deepcopy(model)


def _apply_label_noise(probs: np.ndarray) -> np.ndarray:
    return probs + LABEL_NOISE_RATE * (1 - probs)


def _train_step(
    model: ToxicityModel,
    windowed: WindowedTexts,
    top_windows: np.ndarray,
    targets: np.ndarray,
    lr: float,
) -> Weights:
    """Apply an in-place SGD update to the batch's embeddings and return the network's clipped gradients."""
    windows = windowed.windows[top_windows.ravel()].T
    mask = windows >= 0
    word_ids, inverse = np.unique(windows[mask], return_inverse=True)
    features = windowed.spelling.take(word_ids)
    sequences = np.zeros((*windows.shape, 2 * EMBEDDING_DIM), np.float32)
    sequences[mask] = model.vectors(features)[inverse]
    trace = forward(model.weights, sequences, mask, for_training=True)

    window_logits = trace.logits.reshape(top_windows.shape)
    probs = sigmoid(model.document_logits(window_logits, top_windows >= 0))
    doc_grads = (
        probs * (1 - targets / _apply_label_noise(probs)) / len(targets)
    ).astype(np.float32)
    window_grads = doc_grads[:, None] * sigmoid(window_logits) * (top_windows >= 0)
    gradients, input_grads = backward(model.weights, trace, window_grads.ravel())
    gradients["document_bias"] = doc_grads.sum()
    norm = np.sqrt(
        sum(
            np.square(gradient).sum() for gradient in (input_grads, *gradients.values())
        )
    )
    clip_scale = MAX_GRADIENT_NORM / max(norm, MAX_GRADIENT_NORM)

    updates = (
        -lr
        * clip_scale
        * np.stack(
            [
                np.bincount(inverse, dim_grads, len(word_ids))
                for dim_grads in input_grads[mask].T
            ],
            axis=1,
        )
    )
    n_grams = np.diff(features.gram_offsets)
    gram_updates = np.repeat(
        updates[:, EMBEDDING_DIM:] / np.sqrt(n_grams)[:, None], n_grams, axis=0
    )
    np.add.at(model.word_vectors, features.word_slots, updates[:, :EMBEDDING_DIM])
    np.add.at(model.gram_vectors, features.gram_slots, gram_updates)
    return {name: clip_scale * gradient for name, gradient in gradients.items()}


@dataclass(frozen=True)
class _FeaturePriors:
    """Count-based toxicity scores per word and n-gram hash slot, used to initialise one dimension of each embedding.

    With zero initialisation, gradient descent would need far more examples to find the few predictive words in long
    documents. The stem of an insult also occurs in the occasional harmless word, so each n-gram gets a second score
    from the documents that contain it in several distinct words.
    """

    of_words: np.ndarray
    of_grams: np.ndarray
    n_windows: int

    @classmethod
    def of(cls, examples: DataFrame, n_windows: int) -> _FeaturePriors:
        partial_counts = examples.mapInArrow(
            _count_features, "feature long, n_clean int, n_toxic int"
        )
        feature_ids, *totals = (
            partial_counts.groupBy("feature")
            .sum("n_clean", "n_toxic")
            .toArrow()
            .columns
        )
        counts = np.zeros((2, 3 * N_SLOTS), np.float32)
        counts[:, feature_ids.to_numpy()] = [column.to_numpy() for column in totals]
        word_priors, gram_priors, repeat_priors = (
            _estimate_toxicity_prior(*block) for block in np.split(counts, 3, axis=1)
        )
        return cls(
            word_priors.astype(np.float32),
            np.maximum(gram_priors, repeat_priors).astype(np.float32),
            n_windows,
        )

    def excerpts(self, texts: pa.Array) -> pa.ListArray:
        """Return the highest-scoring windows of each text."""
        windowed = read(texts)
        return extract_window_texts(
            texts, windowed.worst_windows(self._suspicion(windowed), self.n_windows)
        )

    def long_excerpt(self, data: np.ndarray) -> pa.ListArray:
        top_excerpts = pa.array([], pa.string())
        for chunk in split_long_text(data):
            candidates = pa.concat_arrays(
                [top_excerpts, self.excerpts(chunk).flatten()]
            )
            top_excerpts = candidates.take(
                np.sort(
                    np.argsort(-self._suspicion(read(candidates)), stable=True)[
                        : self.n_windows
                    ]
                )
            )
        return lists(top_excerpts, [0, len(top_excerpts)])

    def _suspicion(self, windowed: WindowedTexts) -> np.ndarray:
        """Return the maximum word score in each window."""
        word_slots, gram_slots, gram_offsets = windowed.spelling
        gram_scores = segment_sums(self.of_grams[gram_slots], gram_offsets) / np.sqrt(
            np.diff(gram_offsets)
        )
        return np.append(self.of_words[word_slots] + gram_scores, 0)[
            windowed.windows
        ].max(axis=1)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the per-class document frequency of each feature within one partition."""

    def extract_long_text_features(data: np.ndarray) -> list[np.ndarray]:
        return [
            reduce(
                np.union1d,
                (
                    ids
                    for chunk in split_long_text(data)
                    for ids in _extract_features(chunk)
                ),
            )
        ]

    counts = np.zeros((2, 3 * N_SLOTS), np.int32)
    for batch in batches:
        doc_features = chain.from_iterable(
            map_text_slices(
                batch["text"], _extract_features, extract_long_text_features
            )
        )
        for label, feature_ids in zip(batch["label"].to_pylist(), doc_features):
            counts[label, feature_ids] += 1
    seen_ids = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen_ids, *counts[:, seen_ids]], ["feature", "n_clean", "n_toxic"]
    )


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's feature ids: its words, then their n-grams, then the n-grams shared by several words."""
    windowed = read(texts)
    for start, end in pairwise(windowed.text_offsets):
        windows = windowed.windows[start:end]
        features = windowed.spelling.take(np.unique(windows[windows >= 0]))
        grams, gram_counts = np.unique(features.gram_slots, return_counts=True)
        yield np.concatenate(
            [features.word_slots, N_SLOTS + grams, 2 * N_SLOTS + grams[gram_counts > 1]]
        )


def _estimate_toxicity_prior(n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
    """Estimate the probability that each feature indicates label 1, from its per-class document frequencies.

    Assumes that one feature in a thousand does, and that clean documents then make up a tenth of their usual share of
    its occurrences.
    """
    toxic_share = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    logits = (
        n_toxic * np.log((1 - (1 - toxic_share) / 10) / toxic_share)
        - n_clean * np.log(10)
        - np.log(1000)
    )
    return np.where(n_toxic > 0, sigmoid(logits), 0)
