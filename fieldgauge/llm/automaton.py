"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state represents a context. It has an arc for every word observed after that context, and a failure (backoff) arc
to the context with its oldest word dropped. The root is the empty context and has an arc for every word, including
out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ROOT_STATE = 0

# Tokens are split into parallel lanes so that each traversal step is a single vectorized NumPy operation.
LANE_TOKENS = 128


@dataclass(frozen=True)
class DirichletSmoothing:
    """Dirichlet smoothing: ``P(w | h) = (c(h w) + m P(w | shorter h)) / (c(h) + m)``.

    The prior mass ``m = strength * c(h) ** growth`` grows with the context count, as does the number of distinct words
    following the context. The base distribution is uniform over the known words plus one unknown word.
    """

    strength: float = 4.0
    growth: float = 0.75

    def mass(self, context_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(context_counts, 1) ** self.growth


class NGrams(NamedTuple):
    """Distinct n-grams of a single order. ``prefix`` drops an n-gram's last word and ``suffix`` drops its first.

    Both are indices into the (n-1)-grams. For unigrams they are 0, the index of the empty n-gram.
    """

    prefix: np.ndarray
    suffix: np.ndarray
    word: np.ndarray
    count: np.ndarray
    is_state: np.ndarray


class NGramAutomaton(NamedTuple):
    """An n-gram automaton with log10 probability weights. Arcs are sorted by label, ``state * n_words + word``."""

    n_words: int
    depth: int
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def of(
        cls,
        ngrams_by_order: Sequence[NGrams],
        n_training: int,
        n_known: int,
        smoothing: DirichletSmoothing,
    ) -> NGramAutomaton:
        """Compile an automaton from n-grams of increasing order, each order sorted by prefix and word.

        ``n_training`` is the number of training tokens and ``n_known`` is the training vocabulary size.
        """
        n_words = len(ngrams_by_order[0].word)
        n_states = 1
        arcs = []
        failure_arcs = [(np.zeros(1), np.full(1, ROOT_STATE))]
        # For each (n-1)-gram: its count, its probability, and the state of its longest suffix that has a state.
        counts = np.full(1, n_training)
        probs = np.full(1, 1 / (n_known + 1))
        states = np.full(1, ROOT_STATE)
        for ngrams in ngrams_by_order:
            prior_mass = smoothing.mass(counts)
            probs = (
                ngrams.count + prior_mass[ngrams.prefix] * probs[ngrams.suffix]
            ) / (counts + prior_mass)[ngrams.prefix]
            source_states = states[ngrams.prefix]
            states = states[ngrams.suffix]
            counts = ngrams.count

            new_state_indices = np.flatnonzero(ngrams.is_state)
            prior_mass = smoothing.mass(counts[new_state_indices])
            failure_arcs.append(
                (
                    np.log10(prior_mass / (counts[new_state_indices] + prior_mass)),
                    states[new_state_indices],
                )
            )
            states[new_state_indices] = n_states + np.arange(len(new_state_indices))
            n_states += len(new_state_indices)

            arc_indices = np.flatnonzero((counts > 0) | (source_states == ROOT_STATE))
            arcs.append(
                (
                    source_states[arc_indices] * n_words + ngrams.word[arc_indices],
                    np.log10(probs[arc_indices]),
                    states[arc_indices],
                )
            )
        return cls(
            n_words,
            len(ngrams_by_order) - 1,
            *map(np.concatenate, (*zip(*arcs), *zip(*failure_arcs))),
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token after the first ``depth``, which only provide context.

        A state depends on at most ``depth`` tokens, so each lane recovers its initial state by replaying the end of
        the previous lane.
        """
        lane_starts = np.arange(0, len(tokens) - self.depth, LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        log_probs = np.empty((self.depth + LANE_TOKENS, len(lane_starts)))
        for position in range(len(log_probs)):
            states, log_probs[position] = self.step(
                states, tokens.take(lane_starts + position, mode="clip")
            )
        return log_probs[self.depth :].T.ravel()[: len(tokens) - self.depth]

    def step(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs from each state until an arc matches its word; return the target states and weights."""
        # The root's arcs are stored first, so at the root a word ID is also its arc index.
        arc_indices = word_ids.copy()
        weights = np.zeros(len(word_ids))
        active_lanes = np.flatnonzero(states != ROOT_STATE)
        states = states[active_lanes]
        while len(active_lanes):
            labels = states * self.n_words + word_ids[active_lanes]
            candidates = np.searchsorted(self.labels, labels, "right") - 1
            is_match = self.labels[candidates] == labels
            arc_indices[active_lanes[is_match]] = candidates[is_match]
            active_lanes = active_lanes[~is_match]
            states = states[~is_match]
            weights[active_lanes] += self.failure_weights[states]
            states = self.failure_targets[states]
            active_lanes = active_lanes[states != ROOT_STATE]
            states = states[states != ROOT_STATE]
        return self.targets[arc_indices], weights + self.weights[arc_indices]
