"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (step, sequence, feature), with a (step, sequence) mask that is true for non-padding steps. The two
directions are stacked on a leading axis and computed together, the second over the reversed steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fieldgauge.llm.training import Weights, sigmoid


class ForwardCache(NamedTuple):
    """Activations and outputs of a forward pass. Feature arrays have the sequence dimension on their last axis."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights. Rows of the first three arrays are ordered: reset gate, update gate, candidate state."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": np.zeros(2 * n_hidden),
        "output": np.zeros(2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights,
    sequences: np.ndarray,
    mask: np.ndarray,
    for_training: bool = False,
) -> ForwardCache:
    """Run the forward pass. Padding is fed to the GRU but masked from attention, unless a sequence is all padding."""
    n_steps, n_sequences, _ = sequences.shape
    n_hidden = weights["recurrent"].shape[2]
    inputs = np.stack([sequences, sequences[::-1]], axis=1).swapaxes(2, 3)
    state = np.zeros((2, n_hidden, n_sequences), sequences.dtype)
    states = np.empty((n_steps, 2 * n_hidden, n_sequences), sequences.dtype)
    steps = []
    for step in range(n_steps):
        input_proj = weights["input"] @ inputs[step] + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        candidate = np.tanh(
            input_proj[:, 2 * n_hidden :]
            + gates[:, :n_hidden] * hidden_proj[:, 2 * n_hidden :]
        )
        if for_training:
            steps.append((state, gates, hidden_proj[:, 2 * n_hidden :], candidate))
        state = candidate + gates[:, n_hidden:] * (state - candidate)
        states[step, :n_hidden], states[-1 - step, n_hidden:] = state

    scores = np.where(mask, weights["attention"] @ states, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("ts,tfs->fs", attention, states)
    return ForwardCache(
        inputs,
        steps,
        states,
        attention,
        pooled,
        weights["output"] @ pooled + weights["output_bias"],
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the loss gradient from the logits and return the weight and input sequence gradients."""
    n_hidden = weights["recurrent"].shape[2]
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    d_values = cache.attention * d_logits
    d_scores = d_values * (
        weights["output"] @ cache.states - weights["output"] @ cache.pooled
    )
    d_states = (
        d_values[:, None] * weights["output"][:, None]
        + d_scores[:, None] * weights["attention"][:, None]
    )
    gradients["output"] += cache.pooled @ d_logits
    gradients["output_bias"] += d_logits.sum()
    gradients["attention"] += np.einsum("ts,tfs->f", d_scores, cache.states)

    d_inputs, d_state = np.empty_like(cache.inputs), 0
    for step, (prev_state, gates, hidden_proj, candidate) in reversed(
        list(enumerate(cache.steps))
    ):
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:]
        d_state = d_state + np.stack(
            [d_states[step, :n_hidden], d_states[-1 - step, n_hidden:]]
        )
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = np.concatenate(
            [d_candidate * hidden_proj, d_state * (prev_state - candidate)], axis=1
        )
        d_gates *= gates * (1 - gates)
        d_input_proj = np.concatenate([d_gates, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ cache.inputs[step].mT
        gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        d_inputs[step] = weights["input"].mT @ d_input_proj
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
    return gradients, (d_inputs[:, 0] + d_inputs[::-1, 1]).mT
