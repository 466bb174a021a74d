"""Forward and backward passes for a bidirectional GRU with attention pooling.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014).
A batch of windows is a ``[step, window]`` array of indices into an embedding table. ``PADDING``
indexes the table's last row, which is zero and masked from attention. Both directions are computed
together, on hidden states shaped ``[direction, unit, window]``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = -1

Weights = dict[str, np.ndarray]


class _Step(NamedTuple):
    inputs: np.ndarray
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def initial_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. ``heads`` holds each direction's attention query and readout."""
    shapes = {
        "input": (2, 3 * n_units, n_inputs),
        "recurrent": (2, 3 * n_units, n_units),
        "heads": (2, 2, n_units),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * n_units, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _unroll(
    weights: Weights, embeddings: np.ndarray, windows: np.ndarray
) -> Iterator[_Step]:
    n_units = weights["recurrent"].shape[-1]
    state = np.zeros((2, n_units, windows.shape[1]), embeddings.dtype)
    for row_indices in _stack_bidirectional(windows):
        inputs = embeddings.take(row_indices, axis=0)
        input_proj = weights["input"] @ inputs.swapaxes(1, 2) + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-n_units] + hidden_proj[:, :-n_units])
        update = gates[:, :n_units]
        reset = gates[:, n_units:]
        candidate_hidden_proj = hidden_proj[:, -n_units:]
        candidate = np.tanh(input_proj[:, -n_units:] + reset * candidate_hidden_proj)
        prev_state = state
        state = candidate + update * (state - candidate)
        yield _Step(
            inputs, prev_state, update, reset, candidate_hidden_proj, candidate, state
        )


def _compute_attention(
    head_outputs: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weight and readout value for each position.

    The readout is linear, so pooling its values is equivalent to applying it to the pooled state.
    """
    scores, readout = (head_outputs[:, 0] + head_outputs[::-1, 1]).swapaxes(0, 1)
    scores = np.where(windows == PADDING, -np.inf, scores)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), readout


def compute_window_logits(
    weights: Weights, embeddings: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the positive-class logit for each window. A window must not be all padding."""
    head_outputs = np.stack(
        [
            weights["heads"] @ step.state
            for step in _unroll(weights, embeddings, windows)
        ]
    )
    attention, readout = _compute_attention(head_outputs, windows)
    return (attention * readout).sum(axis=0) + weights["bias"]


def compute_gradients(
    weights: Weights,
    embeddings: np.ndarray,
    windows: np.ndarray,
    labels: np.ndarray,
    leak_prob: float = 0,
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean log loss with respect to the weights and the embeddings.

    A label is modelled as positive with probability ``leak_prob`` regardless of its window.
    """
    cache = _Step(*map(np.stack, zip(*_unroll(weights, embeddings, windows))))
    attention, readout = _compute_attention(weights["heads"] @ cache.state, windows)
    pooled = (attention * readout).sum(axis=0)
    probs = sigmoid(pooled + weights["bias"])
    targets = (
        labels * probs / (probs + leak_prob * (1 - probs)) if leak_prob else labels
    )
    grad_logits = (probs - targets).astype(embeddings.dtype) / len(labels)
    grad_heads = _stack_bidirectional(
        np.stack([attention * (readout - pooled), attention], axis=1) * grad_logits
    )

    candidate_deriv = (1 - cache.update) * (1 - cache.candidate**2)
    update_deriv = (
        (cache.previous - cache.candidate) * cache.update * (1 - cache.update)
    )
    reset_deriv = candidate_deriv * cache.recalled * cache.reset * (1 - cache.reset)
    grad_hidden_proj = np.concatenate(
        [update_deriv, reset_deriv, candidate_deriv * cache.reset], axis=2
    )
    grad_state = weights["heads"].swapaxes(1, 2) @ grad_heads
    grad_prev_state = 0
    for step in reversed(range(len(windows))):
        grad_state[step] += grad_prev_state
        grad_hidden_proj[step] *= np.concatenate([grad_state[step]] * 3, axis=1)
        grad_prev_state = weights["recurrent"].swapaxes(1, 2) @ grad_hidden_proj[step]
        grad_prev_state += grad_state[step] * cache.update[step]
    grad_input_proj = np.concatenate(
        [deriv * grad_state for deriv in (update_deriv, reset_deriv, candidate_deriv)],
        axis=2,
    )

    grad_inputs = (grad_input_proj.swapaxes(2, 3) @ weights["input"]).reshape(
        -1, embeddings.shape[1]
    )
    row_indices = _stack_bidirectional(windows).ravel() % len(embeddings)
    grad_weights = {
        "input": (grad_input_proj @ cache.inputs).sum(axis=0),
        "recurrent": (grad_hidden_proj @ cache.previous.swapaxes(2, 3)).sum(axis=0),
        "heads": (grad_heads @ cache.state.swapaxes(2, 3)).sum(axis=0),
        "gate_bias": grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
        "bias": grad_logits.sum(keepdims=True),
    }
    return grad_weights, sum_by_row(row_indices, grad_inputs, len(embeddings))


def sum_by_row(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add the rows of ``values`` into a zero matrix at ``row_indices``."""
    sums = [np.bincount(row_indices, column, n_rows) for column in values.T]
    return np.column_stack(sums).astype(values.dtype)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, grads: Weights, learning_rates: dict[str, float]) -> None:
        """Apply one gradient update, using a separate learning rate for each weight array."""
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.01 * (grad**2 - self._squares[name])
            direction = self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            self._weights[name] -= learning_rates[name] * bias_correction * direction
