"""Gated attention pooling over bags of feature vectors (Ilse, Tomczak and Welling, 2018).

h = tanh(x E + e)                                   instance embedding
a = softmax over the bag of (tanh(h V) * sigmoid(h U)) w
p = sigmoid((sum of a h) c + b)
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lapcast.llm import batches

Weights = dict[str, np.ndarray]

_HIDDEN, _GATES = 32, 16
_BATCH_SIZE = 64
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.002


class ForwardOutput(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the rest are per bag."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights such that every bag has probability 0.5."""
    gate_shape = _HIDDEN, _GATES
    shapes = {
        "E": (n_features, _HIDDEN),
        "V": gate_shape,
        "U": gate_shape,
        "w": (_GATES,),
    }
    weights = {
        name: rng.normal(0, 0.3 / shape[0] ** 0.5, shape)
        for name, shape in shapes.items()
    }
    return weights | {"e": np.zeros(_HIDDEN), "c": np.zeros(_HIDDEN), "b": np.zeros(1)}


def forward(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> ForwardOutput:
    """Encode instances, pool them with attention and score each bag. Bags must be non-empty."""
    starts = offsets[:-1]
    bag_idx = batches.offsets_to_row_indices(offsets)
    hidden = np.tanh(features @ weights["E"] + weights["e"])
    content = np.tanh(hidden @ weights["V"])
    gate = _sigmoid(hidden @ weights["U"])
    logits = (content * gate) @ weights["w"]
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_idx])
    attention /= np.add.reduceat(attention, starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * hidden, starts)
    probability = _sigmoid(pooled @ weights["c"] + weights["b"])
    return ForwardOutput(hidden, content, gate, attention, pooled, probability)


def compute_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    hidden, content, gate, attention, pooled, probability = forward(
        weights, features, offsets
    )
    bag_idx = batches.offsets_to_row_indices(offsets)
    error = (probability - labels) / len(labels)
    weighted_error = error[bag_idx] * attention
    grad_logits = weighted_error * ((hidden - pooled[bag_idx]) @ weights["c"])
    grad_product = np.outer(grad_logits, weights["w"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_hidden = np.outer(weighted_error, weights["c"])
    grad_hidden += grad_content @ weights["V"].T + grad_gate @ weights["U"].T
    grad_preactivation = grad_hidden * (1 - hidden**2)
    return {
        "E": features.T @ grad_preactivation,
        "e": grad_preactivation.sum(0),
        "V": hidden.T @ grad_content,
        "U": hidden.T @ grad_gate,
        "w": grad_logits @ (content * gate),
        "c": error @ pooled,
        "b": error.sum(keepdims=True),
    }


def train(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    seed: int,
) -> Weights:
    """Fit the weights to the bag labels using Adam, decaying the learning rate to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], rng)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    sizes = np.diff(offsets)
    for step in range(1, n_steps + 1 if len(labels) else 0):
        bags = rng.integers(len(labels), size=_BATCH_SIZE)
        instances = features[batches.concat_ranges(offsets[bags], sizes[bags])].astype(
            np.float64
        )
        grads = compute_gradients(
            weights, instances, batches.sizes_to_offsets(sizes[bags]), labels[bags]
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            grad = grad + _WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] -= (
                lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
