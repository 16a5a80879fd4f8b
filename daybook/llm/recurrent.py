"""A bidirectional GRU (Cho et al. 2014) with attention pooling, implemented in NumPy.

Inputs have shape (steps, windows, features). Internally, windows are the last axis, so that each
gate is one contiguous block and both directions are computed in a single batched matrix product.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    def uniform(*shape: int) -> np.ndarray:
        return (rng.uniform(-1, 1, shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": uniform(2, 3 * n_hidden, n_inputs),
        "state": uniform(2, 3 * n_hidden, n_hidden),
        "attention": uniform(2 * n_hidden),
        "output": uniform(2 * n_hidden),
        "bias": np.zeros(1, np.float32),
    }


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the logit of each window. Steps where `mask` is False get zero attention weight."""
    return _attention_pool(weights, _compute_hidden_states(weights, inputs), mask)[0]


def logits_and_backward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a function that backpropagates their gradient to weights and inputs."""
    cache: list[tuple] = []
    states = _compute_hidden_states(weights, inputs, cache)
    window_logits, attention, pooled = _attention_pool(weights, states, mask)
    n_hidden = weights["state"].shape[-1]

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (weights["output"] @ (states - pooled))
        gradients = {
            "input": np.zeros_like(weights["input"]),
            "state": np.zeros_like(weights["state"]),
            "attention": np.einsum("tsw,tw->s", states, d_scores),
            "output": pooled @ d_logits,
            "bias": d_logits.sum(keepdims=True),
        }
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_scores[:, None]
        d_states = np.stack([d_states[:, :n_hidden], d_states[::-1, n_hidden:]], axis=1)

        d_inputs, d_state = np.zeros_like(inputs), 0
        for step in reversed(range(len(cache))):
            step_inputs, prev_state, gates, state_proj, candidate = cache[step]
            update_gate, reset_gate = gates[:, :n_hidden], gates[:, n_hidden:]
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update_gate) * (1 - candidate**2)
            d_gates = np.hstack(
                [d_state * (prev_state - candidate), d_candidate * state_proj]
            )
            d_gates *= gates * (1 - gates)
            d_input_proj, d_state_proj = (
                np.hstack([d_gates, d]) for d in (d_candidate, d_candidate * reset_gate)
            )
            gradients["input"] += d_input_proj @ step_inputs
            gradients["state"] += d_state_proj @ prev_state.mT
            d_forward, d_reverse = d_input_proj.mT @ weights["input"]
            d_inputs[step] += d_forward
            d_inputs[~step] += d_reverse
            d_state = d_state * update_gate + weights["state"].mT @ d_state_proj
        return gradients, d_inputs

    return window_logits, backward


class Adam:
    """The Adam optimizer (Kingma and Ba 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (0 * values, 0 * values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden states of both directions, with shape (steps, 2 * hidden, windows)."""
    n_hidden = weights["state"].shape[-1]
    n_steps, n_windows, _ = inputs.shape
    states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
    for step in range(n_steps):
        step_inputs = inputs[[step, ~step]]
        input_proj = weights["input"] @ step_inputs.mT
        state_proj = weights["state"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + state_proj[:, : 2 * n_hidden])
        candidate = np.tanh(
            input_proj[:, 2 * n_hidden :]
            + gates[:, n_hidden:] * state_proj[:, 2 * n_hidden :]
        )
        if cache is not None:
            cache.append(
                (step_inputs, state, gates, state_proj[:, 2 * n_hidden :], candidate)
            )
        state = candidate + gates[:, :n_hidden] * (state - candidate)
        states[step, :n_hidden], states[~step, n_hidden:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tsw,tw->sw", states, attention)
    return weights["output"] @ pooled + weights["bias"], attention, pooled
