"""A NumPy implementation of a bidirectional GRU with attention pooling, for fixed-length windows.

Arrays have axes (step, direction, feature, window), so every operation is vectorized over windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, bias: float, rng: np.random.Generator
) -> Weights:
    """Initialize the weights so that every window's logit equals ``bias``."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "bias": np.array([bias]),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def window_logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return one logit per window of ``inputs``, which has axes (step, feature, window)."""
    return _pool(weights, _compute_hidden_states(weights, inputs, None))[0]


def logits_and_backward(
    weights: Weights, inputs: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a backward function that maps logit gradients to weight and input gradients."""
    tape: list[tuple[np.ndarray, ...]] = []
    states = _compute_hidden_states(weights, inputs, tape)
    logits, attention, step_logits = _pool(weights, states)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - (logits - weights["bias"]))
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        gradients["bias"] += d_logits.sum()
        gradients["output"] += np.einsum("tfw,tw->f", states, d_step_logits)
        gradients["attention"] += np.einsum("tfw,tw->f", states, d_scores)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        hidden_size = states.shape[1] // 2
        d_state = 0
        d_inputs = np.zeros_like(inputs)
        for step in reversed(range(len(inputs))):
            step_input, prev_state, update, reset, candidate_state_proj, candidate = (
                tape[step]
            )
            d_state = d_state + np.stack(
                [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            gradients["input"] += d_input_proj @ step_input.swapaxes(1, 2)
            gradients["state"] += d_state_proj @ prev_state.swapaxes(1, 2)
            gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_step_input = weights["input"].swapaxes(1, 2) @ d_input_proj
            d_inputs[step] += d_step_input[0]
            d_inputs[-1 - step] += d_step_input[1]
            d_state = d_state * update + weights["state"].swapaxes(1, 2) @ d_state_proj
        return gradients, d_inputs

    return logits, backward


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, tape: list | None
) -> np.ndarray:
    """Return the hidden states of both directions at each step, concatenated with the forward direction first."""
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["state"].shape[2]
    state = np.zeros((2, hidden_size, n_windows), dtype=inputs.dtype)
    states = np.empty((n_steps, 2 * hidden_size, n_windows), dtype=inputs.dtype)
    for step in range(n_steps):
        step_input = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_input + weights["gate_bias"]
        state_proj = weights["state"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_state_proj = state_proj[:, 2 * hidden_size :]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * candidate_state_proj
        )
        if tape is not None:
            tape.append(
                (step_input, state, update, reset, candidate_state_proj, candidate)
            )
        state = candidate + update * (state - candidate)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _pool(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = weights["attention"] @ states
    step_logits = weights["output"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        (attention * step_logits).sum(axis=0) + weights["bias"],
        attention,
        step_logits,
    )
