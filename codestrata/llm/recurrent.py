"""A bidirectional GRU with attention pooling that outputs one logit per input window.

Arrays are laid out as (step, feature, window), so that every gate is one contiguous block.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))
_SATURATION_LIMIT = np.float32(30)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Axis 0 of the GRU weights is the direction; gate order is update, reset, candidate."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": scaled_normal(2, 3 * n_hidden, n_inputs),
        "recurrent": scaled_normal(2, 3 * n_hidden, n_hidden) / 2,
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": scaled_normal(2 * n_hidden),
        "output": scaled_normal(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, padding: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return the logit of each window and a backward function that maps logit gradients to weight and input gradients.

    ``padding`` is a (step, window) mask of the padded steps. They leave the hidden state unchanged and are masked out
    of the attention.
    """
    passes = [
        _run_gru_direction(weights, direction, inputs[order], padding[order])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = np.concatenate(
        [hidden[order] for (hidden, _), order in zip(passes, _DIRECTIONS)], axis=1
    )
    scores = np.where(padding, np.float32(-1e9), weights["attention"] @ states)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - pooled)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        (fwd_grads, d_fwd_inputs), (rev_grads, d_rev_inputs) = (
            backward_fn(d_hidden[order])
            for (_, backward_fn), d_hidden, order in zip(
                passes, np.split(d_states, 2, axis=1), _DIRECTIONS
            )
        )
        gradients = {
            name: np.stack([fwd_grads[name], rev_grads[name]]) for name in fwd_grads
        } | {
            "attention": np.einsum("tw,tfw->f", d_scores, states),
            "output": np.einsum("tw,tfw->f", d_step_logits, states),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_fwd_inputs + d_rev_inputs[::-1]

    return pooled + weights["output_bias"], backward


def _run_gru_direction(
    weights: Weights, direction: int, inputs: np.ndarray, padding: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Run the GRU in one direction and return the hidden state after each step and the backward function."""
    w_input = weights["input"][direction]
    w_recurrent = weights["recurrent"][direction]
    n_hidden = w_recurrent.shape[1]
    gates = w_input @ inputs
    gates += weights["gate_bias"][direction]
    update, reset, candidate = np.split(gates, 3, axis=1)
    update += (padding * _SATURATION_LIMIT)[:, None]
    states = np.zeros((len(inputs) + 1, n_hidden, inputs.shape[2]), gates.dtype)
    for step in range(len(inputs)):
        hidden_proj = w_recurrent @ states[step]
        gates[step, : 2 * n_hidden] = sigmoid(
            gates[step, : 2 * n_hidden] + hidden_proj[: 2 * n_hidden]
        )
        np.tanh(
            candidate[step] + reset[step] * hidden_proj[2 * n_hidden :],
            out=candidate[step],
        )
        np.add(
            candidate[step],
            update[step] * (states[step] - candidate[step]),
            out=states[step + 1],
        )

    def backward(d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        prev_states = states[:-1]
        update_deriv = (prev_states - candidate) * update * (1 - update)
        candidate_deriv = (1 - update) * (1 - candidate**2)
        reset_deriv = (
            candidate_deriv
            * (w_recurrent[2 * n_hidden :] @ prev_states)
            * reset
            * (1 - reset)
        )
        d_gates = np.stack([update_deriv, reset_deriv, candidate_deriv], axis=1)
        d_hidden_proj = np.stack(
            [update_deriv, reset_deriv, candidate_deriv * reset], axis=1
        )
        d_state = 0
        for step in reversed(range(len(inputs))):
            d_state = d_state + d_states[step]
            d_gates[step] *= d_state
            d_hidden_proj[step] *= d_state
            d_state = d_state * update[step] + w_recurrent.T @ d_hidden_proj[
                step
            ].reshape(3 * n_hidden, -1)
        d_gates = d_gates.reshape(gates.shape)
        d_hidden_proj = d_hidden_proj.reshape(gates.shape)
        gradients = {
            "input": np.tensordot(d_gates, inputs, ([0, 2], [0, 2])),
            "recurrent": np.tensordot(d_hidden_proj, prev_states, ([0, 2], [0, 2])),
            "gate_bias": d_gates.sum(axis=(0, 2))[:, None],
        }
        return gradients, w_input.T @ d_gates

    return states[1:], backward


class Adam:
    """Adam optimiser. Updates weights in place using moving averages of the gradients and their squares."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
