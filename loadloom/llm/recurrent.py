"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (position, direction, unit, window), so each time step works on long rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Intermediate values from the forward pass that are needed for backpropagation."""

    inputs: np.ndarray
    present: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise small random weights. Cell rows are ordered update gate, reset gate, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape).astype(np.float32)

    return {
        "from_input": sample_normal(2, 3 * units, input_size),
        "from_state": sample_normal(2, 3 * units, units),
        "cell_bias": np.zeros((2, 3 * units, 1), np.float32),
        "query": sample_normal(2 * units),
        "readout": sample_normal(2 * units),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ForwardCache]:
    """Run the forward pass and return each window's logit and the cache for ``backward``.

    ``inputs`` has shape (position, feature, window). ``mask`` has shape (position, window) and is
    false for padding, which leaves the hidden state unchanged and is excluded from attention.
    """
    seq_len, _, num_windows = inputs.shape
    units = weights["from_state"].shape[-1]
    inputs = np.stack([inputs, inputs[::-1]], axis=1)
    step_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    states = np.zeros((seq_len + 1, 2, units, num_windows), inputs.dtype)
    gates = []
    for t in range(seq_len):
        input_proj = weights["from_input"] @ inputs[t] + weights["cell_bias"]
        state_proj = weights["from_state"] @ states[t]
        gate_values = sigmoid(input_proj[:, : 2 * units] + state_proj[:, : 2 * units])
        update = gate_values[:, :units]
        reset = gate_values[:, units:]
        state_term = state_proj[:, 2 * units :]
        candidate = np.tanh(input_proj[:, 2 * units :] + reset * state_term)
        states[t + 1] = states[t] + step_mask[t] * update * (candidate - states[t])
        gates.append((update, reset, state_term, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["query"] @ outputs, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("puw,pw->uw", outputs, attention)
    logits = weights["readout"] @ pooled + weights["bias"]
    return logits, ForwardCache(
        inputs, step_mask, states, gates, outputs, attention, pooled
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients for the weights and inputs."""
    seq_len = len(cache.gates)
    units = cache.states.shape[2]
    d_pooled = weights["readout"][:, None] * d_logits
    d_attention = np.einsum("puw,uw->pw", cache.outputs, d_pooled)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_outputs = (
        cache.attention[:, None] * d_pooled
        + d_scores[:, None] * weights["query"][:, None]
    )
    d_states = np.stack([d_outputs[:, :units], d_outputs[::-1, units:]], axis=1)

    d_input_proj = np.empty((seq_len, 2, 3 * units, len(d_logits)), d_states.dtype)
    d_state_proj = np.empty_like(d_input_proj)
    d_state_next = np.zeros_like(d_states[0])
    for t in reversed(range(seq_len)):
        update, reset, state_term, candidate = cache.gates[t]
        d_state = d_state_next + d_states[t]
        d_step = d_state * cache.present[t] * update
        d_candidate = d_step * (1 - candidate**2)
        d_update = d_step * (1 - update) * (candidate - cache.states[t])
        d_reset = d_candidate * state_term * reset * (1 - reset)
        d_input_proj[t] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_state_proj[t] = np.concatenate(
            [d_update, d_reset, d_candidate * reset], axis=1
        )
        d_state_next = (
            d_state - d_step + weights["from_state"].swapaxes(1, 2) @ d_state_proj[t]
        )

    d_inputs = weights["from_input"].swapaxes(1, 2) @ d_input_proj
    gradients = {
        "from_input": (d_input_proj @ cache.inputs.swapaxes(2, 3)).sum(axis=0),
        "from_state": (d_state_proj @ cache.states[:-1].swapaxes(2, 3)).sum(axis=0),
        "cell_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "query": np.einsum("puw,pw->u", cache.outputs, d_scores),
        "readout": cache.pooled @ d_logits,
        "bias": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser that updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimisation step with learning rate ``lr``."""
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            self._weights[name] -= (
                lr * bias_correction * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
            )
