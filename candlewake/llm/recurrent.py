"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The gates follow Cho et al. (2014), and the pooling follows Yang et al., "Hierarchical Attention
Networks" (2016). Inputs have shape (steps, features, windows), so every operation is vectorized over
windows. Both directions are computed together, stacked on the leading axis of the gate weights.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
# Takes the loss gradient with respect to the logits. Returns the weight gradients and input gradients.
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. The output bias starts negative so that an empty window scores low."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(hidden_size, 2 * hidden_size),
        "context": sample_normal(hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.full(1, -2, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return one logit per window and the backward function. Padding steps, where `mask` is false, are ignored."""
    (n_steps, _, n_windows), hidden_size = inputs.shape, weights["context"].size
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    bidir_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    states = np.zeros((n_steps + 1, 2, hidden_size, n_windows), inputs.dtype)
    cache = []
    for step in range(n_steps):
        input_proj = weights["input"] @ bidir_inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        reset, update = gates[:, :hidden_size], gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        states[step + 1] = states[step] + bidir_mask[step] * update * (
            candidate - states[step]
        )
        cache.append((reset, update, candidate, hidden_proj[:, :hidden_size]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["attention"] @ outputs)
    attn_scores = np.where(mask, weights["context"] @ keys, inputs.dtype.type(-1e4))
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled_logits = (attn_weights * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attn_weights * d_logits
        d_attn_scores = d_step_logits * (step_logits - pooled_logits)
        d_keys = weights["context"][:, None] * d_attn_scores[:, None] * (1 - keys**2)
        d_outputs = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"].T @ d_keys
        )
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )

        d_input_proj, d_hidden_proj = np.empty(
            (2, n_steps, 2, 3 * hidden_size, n_windows), inputs.dtype
        )
        d_state = np.zeros_like(states[0])
        for step in reversed(range(n_steps)):
            reset, update, candidate, candidate_hidden_proj = cache[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * bidir_mask[step] * update
            d_preactivation = d_candidate * (1 - candidate**2)
            d_gates = d_preactivation * candidate_hidden_proj * reset * (
                1 - reset
            ), d_candidate * (candidate - states[step]) * (1 - update)
            d_input_proj[step] = np.concatenate([d_preactivation, *d_gates], axis=1)
            d_hidden_proj[step] = np.concatenate(
                [d_preactivation * reset, *d_gates], axis=1
            )
            d_state = (
                d_state
                - d_candidate
                + _transpose(weights["recurrent"]) @ d_hidden_proj[step]
            )

        grads = {
            "input": (d_input_proj @ _transpose(bidir_inputs)).sum(axis=0),
            "recurrent": (d_hidden_proj @ _transpose(states[:-1])).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": (d_keys @ _transpose(outputs)).sum(axis=0),
            "context": np.einsum("sw,shw->h", d_attn_scores, keys),
            "output": np.einsum("sw,shw->h", d_step_logits, outputs),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = _transpose(weights["input"]) @ d_input_proj
        return grads, d_inputs[:, 0] + d_inputs[::-1, 1]

    return pooled_logits + weights["output_bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, grads: Weights, rate: float) -> None:
        self._steps += 1
        for name, grad in grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                rate / (1 - 0.9**self._steps) * first_moment / denominator
            )


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)
