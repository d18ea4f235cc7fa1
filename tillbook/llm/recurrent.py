"""NumPy implementation of a bidirectional GRU with attention pooling, including training.

Inputs have shape (steps, batch, features). Internally, the batch is the last axis, which keeps each
gate contiguous, and the two directions are stacked so that one call advances both.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights for `hidden_dim` units per direction. Gate order is update, reset, new."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_dim, input_dim),
        "recurrent": sample_normal(2, 3 * hidden_dim, hidden_dim) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_dim, 1), np.float32),
        "attention": sample_normal(2 * hidden_dim),
        "output": sample_normal(2 * hidden_dim),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Run the forward pass and return each sequence's logit and a backpropagation function.

    That function maps the loss gradient with respect to the logits to the weight and input gradients.
    """
    steps, batch_size, _ = inputs.shape
    hidden_dim = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, hidden_dim, batch_size), inputs.dtype)
    cache = []
    for step in range(steps):
        input_proj = weights["input"] @ bidir_inputs[step].mT
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, :-hidden_dim] + hidden_proj[:, :-hidden_dim])
        candidate = np.tanh(
            input_proj[:, -hidden_dim:]
            + gates[:, hidden_dim:] * hidden_proj[:, -hidden_dim:]
        )
        np.add(
            states[step],
            gates[:, :hidden_dim] * (candidate - states[step]),
            out=states[step + 1],
        )
        cache.append((gates, candidate, hidden_proj))

    context = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = weights["attention"] @ context
    step_logits = weights["output"] @ context
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    pooled = (attn_weights * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = grad_logits * attn_weights
        grad_attn_scores = grad_step_logits * (step_logits - pooled)
        grad_context = weights["output"][:, None] * grad_step_logits[:, None]
        grad_context += weights["attention"][:, None] * grad_attn_scores[:, None]
        grad_states = np.stack(
            [grad_context[:, :hidden_dim], grad_context[::-1, hidden_dim:]], axis=1
        )

        grad_input_proj = np.empty((steps, 2, 3 * hidden_dim, batch_size), inputs.dtype)
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_state = 0
        for step in reversed(range(steps)):
            gates, candidate, hidden_proj = cache[step]
            update = gates[:, :hidden_dim]
            reset = gates[:, hidden_dim:]
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_gates = [
                grad_state * (candidate - states[step]),
                grad_candidate * hidden_proj[:, -hidden_dim:],
            ]
            grad_gates = np.concatenate(grad_gates, axis=1) * gates * (1 - gates)
            grad_input_proj[step] = np.concatenate([grad_gates, grad_candidate], axis=1)
            grad_hidden_proj[step] = np.concatenate(
                [grad_gates, grad_candidate * reset], axis=1
            )
            grad_state = (
                grad_state * (1 - update)
                + weights["recurrent"].mT @ grad_hidden_proj[step]
            )

        grad_inputs = grad_input_proj.mT @ weights["input"]
        gradients = {
            "input": (grad_input_proj @ bidir_inputs).sum(axis=0),
            "recurrent": (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sfn,sn->f", context, grad_attn_scores),
            "output": np.einsum("sfn,sn->f", context, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


class Adam:
    """Adam optimiser (Kingma and Ba, 2015)."""

    def __init__(self):
        self._steps = 0
        self._means = defaultdict(float)
        self._squares = defaultdict(float)

    def step(self, weights: Weights, gradients: Weights, learning_rate: float) -> None:
        """Update in place each entry of `weights` that has a gradient."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-8
            weights[name] -= (
                learning_rate / (1 - 0.9**self._steps) * self._means[name] / rms
            )
