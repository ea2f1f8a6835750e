"""A bidirectional GRU with attention pooling, including its backward pass.

The GRU cells follow Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays have shape
(step, direction, feature, window), so each time step takes a few operations on contiguous blocks,
vectorised across both directions and all windows.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for ``input_size`` features and ``hidden_size`` units per direction."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (hidden_size, 2 * hidden_size),
        "context": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)


def _sum_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.swapaxes(-1, -2)).sum(axis=0)


@dataclass(frozen=True)
class Pass:
    """The ``logits`` for a batch of windows and the activations cached for backpropagation."""

    weights: Weights
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    states: np.ndarray
    joined: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray

    @classmethod
    def forward(cls, weights: Weights, vectors: np.ndarray, mask: np.ndarray) -> "Pass":
        """Run the forward pass on ``vectors`` (step, feature, window), attending where ``mask`` is true."""
        hidden = len(weights["context"])
        inputs = _stack_directions(vectors, vectors)
        steps = []
        states = np.zeros(
            (len(vectors) + 1, 2, hidden, vectors.shape[2]), vectors.dtype
        )
        for step, state in enumerate(states[:-1]):
            input_proj = weights["input"] @ inputs[step]
            input_proj += weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, hidden:] + hidden_proj[:, hidden:])
            candidate = np.tanh(
                input_proj[:, :hidden] + gates[:, :hidden] * hidden_proj[:, :hidden]
            )
            np.add(state, gates[:, hidden:] * (candidate - state), out=states[step + 1])
            steps.append((gates, candidate, hidden_proj[:, :hidden]))
        joined = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        keys = np.tanh(weights["attention"] @ joined)
        scores = np.where(mask, weights["context"] @ keys, -1e9)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("sfw,sw->fw", joined, attention)
        logits = weights["output"] @ pooled + weights["output_bias"]
        return cls(
            weights, inputs, steps, states, joined, keys, attention, pooled, logits
        )

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the gradients of the weights and input vectors."""
        weights = self.weights
        hidden = len(self.weights["context"])
        d_pooled = np.outer(weights["output"], d_logits)
        d_attention = np.einsum("sfw,fw->sw", self.joined, d_pooled)
        d_scores = self.attention * (
            d_attention - (self.attention * d_attention).sum(axis=0)
        )
        d_keys = weights["context"][:, None] * d_scores[:, None] * (1 - self.keys**2)
        d_joined = self.attention[:, None] * d_pooled + weights["attention"].T @ d_keys
        d_states = _stack_directions(d_joined[:, :hidden], d_joined[:, hidden:])
        d_input_proj = np.empty(
            (len(self.steps), 2, 3 * hidden, len(d_logits)), d_states.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_state = 0
        for step, (gates, candidate, hidden_proj) in reversed(
            list(enumerate(self.steps))
        ):
            reset = gates[:, :hidden]
            update = gates[:, hidden:]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_gates = np.hstack(
                [d_candidate * hidden_proj, d_state * (candidate - self.states[step])]
            )
            d_input_proj[step, :, hidden:] = d_hidden_proj[step, :, hidden:] = (
                d_gates * gates * (1 - gates)
            )
            d_input_proj[step, :, :hidden], d_hidden_proj[step, :, :hidden] = (
                d_candidate,
                d_candidate * reset,
            )
            d_state = (
                d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[step]
            )
        gradients = {
            "input": _sum_matmul(d_input_proj, self.inputs),
            "recurrent": _sum_matmul(d_hidden_proj, self.states[:-1]),
            "attention": _sum_matmul(d_keys, self.joined),
            "context": np.einsum("sfw,sw->f", self.keys, d_scores),
            "output": self.pooled @ d_logits,
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Update each weight that has a gradient, with a step size of roughly ``learning_rate``."""
        self.steps += 1
        corrected_rate = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            denominator = np.sqrt(self.squares[name]) + 1e-6
            self.weights[name] -= corrected_rate * self.means[name] / denominator
