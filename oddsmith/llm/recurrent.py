"""A small bidirectional GRU with attention pooling, including backpropagation and an Adam optimiser.

Both directions are computed together: per-step arrays have shape (direction, unit, window).
"""

import numpy as np

Weights = dict[str, np.ndarray]

_PADDING_PENALTY = np.float32(30)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, suppressing overflow warnings."""
    with np.errstate(over="ignore"):
        result = np.exp(-values)
    result += 1
    return np.reciprocal(result, out=result)


def init_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Gate matrix rows are ordered as update gate, reset gate, candidate state."""
    weights = {
        "from_input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_units, n_inputs)),
        "from_state": rng.normal(0, 0.5 * n_units**-0.5, (2, 3 * n_units, n_units)),
        "gate_bias": np.zeros((2, 3 * n_units, 1)),
        "attention": rng.normal(0, 0.1, 2 * n_units),
        "output": rng.normal(0, 0.1, 2 * n_units),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights,
    inputs: np.ndarray,
    is_padding: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Return the logit of each window. ``inputs`` is (step, window, feature) and ``is_padding`` is (step, window).

    If ``cache`` is given, the activations that :func:`backward` needs are appended to it.
    """
    n_steps, n_windows, _ = inputs.shape
    n_units = weights["from_state"].shape[2]
    state = np.zeros((2, n_units, n_windows), inputs.dtype)
    states = np.empty((n_steps, 2 * n_units, n_windows), inputs.dtype)
    for step in range(n_steps):
        x = inputs[[step, -1 - step]]
        input_proj = weights["from_input"] @ x.mT
        input_proj += weights["gate_bias"]
        state_proj = weights["from_state"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_units] + state_proj[:, : 2 * n_units])
        update = gates[:, :n_units]
        reset = gates[:, n_units:]
        recurrent_term = state_proj[:, 2 * n_units :]
        candidate = np.tanh(input_proj[:, 2 * n_units :] + reset * recurrent_term)
        if cache is not None:
            cache.append((x, state, update, reset, recurrent_term, candidate))
        state = candidate + update * (state - candidate)
        states[step, :n_units], states[-1 - step, n_units:] = state

    scores = weights["attention"] @ states - _PADDING_PENALTY * is_padding
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,suw->uw", attention, states)
    if cache is not None:
        cache.append((states, attention, pooled))
    return weights["output"] @ pooled + weights["output_bias"]


def backward(
    weights: Weights, cache: list, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Run backpropagation through time and return the weight gradients and input gradients."""
    *steps, (states, attention, pooled) = cache
    n_units = weights["from_state"].shape[2]
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = attention * np.einsum("suw,uw->sw", states - pooled, d_pooled)
    d_states = (
        attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_steps = np.stack([d_states[:, :n_units], d_states[::-1, n_units:]], axis=1)

    x, prev_state, update, reset, recurrent_term, candidate = (
        np.stack(values) for values in zip(*steps, strict=True)
    )
    # Partial derivatives of the new state with respect to each gate's pre-activation, for all steps at once.
    candidate_deriv = (1 - update) * (1 - candidate**2)
    update_deriv = (prev_state - candidate) * update * (1 - update)
    reset_deriv = candidate_deriv * recurrent_term * reset * (1 - reset)
    state_proj_deriv = np.concatenate(
        [update_deriv, reset_deriv, candidate_deriv * reset], axis=2
    )
    for step in range(len(steps) - 1, 0, -1):
        d_via_gates = weights["from_state"].mT @ (
            np.tile(d_steps[step], (3, 1)) * state_proj_deriv[step]
        )
        d_steps[step - 1] += d_steps[step] * update[step] + d_via_gates

    d_per_gate = np.tile(d_steps, (3, 1))
    d_input_proj = d_per_gate * np.concatenate(
        [update_deriv, reset_deriv, candidate_deriv], axis=2
    )
    d_x = d_input_proj.mT @ weights["from_input"]
    gradients = {
        "from_input": (d_input_proj @ x).sum(axis=0),
        "from_state": ((d_per_gate * state_proj_deriv) @ prev_state.mT).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("sw,suw->u", d_scores, states),
        "output": pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    return gradients, d_x[:, 0] + d_x[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Update the moment estimates and apply one bias-corrected step to each weight."""
        self.steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                step_size * self.means[name] / (np.sqrt(self.squares[name]) + 1e-6)
            )
