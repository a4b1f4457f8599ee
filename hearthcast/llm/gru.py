"""Forward and backward passes for a bidirectional GRU with attention pooling.

Windows are batched along the last axis, so each time step takes a few vectorized operations on long rows.
"""

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class AttentiveGru:
    """Per-direction GRU weights, stacked as reset, update, candidate. ``heads`` gives attention scores and values."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    heads: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "AttentiveGru":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32) / np.float32(shape[-1] ** 0.5)

        return cls(
            init_weights(2, 3 * hidden_size, input_size),
            init_weights(2, 3 * hidden_size, hidden_size),
            np.zeros((2, 3 * hidden_size, 1), np.float32),
            init_weights(2, 2 * hidden_size),
            np.zeros(1, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def run(
        self, inputs: np.ndarray, mask: np.ndarray, remember: bool = False
    ) -> "Pass":
        """Score each window. ``inputs`` has shape (steps, windows, features); ``mask`` is false at padding steps."""
        num_steps, num_windows, _ = inputs.shape
        hidden_size = self.from_state.shape[-1]
        outputs = np.empty((num_steps, 2 * hidden_size, num_windows), inputs.dtype)
        state = np.zeros((2, hidden_size, num_windows), inputs.dtype)
        history = []
        for step in range(num_steps):
            input_proj = self.from_input @ inputs[[step, -1 - step]].mT
            input_proj += self.gate_bias
            state_proj = self.from_state @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :]
                + gates[:, :hidden_size] * state_proj[:, 2 * hidden_size :]
            )
            if remember:
                history.append(
                    (state, gates, candidate, state_proj[:, 2 * hidden_size :])
                )
            state = candidate + gates[:, hidden_size:] * (state - candidate)
            outputs[step, :hidden_size], outputs[-1 - step, hidden_size:] = state

        scores, values = (self.heads @ outputs).swapaxes(0, 1)
        scores = np.where(mask, scores, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return Pass(
            self,
            inputs,
            history,
            outputs,
            attention,
            values,
            (attention * values).sum(axis=0) + self.bias,
        )


@dataclass(frozen=True)
class Pass:
    """The result of a forward pass: one logit per window and the activations needed for backpropagation."""

    network: AttentiveGru
    inputs: np.ndarray
    history: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    values: np.ndarray
    logits: np.ndarray

    def gradients(self, d_logits: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Compute parameter and input gradients using backpropagation through time."""
        network = self.network
        hidden_size = self.network.from_state.shape[-1]
        d_values = self.attention * d_logits
        d_head_outputs = np.stack(
            [d_values * (self.values - (self.logits - network.bias)), d_values], axis=1
        )
        d_outputs = network.heads.T @ d_head_outputs

        d_inputs, d_state = np.zeros_like(self.inputs), 0
        d_input_weights, d_state_weights, d_gate_bias = map(
            np.zeros_like, network.parameters[:3]
        )
        for step, (prev_state, gates, candidate, state_proj) in reversed(
            list(enumerate(self.history))
        ):
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            d_state = d_state + np.array(
                [d_outputs[step, :hidden_size], d_outputs[-1 - step, hidden_size:]]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_gates = (
                np.concatenate(
                    [d_candidate * state_proj, d_state * (prev_state - candidate)], 1
                )
                * gates
                * (1 - gates)
            )
            d_input_proj = np.concatenate([d_gates, d_candidate], 1)
            d_state_proj = np.concatenate([d_gates, d_candidate * reset], 1)
            d_input_weights += d_input_proj @ self.inputs[[step, -1 - step]]
            d_state_weights += d_state_proj @ prev_state.mT
            d_gate_bias += d_input_proj.sum(axis=2, keepdims=True)
            d_forward, d_backward = d_input_proj.mT @ network.from_input
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = d_state * update + network.from_state.mT @ d_state_proj

        d_head_weights = (d_head_outputs @ self.outputs.mT).sum(axis=0)
        return [
            d_input_weights,
            d_state_weights,
            d_gate_bias,
            d_head_weights,
            d_logits.sum(keepdims=True),
        ], d_inputs
