"""Forward and backward passes of a bidirectional GRU with attention pooling.

See Cho et al., EMNLP 2014, for the recurrent unit, and Yang et al., NAACL 2016, for the pooling.
Inputs have the shape ``(step, window, feature)``. Internally, the window axis comes last and both
directions run together, so that each step is a few operations on contiguous arrays.
"""

import numpy as np

Parameters = dict[str, np.ndarray]


def initialize_parameters(
    n_inputs: int, n_hidden: int, rng: np.random.Generator
) -> Parameters:
    """Initialize weights and biases, with gate rows ordered reset, update, candidate state."""

    def sample_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "from_input": sample_weights(2, 3 * n_hidden, n_inputs),
        "from_state": sample_weights(2, 3 * n_hidden, n_hidden) / 2,
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": sample_weights(2 * n_hidden) / 4,
        "output": sample_weights(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """Computes ``logits`` for a batch of windows, using ``is_word`` as the attention mask."""

    def __init__(
        self,
        parameters: Parameters,
        inputs: np.ndarray,
        is_word: np.ndarray,
        *,
        learning: bool
    ) -> None:
        n_steps, n_windows, _ = inputs.shape
        n_hidden = parameters["from_state"].shape[-1]
        self._parameters = parameters
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
        self._steps = []
        for step in range(n_steps):
            state = self._states[step]
            x_proj = parameters["from_input"] @ self._inputs[step].mT
            x_proj += parameters["gate_bias"]
            h_proj = parameters["from_state"] @ state
            gates = sigmoid(x_proj[:, : 2 * n_hidden] + h_proj[:, : 2 * n_hidden])
            candidate = np.tanh(
                x_proj[:, 2 * n_hidden :]
                + gates[:, :n_hidden] * h_proj[:, 2 * n_hidden :]
            )
            np.add(
                state,
                gates[:, n_hidden:] * (candidate - state),
                out=self._states[step + 1],
            )
            if learning:
                self._steps.append(
                    (gates[:, :n_hidden], gates[:, n_hidden:], candidate, h_proj)
                )

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attn_scores = np.where(is_word, parameters["attention"] @ self._outputs, -1e4)
        weights = np.exp(attn_scores - attn_scores.max(axis=0))
        self._weights = weights / weights.sum(axis=0)
        self._evidence = parameters["output"] @ self._outputs
        self._pooled = (self._weights * self._evidence).sum(axis=0)
        self.logits = self._pooled + parameters["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate the loss gradient ``d_logits`` and return parameter and input gradients."""
        parameters = self._parameters
        n_steps = len(self._steps)
        n_hidden = parameters["from_state"].shape[-1]
        d_step_logits = d_logits * self._weights
        d_attn_scores = d_step_logits * (self._evidence - self._pooled)
        d_outputs = (
            parameters["output"][:, None] * d_step_logits[:, None]
            + parameters["attention"][:, None] * d_attn_scores[:, None]
        )
        d_states = np.stack(
            [d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1
        )

        d_x_proj = np.empty((n_steps, 2, 3 * n_hidden, len(d_logits)), d_states.dtype)
        d_h_proj = np.empty_like(d_x_proj)
        d_recurrent = 0
        for step in reversed(range(n_steps)):
            reset, update, candidate, h_proj = self._steps[step]
            d_state = d_states[step] + d_recurrent
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * h_proj[:, 2 * n_hidden :] * reset * (1 - reset)
            d_update = (
                d_state * (candidate - self._states[step]) * update * (1 - update)
            )
            np.concatenate([d_reset, d_update, d_candidate], 1, out=d_x_proj[step])
            np.concatenate(
                [d_reset, d_update, d_candidate * reset], 1, out=d_h_proj[step]
            )
            d_recurrent = (
                d_state * (1 - update) + parameters["from_state"].mT @ d_h_proj[step]
            )

        d_parameters = {
            "from_input": (d_x_proj @ self._inputs).sum(axis=0),
            "from_state": (d_h_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("shw,sw->h", self._outputs, d_attn_scores),
            "output": np.einsum("shw,sw->h", self._outputs, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = d_x_proj.mT @ parameters["from_input"]
        return d_parameters, d_inputs[:, 0] + d_inputs[::-1, 1]
