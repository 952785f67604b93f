"""A bidirectional GRU network that predicts a label for every byte of a window.

Window arrays have shape (position, window). Both directions are computed in the same step along
an extra axis, and the gates are ordered update, reset, candidate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding token for short windows. Its weights stay zero, so a zero hidden state remains zero and
# the backward direction effectively starts at the last non-padding byte.
PADDING = 256
_VOCAB_SIZE = PADDING + 1


class StepState(NamedTuple):
    state: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


class ByteTagger(NamedTuple):
    """GRU parameters: the input, recurrent and output weights, and the output bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden: int, labels: int, random: np.random.Generator
    ) -> "ByteTagger":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.1, 3, 2 * _VOCAB_SIZE, hidden)
        # Bias the update gate toward the previous state so gradients propagate over long ranges.
        inputs[0] += 0.5
        inputs[:, PADDING::_VOCAB_SIZE] = 0
        recurrent = sample_normal(0.5 * hidden**-0.5, 3, 2, hidden, hidden)
        return cls(
            inputs,
            recurrent,
            sample_normal(hidden**-0.5, 2, labels, hidden),
            sample_normal(0, labels, 1),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, window), zero for padding."""
        return self._label(
            windows, (step.state for step in self._run(_input_indices(windows)))
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteTagger":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _input_indices(windows)
        valid_mask = windows != PADDING
        states, gates, hidden_proj = map(
            np.stack, zip(*self._run(input_ids), strict=True)
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        grad_logits = self._label(windows, states)
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= max(valid_mask.sum(), 1)
        grad_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_by_direction.swapaxes(2, 3) @ self.outputs

        update, reset, candidate = gates.swapaxes(0, 1)
        d_candidate = (1 - update) * (1 - candidate * candidate)
        d_update = (prev_states - candidate) * 2 * update * (1 - update)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        grad_input_proj = np.stack([d_update, d_reset, d_candidate], axis=1)
        grad_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        grad_state = np.zeros_like(states[0])
        for position in reversed(range(len(windows))):
            grad_state += grad_from_output[position]
            grad_input_proj[position] *= grad_state
            grad_hidden_proj[position] *= grad_state
            grad_state = grad_state * update[position] + (
                grad_hidden_proj[position] @ recurrent_transposed
            ).sum(axis=0)

        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)[:, input_ids]
            .swapaxes(0, 1)
        )
        grad_input_weights = np.bincount(
            flat_indices.ravel(), grad_input_proj.ravel(), self.inputs.size
        )
        grad_input_weights = grad_input_weights.reshape(self.inputs.shape).astype(
            self.inputs.dtype
        )
        grad_input_weights[:, PADDING::_VOCAB_SIZE] = 0
        return ByteTagger(
            grad_input_weights,
            (prev_states.swapaxes(2, 3)[:, None] @ grad_hidden_proj).sum(axis=0),
            (grad_by_direction @ states).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _run(self, input_ids: np.ndarray) -> Iterator[StepState]:
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[2]), self.inputs.dtype
        )
        for step_ids in input_ids:
            gates = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= update
            state += candidate
            yield StepState(state, gates, hidden_proj[2])

    def _label(self, windows: np.ndarray, states: Iterable[np.ndarray]) -> np.ndarray:
        scores = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for position, state in enumerate(states):
            forward, backward = self.outputs @ state.swapaxes(1, 2)
            scores[position] += forward
            scores[-1 - position] += backward
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into the input weights for both directions at each step."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )
