"""A bidirectional GRU (Cho et al., 2014) for per-byte classification.

Gates use a hard sigmoid and the candidate state uses softsign, which NumPy computes several times
faster than sigmoid and tanh. Inputs have shape ``(position, batch)``, with one text segment per
sequence. Both directions run in the same loop, the backward one over the reversed sequences.
"""

from dataclasses import dataclass

import numpy as np

# Token used to right-pad a sequence. It leaves the hidden state unchanged.
PADDING = 256
_VOCAB_SIZE = PADDING + 1
_UPDATE, _RESET, _CANDIDATE = range(3)


def _bidirectional_indices(sequences: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape ``(position, direction, batch)``."""
    return np.stack([sequences, sequences[::-1] + _VOCAB_SIZE], axis=1, dtype=np.intp)


@dataclass(frozen=True)
class ByteGru:
    """Byte-level GRU weights, indexed by gate and direction where applicable."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize a network with small random weights and gate activations averaging about 0.5."""

        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = normal(0.05, 3, 2 * _VOCAB_SIZE, hidden_size)
        inputs[_UPDATE] += np.linspace(0.15, 0.8, hidden_size, dtype=np.float32)
        inputs[_RESET] += 0.5
        inputs[_UPDATE, PADDING::_VOCAB_SIZE] = -1e4
        recurrent = normal(0.1 / hidden_size**0.5, 3, 2, hidden_size, hidden_size)
        recurrent[_CANDIDATE] *= 10
        return cls(
            inputs,
            recurrent,
            normal(0.5, 2, n_classes, hidden_size),
            normal(0, n_classes, 1, 1),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The weight arrays, in the same order as :meth:`gradients`."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def _states(self, indices: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return hidden states indexed by ``(direction, step, batch)``.

        If ``tape`` is given, each step's activations are appended to it for backpropagation.
        """
        n_steps, _, batch_size = indices.shape
        states = np.empty(
            (2, n_steps, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(n_steps):
            preacts = self.inputs.take(indices[step], axis=1, mode="clip")
            hidden_proj = state @ self.recurrent
            gates = preacts[:_CANDIDATE]
            candidate = preacts[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            gates.clip(0, 1, out=gates)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            candidate /= 1 + np.abs(candidate)
            if tape is not None:
                tape.append((state, gates, candidate, hidden_proj[_CANDIDATE]))
            states[:, step] = state = state + gates[_UPDATE] * (candidate - state)
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, n_steps, batch_size, hidden_size = states.shape
        logits = self.outputs @ states.reshape(2, -1, hidden_size).transpose(0, 2, 1)
        forward, backward = logits.reshape(2, -1, n_steps, batch_size)
        scores = forward + backward[:, ::-1]
        scores += self.bias
        scores -= scores.max(0)
        np.exp(scores, out=scores)
        scores /= scores.sum(0)
        return scores

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape ``(class, position, batch)``."""
        return self._classify(self._states(_bidirectional_indices(sequences)))

    def gradients(self, sequences: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients by backpropagation through time.

        The loss is the mean per-byte cross-entropy against each sequence's label.
        """
        indices = _bidirectional_indices(sequences)
        tape = []
        states = self._states(indices, tape)
        hidden_size = states.shape[-1]
        valid_mask = sequences != PADDING
        d_logits = self._classify(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= valid_mask / valid_mask.sum()
        d_logits_by_dir = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_states = (d_logits_by_dir.transpose(0, 2, 1) @ self.outputs).reshape(
            states.shape
        )

        d_preacts = np.empty((len(tape), 3, *states[:, 0].shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step in reversed(range(len(tape))):
            prev_state, gates, candidate, hidden_proj = tape[step]
            d_state = d_state + d_states[:, step]
            d_preact = d_preacts[step]
            d_preact[_CANDIDATE] = (
                d_state * gates[_UPDATE] * (1 - np.abs(candidate)) ** 2
            )
            d_preact[_UPDATE] = d_state * (candidate - prev_state)
            d_preact[_RESET] = d_preact[_CANDIDATE] * hidden_proj
            d_preact[:_CANDIDATE] *= (gates > 0) & (gates < 1)
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[_CANDIDATE] *= gates[_RESET]
            d_recurrent += prev_state.swapaxes(-1, -2) @ d_hidden_proj
            d_state_via_gates = (d_hidden_proj @ self.recurrent.swapaxes(-1, -2)).sum(0)
            d_state = d_state * (1 - gates[_UPDATE]) + d_state_via_gates

        d_inputs = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(3, hidden_size):
            d_unit = d_preacts[:, gate, ..., unit].ravel()
            d_inputs[gate, :, unit] = np.bincount(
                indices.ravel(), d_unit, 2 * _VOCAB_SIZE
            )
        d_outputs = d_logits_by_dir @ states.reshape(2, -1, hidden_size)
        return [d_inputs, d_recurrent, d_outputs, d_logits.sum((1, 2), keepdims=True)]
