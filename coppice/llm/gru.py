"""A bidirectional gated recurrent unit (GRU) network that classifies every position in a window of symbols.

Windows are arrays of shape (position, window), so one step of the recurrence advances all windows in both directions.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256
_SYMBOLS = 257


class ByteGru(NamedTuple):
    """Weights of a byte-level GRU. Gates are ordered reset, update, candidate; directions forward, backward."""

    inputs: (
        np.ndarray
    )  # (gate, direction, symbol, unit): embedding, input weights and bias in one lookup
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def untrained(
        cls,
        units: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteGru":
        """Initialize random weights. Update gate biases vary by unit, so units retain state over different ranges."""
        inputs = rng.normal(0, 0.1, (3, 2, _SYMBOLS, units))
        inputs[1] += np.linspace(-1.5, 1, units)
        # Mask padding: saturate its update gates at zero, where gradients vanish, so it never changes the hidden state.
        inputs[1, :, PADDING] = -100
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        output = rng.normal(0, 1 / np.sqrt(units), (2, num_classes, units))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, output, np.zeros((num_classes, 1)))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window), with zeros at padded positions."""
        return self._classify(self._states(windows), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean cross-entropy over non-padding positions by backpropagation through time."""
        activation_cache = []
        states = self._states(windows, activation_cache)
        is_valid = (windows != PADDING)[:, None]
        d_logits = self._classify(states, windows) - (
            is_valid & (np.arange(len(self.bias))[:, None] == labels)
        )
        d_logits /= int(is_valid.sum())
        d_output_proj = np.stack([d_logits, d_logits[::-1]], 1)
        d_states = d_output_proj.swapaxes(2, 3) @ self.output

        d_input_proj = np.empty((3, 2, len(windows), *states.shape[2:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step in reversed(range(len(windows))):
            (reset, update, candidate), candidate_hidden_proj = activation_cache[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * 2 * update * (1 - update)
            d_reset = d_candidate * candidate_hidden_proj * 2 * reset * (1 - reset)
            d_input_proj[:, :, step] = d_reset, d_update, d_candidate
            d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
            d_recurrent += states[step].swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        symbols = np.unique(windows)
        one_hot = (
            np.stack([windows, windows[::-1]]).reshape(2, 1, -1) == symbols[:, None]
        ).astype(states.dtype)
        d_inputs = np.zeros_like(self.inputs)
        d_inputs[:, :, symbols] = one_hot @ d_input_proj.reshape(3, 2, windows.size, -1)
        return ByteGru(
            d_inputs,
            d_recurrent,
            (d_output_proj @ states[1:]).sum(0),
            d_logits.sum((0, 2))[:, None],
        )

    def _states(
        self, windows: np.ndarray, activation_cache: list | None = None
    ) -> np.ndarray:
        """Return the initial hidden state and the state after each step, with shape (step, direction, window, unit)."""
        units = self.inputs.shape[-1]
        symbols = np.stack([windows, windows[::-1] + _SYMBOLS], 1).astype(np.intp)
        lookup = self.inputs.reshape(3, -1, units)
        states = np.zeros(
            (len(windows) + 1, 2, windows.shape[1], units), self.inputs.dtype
        )
        for step_symbols, prev_state, next_state in zip(symbols, states, states[1:]):
            gates = lookup.take(step_symbols, axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, (reset, update, candidate) = gates[:2], gates
            # (1 + tanh(x)) / 2 equals sigmoid(2x), and is faster than an exponential and a division.
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= update
            next_state += prev_state
            if activation_cache is not None:
                activation_cache.append((gates, hidden_proj[2]))
        return states

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        output_proj = self.output @ states[1:].swapaxes(2, 3)
        logits = output_proj[:, 0] + output_proj[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits * (
            (windows != PADDING)[:, None] / exp_logits.sum(1, keepdims=True)
        )
