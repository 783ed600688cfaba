"""NumPy implementation of a small gated recurrent network: the minimal gated unit of Zhou et al. (2016)."""

from dataclasses import dataclass

import numpy as np

from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class GatedNetwork:
    """Maps windows of shape (examples, steps, inputs) to one scalar each. All weights are stored in a flat vector."""

    inputs: int
    hidden: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights, with the readout layer initialised to zero."""
        fan_in = self.inputs + self.hidden + 1
        weights = np.random.default_rng(seed).normal(
            0, 0.5 / np.sqrt(fan_in), 2 * fan_in * self.hidden + self.hidden + 1
        )
        self._parts(weights)[2][:] = 0
        return weights

    def predict(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the network's output for each window."""
        return self._forward(weights, windows)[0]

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean squared error using backpropagation through time."""
        output, state, cache = self._forward(weights, windows)
        gradient = np.zeros_like(weights)
        recurrent_rows = slice(0, self.hidden)
        gate_weights, candidate_weights, readout_weights = self._parts(weights)
        d_gate_weights, d_candidate_weights, d_readout_weights = self._parts(gradient)
        d_output = 2 * (output - targets) / len(targets)
        d_readout_weights[:] = np.r_[d_output @ state, d_output.sum()]
        d_state = np.outer(d_output, readout_weights[:-1])
        for prev_state, gate_input, gate, candidate_input, candidate in reversed(cache):
            d_candidate = d_state * gate * (1 - candidate**2)
            d_gated_state = d_candidate @ candidate_weights[recurrent_rows].T
            d_gate = (
                (d_state * (candidate - prev_state) + d_gated_state * prev_state)
                * gate
                * (1 - gate)
            )
            d_candidate_weights += candidate_input.T @ d_candidate
            d_gate_weights += gate_input.T @ d_gate
            d_state = (
                d_state * (1 - gate)
                + d_gated_state * gate
                + d_gate @ gate_weights[recurrent_rows].T
            )
        return gradient

    def _parts(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the gate, candidate and readout weights. Rows are ordered as state, inputs, bias."""
        gate_weights, candidate_weights = weights[: -self.hidden - 1].reshape(
            2, -1, self.hidden
        )
        return gate_weights, candidate_weights, weights[-self.hidden - 1 :]

    def _forward(
        self, weights: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        gate_weights, candidate_weights, readout_weights = self._parts(weights)
        state = np.zeros((len(windows), self.hidden))
        bias = np.ones((len(windows), 1))
        cache = []
        for step_input in windows.swapaxes(0, 1):
            gate_input = np.hstack([state, step_input, bias])
            gate = (1 + np.tanh(gate_input @ gate_weights / 2)) / 2
            candidate_input = np.hstack([gate * state, step_input, bias])
            candidate = np.tanh(candidate_input @ candidate_weights)
            cache.append((state, gate_input, gate, candidate_input, candidate))
            state = state + gate * (candidate - state)
        return state @ readout_weights[:-1] + readout_weights[-1], state, cache
