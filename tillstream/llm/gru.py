"""A bidirectional GRU that predicts class probabilities for every byte of a window.

Arrays are time-major, with shape (position, window, ...). Gates use ``(1 + tanh) / 2``, which is the
logistic sigmoid up to an input scale that the weights absorb.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Token that right-pads a window. Its input weights are zero, so the hidden state stays zero until the first real byte.
PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """GRU weights, indexed by direction. Axis 1 of ``inputs`` and ``recurrent`` is (update, reset, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, classes: int, hidden: int, rng: np.random.Generator) -> Network:
        shapes = (
            (2, 3, PADDING + 1, hidden),
            (2, 3, hidden, hidden),
            (2, classes, hidden),
            (classes, 1, 1),
        )
        network = cls(
            *(
                rng.normal(0, 0.5 / hidden**0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )
        network.inputs[:, :, PADDING] = 0
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (class, position, window). Padded positions are zero."""
        return self._read_out(
            windows, [self._scan(windows, direction) for direction in (0, 1)]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Compute gradients of the mean cross-entropy over unpadded positions, using backpropagation through time."""
        caches = [list(self._scan(windows, direction)) for direction in (0, 1)]
        valid_mask = windows != PADDING
        d_logits = self._read_out(windows, caches)
        d_logits -= (np.arange(len(d_logits))[:, None, None] == labels) & valid_mask
        d_logits /= max(1, valid_mask.sum())
        direction_grads = [
            self._backward(windows, d_logits, direction, caches[direction])
            for direction in (0, 1)
        ]
        return Network(
            *map(np.stack, zip(*direction_grads)),
            d_logits.sum(axis=(1, 2), keepdims=True),
        )

    def _scan(self, windows: np.ndarray, direction: int) -> Iterator[_StepCache]:
        input_weights = self.inputs[direction]
        recurrent_weights = self.recurrent[direction]
        state = np.zeros(
            (windows.shape[1], input_weights.shape[-1]), input_weights.dtype
        )
        for tokens in windows[_DIRECTIONS[direction]]:
            input_proj = input_weights.take(tokens, axis=1)
            hidden_proj = state @ recurrent_weights
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, candidate - state
            state *= gates[0]
            state += prev_state
            yield _StepCache(
                prev_state, gates[0], gates[1], hidden_proj[2], candidate, state
            )

    def _read_out(self, windows: np.ndarray, caches: list) -> np.ndarray:
        logits = np.tile(self.bias, (1, *windows.shape))
        for order, output_weights, steps in zip(_DIRECTIONS, self.outputs, caches):
            for position, step in zip(range(len(windows))[order], steps):
                logits[:, position] += output_weights @ step.state.T
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        logits *= (windows != PADDING) / logits.sum(axis=0)
        return logits

    def _backward(
        self,
        windows: np.ndarray,
        d_logits: np.ndarray,
        direction: int,
        steps: list[_StepCache],
    ) -> tuple:
        """Return the gradients of the input, recurrent and output weights for one direction."""
        order = _DIRECTIONS[direction]
        output_weights = self.outputs[direction]
        recurrent_t = self.recurrent[direction].transpose(0, 2, 1).copy()
        d_recurrent, d_outputs, d_state = map(
            np.zeros_like, (recurrent_t, output_weights, steps[0].state)
        )
        d_input_proj = np.empty((3, *windows.shape, d_state.shape[1]), d_state.dtype)
        for position, step in zip(range(len(windows))[order][::-1], reversed(steps)):
            d_outputs += d_logits[:, position] @ step.state
            d_state += d_logits[:, position].T @ output_weights
            d_candidate = d_state * step.update * (1 - step.proposal**2)
            d_update = d_state * (step.state - step.before) * 2 * (1 - step.update)
            d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            d_input_proj[:, position] = d_hidden_proj = np.array(
                [d_update, d_reset, d_candidate]
            )
            d_hidden_proj[2] *= step.reset
            d_recurrent += step.before.T @ d_hidden_proj
            d_state = d_state * (1 - step.update) + (d_hidden_proj @ recurrent_t).sum(
                axis=0
            )
        return _sum_by_symbol(windows, d_input_proj), d_recurrent, d_outputs


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    classes: int,
    hidden: int,
    steps: int,
    batch_size: int = 48,
    learning_rate: float = 0.03,
) -> Network:
    """Train with Adam, linear learning rate decay and class-balanced sampling. The result is deterministic."""
    rng = np.random.default_rng(0)
    network = Network.random(classes, hidden, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    for step, batch_indices in enumerate(batches):
        step_size = (
            learning_rate
            * (1 - step / steps)
            * (1 - 0.99 ** (step + 1)) ** 0.5
            / (1 - 0.9 ** (step + 1))
        )
        gradients = network.gradients(windows[:, batch_indices], labels[batch_indices])
        gradients.inputs[:, :, PADDING] = 0
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return network


def _sum_by_symbol(windows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scatter-add ``values`` of shape (gate, position, window, unit) into shape (gate, symbol, unit)."""
    hidden = values.shape[-1]
    flat_indices = (
        windows[:, :, None].astype(np.intp) * hidden + np.arange(hidden)
    ).ravel()
    sums = [
        np.bincount(flat_indices, gate_values.ravel(), (PADDING + 1) * hidden)
        for gate_values in values
    ]
    return np.array(sums, values.dtype).reshape(3, PADDING + 1, hidden)
