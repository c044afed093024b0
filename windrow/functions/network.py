"""Forward pass, backpropagation and Adam updates for a network with one hidden ReLU layer, on blocks of rows."""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Adam hyperparameters (Kingma and Ba, 2015).
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8

_TILE_ROWS = 192

# The moments of a dead ReLU unit decay into subnormal floats, which are many times slower to compute with.
# Periodically flush moments to zero when they are far too small to affect a weight.
_FLUSH_TO_ZERO_INTERVAL = 1024
_FLUSH_TO_ZERO_THRESHOLD = 1e-200


class NetworkShape(NamedTuple):
    """The input, hidden and output layer sizes."""

    inputs: int
    hidden: int
    outputs: int

    @property
    def n_weights(self) -> int:
        return (self.inputs + 1) * self.hidden + (self.hidden + 1) * self.outputs

    def layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return both layers as views indexed ``[from_unit, to_unit]``; row -1 holds the biases."""
        offset = (self.inputs + 1) * self.hidden
        batch_dims = weights.shape[:-1]
        return weights[..., :offset].reshape(*batch_dims, -1, self.hidden), weights[
            ..., offset:
        ].reshape(*batch_dims, -1, self.outputs)


class _ParameterViews(NamedTuple):
    """Per-layer views into a flat weight or gradient vector, or a batch of such vectors."""

    hidden_layer: np.ndarray
    output_links: np.ndarray
    output_biases: np.ndarray

    @classmethod
    def of(cls, shape: NetworkShape, values: np.ndarray) -> _ParameterViews:
        hidden_layer, output_layer = shape.layers(values)
        return cls(hidden_layer, output_layer[..., :-1, :], output_layer[..., -1:, :])


@dataclass(frozen=True, eq=False)
class Network:
    """A network defined by its shape and a flat vector of all weights and biases."""

    shape: NetworkShape
    weights: np.ndarray

    @classmethod
    def random(cls, shape: NetworkShape, seed: int) -> Network:
        """Initialize a network with Glorot normal weights and zero biases (Glorot and Bengio, 2010)."""
        rng = np.random.default_rng(seed % 2**64)
        weights = np.zeros(shape.n_weights)
        for layer in shape.layers(weights):
            layer_weights = layer[:-1]
            layer_weights[:] = rng.normal(
                0, math.sqrt(2 / sum(layer_weights.shape)), layer_weights.shape
            )
        return cls(shape, weights)

    def checksum(self) -> int:
        return zlib.crc32(self.weights.tobytes())

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predictions for each row.

        Rows are multiplied in fixed-size tiles, so each row's result is bitwise identical regardless of
        how Spark batches the input.
        """
        params = _ParameterViews.of(self.shape, self.weights)
        buffers = _HiddenBuffers.of(self.shape, _TILE_ROWS)
        padded = _add_bias_column(features, n_padding=-len(features) % _TILE_ROWS)
        outputs = np.empty((len(padded), self.shape.outputs))
        for start in range(0, len(padded), _TILE_ROWS):
            tile = slice(start, start + _TILE_ROWS)
            outputs[tile] = _forward(params, padded[tile], buffers)
        return outputs[: len(features)]

    def summed_loss(self, features: np.ndarray, targets: np.ndarray) -> float:
        """Return the sum of the per-row mean squared errors."""
        return (
            float(np.square(self.predict(features) - targets).sum())
            / self.shape.outputs
        )

    def gradient(
        self, features: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean squared error and its gradient with respect to the weights."""
        gradient = np.empty_like(self.weights)
        params = _ParameterViews.of(self.shape, self.weights)
        buffers = _HiddenBuffers.of(self.shape, len(features))
        errors = _backward(
            params,
            _add_bias_column(features),
            targets,
            buffers,
            _ParameterViews.of(self.shape, gradient),
        )
        return np.vdot(errors, errors) / errors.size, gradient


class _HiddenBuffers(NamedTuple):
    """Preallocated buffers with one value per row and hidden unit, reused across blocks."""

    values: np.ndarray
    is_active: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, shape: NetworkShape, *leading_dims: int) -> _HiddenBuffers:
        buffer_shape = *leading_dims, shape.hidden
        return cls(
            np.empty(buffer_shape),
            np.empty(buffer_shape, bool),
            np.zeros(buffer_shape[-2:]),
        )


def _add_bias_column(features: np.ndarray, n_padding: int = 0) -> np.ndarray:
    """Append a column of ones to the features so that a single matmul also adds the biases."""
    *batch_dims, n_rows, n_features = features.shape
    inputs = np.ones((*batch_dims, n_rows + n_padding, n_features + 1))
    inputs[..., :n_rows, :-1] = features
    return inputs


def _forward(
    params: _ParameterViews, inputs: np.ndarray, buffers: _HiddenBuffers
) -> np.ndarray:
    """Run the forward pass and return the outputs, storing the hidden activations in ``buffers``."""
    hidden = np.matmul(inputs, params.hidden_layer, out=buffers.values)
    # np.maximum is faster with two arrays than with an array and a scalar.
    np.maximum(hidden, buffers.zeros, out=hidden)
    return hidden @ params.output_links + params.output_biases


def _backward(
    params: _ParameterViews,
    inputs: np.ndarray,
    targets: np.ndarray,
    buffers: _HiddenBuffers,
    grads: _ParameterViews,
) -> np.ndarray:
    """Backpropagate the mean squared error into ``grads`` and return the per-row errors."""
    errors = _forward(params, inputs, buffers) - targets
    n_rows, n_outputs = errors.shape[-2:]
    output_grads = errors * (2 / (n_rows * n_outputs))
    hidden, is_active, _ = buffers
    np.matmul(hidden.mT, output_grads, out=grads.output_links)
    np.add.reduce(output_grads, axis=-2, keepdims=True, out=grads.output_biases)
    np.greater(hidden, 0.0, out=is_active)
    # For a single row, the matmul is an outer product, which numpy computes faster as a broadcast multiply.
    product_fn = np.multiply if n_rows == 1 else np.matmul
    if n_outputs == 1 and n_rows > 1:
        # With one output, the hidden gradient factors into per-row and per-unit terms, so neither needs a full matrix.
        np.copyto(hidden, is_active)
        weight_grads = product_fn(
            (inputs * output_grads).mT, hidden, out=grads.hidden_layer
        )
        weight_grads *= params.output_links.mT
    else:
        hidden_grads = np.matmul(output_grads, params.output_links.mT, out=hidden)
        hidden_grads *= is_active
        product_fn(inputs.mT, hidden_grads, out=grads.hidden_layer)
    return errors


@dataclass(frozen=True, eq=False)
class TrainingState:
    """Model and optimizer state after ``step`` updates. ``state`` holds the weights followed by Adam's two moments."""

    shape: NetworkShape
    learning_rate: float
    state: np.ndarray
    step: int = 0

    @classmethod
    def starting_from(cls, network: Network, learning_rate: float) -> TrainingState:
        """Create the initial training state for a network, with both Adam moments set to zero."""
        return cls(
            network.shape,
            learning_rate,
            np.pad(network.weights, (0, 2 * network.shape.n_weights)),
        )

    @property
    def network(self) -> Network:
        return Network(self.shape, self.state[: self.shape.n_weights])

    def at(self, state: np.ndarray, step: int) -> TrainingState:
        """Return a copy with the given state vector and step count."""
        return TrainingState(self.shape, self.learning_rate, state, step)

    def descend(self, gradient: np.ndarray) -> TrainingState:
        """Return the training state after one Adam step with a precomputed gradient."""
        state = self.state.copy()
        _adam_step(
            *state.reshape(3, -1), gradient.copy(), self.step + 1, self.learning_rate
        )
        return self.at(state, self.step + 1)

    def learn(
        self, features: np.ndarray, targets: np.ndarray, rows_per_update: int
    ) -> tuple[TrainingState, np.ndarray]:
        """Train for one pass over the rows in order, and return the new state and the loss at each step."""
        return self.learn_each(features[None], targets[None], rows_per_update)[0]

    def learn_each(
        self, features: np.ndarray, targets: np.ndarray, rows_per_update: int
    ) -> list[tuple[TrainingState, np.ndarray]]:
        """Return the ``learn`` result for each block of ``[block, row, value]`` arrays, each starting from this state.

        Updates are vectorized across blocks, since a single step is too small to amortize numpy's per-call overhead.
        """
        n_blocks, n_rows, _ = features.shape
        state = self.state.reshape(3, 1, -1).repeat(n_blocks, axis=1)
        (weights, first_moment, second_moment), gradient = state, np.empty_like(
            state[0]
        )
        params = _ParameterViews.of(self.shape, weights)
        grads = _ParameterViews.of(self.shape, gradient)
        inputs = _add_bias_column(features)
        errors = np.empty(targets.shape)
        batch_starts = np.arange(0, n_rows, rows_per_update)
        buffers = _HiddenBuffers.of(self.shape, n_blocks, min(rows_per_update, n_rows))
        for step, start in enumerate(batch_starts.tolist(), self.step + 1):
            batch = slice(start, start + rows_per_update)
            if batch.stop > n_rows:
                buffers = _HiddenBuffers.of(self.shape, n_blocks, n_rows - start)
            errors[:, batch] = _backward(
                params, inputs[:, batch], targets[:, batch], buffers, grads
            )
            _adam_step(
                weights, first_moment, second_moment, gradient, step, self.learning_rate
            )
        losses = np.add.reduceat(
            np.square(errors).mean(axis=2), batch_starts, axis=1
        ) / np.diff(batch_starts, append=n_rows)
        return [
            (self.at(state[:, i].ravel(), self.step + len(batch_starts)), losses[i])
            for i in range(n_blocks)
        ]


def _adam_step(
    weights: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    gradient: np.ndarray,
    step: int,
    learning_rate: float,
) -> None:
    """Apply one Adam update in place. Overwrites ``gradient`` as a scratch buffer, since this can run once per row."""
    gradient *= 1 - ADAM_BETA1
    first_moment *= ADAM_BETA1
    first_moment += gradient
    squared_grad = np.square(gradient, out=gradient)
    squared_grad *= (1 - ADAM_BETA2) / (1 - ADAM_BETA1) ** 2
    second_moment *= ADAM_BETA2
    second_moment += squared_grad
    denominator = np.sqrt(second_moment, out=gradient)
    denominator += ADAM_EPSILON
    update = np.divide(first_moment, denominator, out=gradient)
    update *= learning_rate * math.sqrt(1 - ADAM_BETA2**step) / (1 - ADAM_BETA1**step)
    weights -= update
    if step % _FLUSH_TO_ZERO_INTERVAL == 0:
        for moment in (first_moment, second_moment):
            moment[np.abs(moment) < _FLUSH_TO_ZERO_THRESHOLD] = 0
