"""A multilayer perceptron whose gradient is aggregated over blocks of sparse rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD

from platewatch import rules
from platewatch.models.blocks import (
    ArrayModel,
    Block,
    SparseVectors,
    means,
    sigmoid,
    sum_over_blocks,
)

LBFGS_HISTORY_SIZE = 10
MAX_LINE_SEARCH_STEPS = 20


def _squared_deviations(mean: np.ndarray, block: Block) -> tuple[int, np.ndarray]:
    vectors = block.vectors
    zero_counts = len(vectors) - np.bincount(vectors.indices, minlength=vectors.width)
    sum_squares = np.bincount(
        vectors.indices, (vectors.values - mean[vectors.indices]) ** 2, vectors.width
    )
    return len(vectors), sum_squares + zero_counts * mean**2


def fit_standard_scaler(train_rdd: RDD) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and scale factor: 1 / sample standard deviation, or 0 for a constant feature."""
    mean = means(train_rdd)
    num_rows, sum_squares = sum_over_blocks(
        train_rdd, partial(_squared_deviations, mean)
    )
    stddev = np.sqrt(sum_squares / (num_rows - 1))
    return mean, np.divide(
        1, stddev, out=np.zeros_like(mean), where=stddev > 1e-12 * np.abs(mean)
    )


@dataclass(frozen=True, eq=False)
class Perceptron(ArrayModel):
    """A sigmoid network with the given layer `sizes`. Inputs are standardised using `mean` and `factor`."""

    mean: np.ndarray
    factor: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, train_rdd: RDD, hidden_layers: Sequence[int]) -> Perceptron:
        """Initialise a network with seeded random weights and scaling fitted on the training data."""
        mean, factor = fit_standard_scaler(train_rdd)
        sizes = np.array([len(mean), *hidden_layers, 1])
        rng = np.random.default_rng(rules.SEED)
        weights = [
            rng.uniform(-2.4, 2.4, (fan_in + 1) * units) / np.sqrt(fan_in)
            for fan_in, units in pairwise(sizes)
        ]
        return cls(mean, factor, sizes, np.concatenate(weights))

    def _layers(self, params: np.ndarray) -> list[np.ndarray]:
        """Split a flat parameter array into one matrix view per layer, with the biases in the last row."""
        ends = np.cumsum((self.sizes[:-1] + 1) * self.sizes[1:])
        return [
            part.reshape(-1, units)
            for part, units in zip(np.split(params, ends[:-1]), self.sizes[1:])
        ]

    def _forward(
        self, layers: list[np.ndarray], vectors: SparseVectors
    ) -> Iterator[tuple[slice, list, np.ndarray]]:
        """Run the forward pass, yielding each batch's row slice, layer inputs and logits for label 1."""
        for rows, matrix in vectors.dense(self.mean, self.factor, layers[0].dtype):
            inputs = [matrix]
            for layer in layers[:-1]:
                inputs.append(sigmoid(inputs[-1] @ layer[:-1] + layer[-1]))
            yield rows, inputs, (
                inputs[-1] @ layers[-1][:-1, 0] + layers[-1][-1]
            ).astype(np.float64)

    def chances(self, vectors: SparseVectors) -> np.ndarray:
        batches = self._forward(self._layers(self.weights), vectors)
        return sigmoid(np.concatenate([[], *(logits for _, _, logits in batches)]))

    def loss(self, block: Block) -> float:
        """Return the log loss summed over a block."""
        batches = self._forward(
            self._layers(self.weights.astype(np.float32)), block.vectors
        )
        return sum(
            (np.logaddexp(0, logits) - block.labels[rows] * logits).sum()
            for rows, _, logits in batches
        )

    def _slope(self, block: Block) -> tuple[int, float, np.ndarray]:
        """Return a block's row count, loss and gradient. Products use float32; sums across batches use float64."""
        layers = self._layers(self.weights.astype(np.float32))
        loss = 0.0
        gradient = np.zeros_like(self.weights)
        layer_gradients = self._layers(gradient)
        for rows, inputs, logits in self._forward(layers, block.vectors):
            loss += (np.logaddexp(0, logits) - block.labels[rows] * logits).sum()
            error = (sigmoid(logits) - block.labels[rows]).astype(np.float32)[:, None]
            for index, layer_input in reversed(list(enumerate(inputs))):
                layer_gradients[index][:-1] += layer_input.T @ error
                layer_gradients[index][-1] += error.sum(axis=0)
                if index:
                    error = (
                        np.dot(error, layers[index][:-1].T)
                        * layer_input
                        * (1 - layer_input)
                    )
        return len(block.labels), loss, gradient

    def mean_slope(self, train_rdd: RDD) -> tuple[float, np.ndarray]:
        """Compute the mean loss and its gradient in a single pass over the data."""
        num_rows, loss, gradient = sum_over_blocks(train_rdd, self._slope)
        return loss / num_rows, gradient / num_rows

    def descend(self, train_rdd: RDD) -> Iterator[Perceptron]:
        """Yield the network after each full-batch L-BFGS step, until the loss stops decreasing."""
        network = self
        history = deque(maxlen=LBFGS_HISTORY_SIZE)
        loss, gradient = network.mean_slope(train_rdd)
        while gradient.any():
            step = _lbfgs_direction(gradient, history)
            for _ in range(MAX_LINE_SEARCH_STEPS):
                candidate = replace(network, weights=network.weights + step)
                new_loss, new_gradient = candidate.mean_slope(train_rdd)
                if new_loss < loss + 1e-4 * (gradient @ step):
                    break
                step = step / 2
            else:
                return
            if step @ (new_gradient - gradient) > 0:
                history.append((step, new_gradient - gradient))
            network = candidate
            loss = new_loss
            gradient = new_gradient
            yield network

    def arrays(self) -> dict[str, np.ndarray]:
        return vars(self)

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> Perceptron:
        return cls(**arrays)


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction from past steps and gradient deltas by two-loop recursion (Nocedal, 1980)."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction
