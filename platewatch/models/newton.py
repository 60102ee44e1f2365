"""L2-regularised logistic regression using Newton's method, which converges in a few passes over the data."""

from __future__ import annotations

from functools import partial
from math import inf

import numpy as np
from pyspark import RDD

from platewatch.models.blocks import Block, means, sigmoid, sum_over_blocks


def _compute_loss_and_derivatives(
    mean: np.ndarray, weights: np.ndarray, point: np.ndarray, block: Block
) -> tuple:
    """Return a block's weighted loss, gradient and Hessian. Features are centred, and the intercept comes last."""
    loss = 0.0
    gradient = np.zeros(len(point))
    hessian = np.zeros((len(point), len(point)))
    for rows, matrix in block.vectors.dense(mean, np.ones_like(mean), np.float64):
        label = block.labels[rows]
        logits = matrix @ point[:-1] + point[-1]
        weight = weights[label]
        probability = sigmoid(logits)
        loss += weight @ (np.logaddexp(0, logits) - label * logits)
        error = weight * (probability - label)
        variance = weight * probability * (1 - probability)
        gradient += np.append(error @ matrix, error.sum())
        hessian[-1] += np.append(variance @ matrix, variance.sum())
        matrix *= np.sqrt(variance)[:, None]
        hessian[:-1, :-1] += matrix.T @ matrix
    hessian[:, -1] = hessian[-1]
    return loss, gradient, hessian


def minimize_logistic_loss(
    blocks: RDD, weights: tuple[float, float], max_iter: int, tolerance: float
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept that minimise class-weighted log loss plus an L2 penalty.

    The penalty is half the sum of squared coefficients. Iteration stops once a step's predicted decrease is at most
    `tolerance` times the objective. A step that increases the objective is halved.
    """
    mean = means(blocks)
    penalty = np.append(np.ones_like(mean), 0)
    point = np.zeros_like(penalty)
    step = np.zeros_like(penalty)
    best_loss = inf
    for _ in range(max_iter):
        candidate = point + step
        loss, gradient, hessian = sum_over_blocks(
            blocks,
            partial(_compute_loss_and_derivatives, mean, np.array(weights), candidate),
        )
        loss += penalty @ candidate**2 / 2
        if loss <= best_loss:
            point = candidate
            best_loss = loss
            penalized_gradient = gradient + penalty * candidate
            # Features are unscaled, so precondition the system to have a unit diagonal.
            scale = np.maximum(hessian.diagonal() + penalty, 1e-12) ** -0.5
            scaled_hessian = (hessian + np.diag(penalty)) * np.outer(
                scale, scale
            ) + 1e-14 * np.eye(len(point))
            step = -scale * np.linalg.solve(scaled_hessian, scale * penalized_gradient)
        else:
            step = step / 2
        if -(penalized_gradient @ step) <= tolerance * best_loss:
            point = point + step
            break
    return point[:-1], float(point[-1] - mean @ point[:-1])
