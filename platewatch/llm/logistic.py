"""Logistic regression on a bounded sample, with L2 regularization towards prior weights."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MAX_NEWTON_STEPS = 50
_MIN_STEP_SIZE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float], pull: float
) -> tuple[float, ...]:
    """Return the weights that minimize the log loss plus `pull` / 2 times their squared distance from `prior`.

    `pull` is the L2 regularization strength. Empty input returns the prior. Weights are rounded so that the result
    does not depend on row order.
    """
    prior_weights = np.array(prior, float)
    features = np.asarray(features, float).reshape(-1, len(prior_weights))

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + pull / 2 * np.square(weights - prior_weights).sum()
        )

    weights = prior_weights
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + pull * (
            weights - prior_weights
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + pull * np.eye(len(prior_weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while (
            np.abs(step).max() > _MIN_STEP_SIZE
            and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= _MIN_STEP_SIZE:
            break
    return tuple(weights.round(5).tolist())
