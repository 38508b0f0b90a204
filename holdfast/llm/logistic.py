"""Logistic regression for small datasets with sample weights."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    strength: float,
) -> np.ndarray:
    """Fit logistic regression weights using Newton's method with step halving. `targets` may be probabilities.

    `sample_weights` gives the number of observations each row represents. An L2 penalty of the given `strength`
    shrinks the fitted weights towards `prior`, which is therefore the result when there are no samples.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + strength / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (predicted - targets)) + strength * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
