"""Logistic calibration of a few classifier outputs."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights, the constant last, of a logistic regression by Newton's method.

    With no rows, or a single class, the constant alone carries the smoothed rate.
    """
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    weights[-1] = np.log(rate / (1 - rate))
    if len(set(labels.tolist())) < 2:
        return weights

    def loss(w: np.ndarray) -> float:
        z = np.clip(features @ w[:-1] + w[-1], -30, 30)
        return float(np.logaddexp(0, z).sum() - labels @ z + ridge / 2 * w @ w)
    for _ in range(steps):
        p = logistic(features, weights)
        slope = x.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        # A full step can overshoot where the classes are far apart.
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
    return weights


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of features."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
