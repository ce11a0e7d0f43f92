"""Ridge regression of one series: a penalty on the coefficients only, an unpenalised intercept, no scaling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class RidgeSums(NamedTuple):
    """All that a ridge fit needs to know of its rows, whatever the penalty."""

    x_mean: np.ndarray
    y_mean: float
    products: np.ndarray
    moments: np.ndarray


def ridge_sums(X: np.ndarray, y: np.ndarray) -> RidgeSums:
    """Means of the rows, and their sums of products around them."""
    x_mean, y_mean = X.mean(axis=0), float(y.mean())
    centred = X - x_mean
    return RidgeSums(x_mean, y_mean, centred.T @ centred, centred.T @ (y - y_mean))


def ridge_solve(sums: RidgeSums, alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """Intercept and coefficients at one penalty."""
    coef = np.linalg.solve(sums.products + alpha * np.eye(len(sums.moments)), sums.moments)
    return sums.y_mean - float(sums.x_mean @ coef), coef


def ridge_fit(X: np.ndarray, y: np.ndarray, alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """Closed-form ridge with an unpenalised intercept."""
    return ridge_solve(ridge_sums(X, y), alpha)
