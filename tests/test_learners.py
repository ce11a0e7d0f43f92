"""The ridge solver against its normal equations."""

from __future__ import annotations

import numpy as np

from stockwise.operators import learners as L


def test_ridge_satisfies_its_normal_equations():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(40, 5))
    y = X @ np.array([1.0, -2.0, 0.5, 0.0, 3.0]) + 7 + rng.normal(size=40)
    b0, b = L.ridge_fit(X, y)
    Xc, yc = X - X.mean(0), y - y.mean()
    assert np.allclose((Xc.T @ Xc + np.eye(5)) @ b, Xc.T @ yc)
    assert np.isclose(b0, y.mean() - X.mean(0) @ b)
