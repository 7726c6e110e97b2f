"""Recursive least squares with a forgetting factor, as a NumPy step function.

State: weights ``w`` and matrix ``P``.  Each row is predicted with the
current weights, then learned:

    g = P x / (lambda + x' P x);  w += g (y - w' x);  P = (P - g x' P) / lambda

Starting from ``w = 0`` and ``P = I / delta`` with ``lambda = 1``, the weights
after rows 0..j equal ridge regression ``(delta I + X'X) w = X'y``.  The
batch job solves that system per row (exact, well conditioned); the
streaming job applies the update step with the state kept between
micro-batches.  Both live here so they cannot drift apart.
"""

from __future__ import annotations

import numpy as np


def predict_then_learn(x: np.ndarray, y: np.ndarray, delta: float = 1.0):
    """Predictions made before learning each row, and the final weights.

    Uses the closed form of the recursion with forgetting factor 1: the
    prediction of row i uses ``w`` solving ``(delta I + X'X) w = X'y`` over
    rows before i.
    """
    n, d = x.shape
    a = delta * np.eye(d)
    b = np.zeros(d)
    preds = np.empty(n)
    w = np.zeros(d)
    for i in range(n):
        preds[i] = x[i] @ w
        a += np.outer(x[i], x[i])
        b += x[i] * y[i]
        w = np.linalg.solve(a, b)
    return preds, w


def rls_step(w: np.ndarray, p: np.ndarray, x: np.ndarray, y: float, lam: float = 1.0):
    """One predict-then-learn update; returns (prediction, w, P)."""
    pred = float(x @ w)
    px = p @ x
    g = px / (lam + x @ px)
    w = w + g * (y - pred)
    p = (p - np.outer(g, px)) / lam
    p = (p + p.T) / 2  # keep P symmetric against rounding drift
    return pred, w, p
