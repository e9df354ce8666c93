"""NumPy forward and backward pass of the two-tower model for a block of rows.

Used inside Spark tasks (partial gradients, per-cell SGD, blocked top-k); the
closed-form gradients of 0.5 * (prediction - rating)^2 are

    du = e * mu * mi * b * [pu > 0]      dP[user] = du . Wu     dWu = du^T P[user]     dbu = du
    di = e * mu * mi * a * [pi > 0]      dQ[item] = di . Wi     dWi = di^T Q[item]     dbi = di

with pre-activations pu, pi, tower vectors a, b and dropout masks mu, mi.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Gradients:
    prediction: np.ndarray
    error: np.ndarray
    p_rows: np.ndarray
    q_rows: np.ndarray
    wu: np.ndarray
    bu: np.ndarray
    wi: np.ndarray
    bi: np.ndarray


def towers(p: np.ndarray, q: np.ndarray, wu, bu, wi, bi):
    pu = p @ wu.T + bu
    pi = q @ wi.T + bi
    return pu, np.maximum(pu, 0.0), pi, np.maximum(pi, 0.0)


def predict(p: np.ndarray, q: np.ndarray, wu, bu, wi, bi) -> np.ndarray:
    _, a, _, b = towers(p, q, wu, bu, wi, bi)
    return (a * b).sum(axis=1)


def backward(p: np.ndarray, q: np.ndarray, y: np.ndarray, wu, bu, wi, bi,
             mu: np.ndarray | float = 1.0, mi: np.ndarray | float = 1.0,
             scale: float = 1.0) -> Gradients:
    """Gradients of ``scale * sum(0.5 * e^2)`` over the rows."""
    pu, a, pi, b = towers(p, q, wu, bu, wi, bi)
    pred = ((mu * a) * (mi * b)).sum(axis=1)
    e = pred - y
    es = (e * scale)[:, None]
    du = es * mu * mi * b * (pu > 0)
    di = es * mu * mi * a * (pi > 0)
    return Gradients(prediction=pred, error=e, p_rows=du @ wu, q_rows=di @ wi,
                     wu=du.T @ p, bu=du.sum(axis=0), wi=di.T @ q, bi=di.sum(axis=0))
