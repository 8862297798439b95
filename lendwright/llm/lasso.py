"""Penalised logistic regression on a bounded, sparse sample, by coordinate descent."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The row indices and values of one feature's non-zero entries.
SparseColumn = tuple[np.ndarray, np.ndarray]

_MAX_STEP = 1.0
_MAX_SWEEPS = 200
_TOLERANCE = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    columns: Sequence[SparseColumn],
    labels: np.ndarray,
    counts: np.ndarray,
    lasso: float | np.ndarray,
    ridge: float = 0.0,
    lowest_weight: float = -np.inf,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus L1 and L2 penalties.

    ``counts`` is the number of documents each row represents. The penalty for a weight w is
    ``lasso * |w| + ridge * w**2 / 2``; the intercept is not penalised. A featureless pseudo-count
    of 0.5 per class keeps the intercept finite when a class is absent. Iteration stops when a
    sweep changes the objective by at most a relative tolerance of 1e-4.
    """
    labels = np.append(labels, 0.5)
    counts = np.append(counts, 1.0)
    columns = [(np.arange(len(labels)), np.ones(len(labels))), *columns]
    l1, l2 = (
        np.append(0, np.broadcast_to(penalty, len(columns) - 1))
        for penalty in (lasso, ridge)
    )
    lower_bounds = np.append(-np.inf, np.full(len(columns) - 1, lowest_weight))
    weights = np.zeros(len(columns))
    log_odds = np.zeros(len(labels))
    objective = np.inf

    for _ in range(_MAX_SWEEPS):
        for j, (rows, values) in enumerate(columns):
            probs = sigmoid(log_odds[rows])
            weighted = counts[rows] * values
            gradient = weighted @ (probs - labels[rows]) + l2[j] * weights[j]
            hessian = (weighted * values) @ (probs * (1 - probs)) + l2[j] + 1e-12
            newton_weight = weights[j] - gradient / hessian
            thresholded = max(
                np.sign(newton_weight) * max(abs(newton_weight) - l1[j] / hessian, 0),
                lower_bounds[j],
            )
            # Clip the Newton step, which overshoots when the classes are nearly separable.
            max_step = _MAX_STEP / np.abs(values).max(initial=1)
            step = np.clip(thresholded - weights[j], -max_step, max_step)
            weights[j] += step
            log_odds[rows] += step * values
        loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        prev_objective = objective
        objective = loss + l1 @ np.abs(weights) + l2 @ weights**2 / 2
        if abs(prev_objective - objective) <= _TOLERANCE * objective:
            break
    return float(weights[0]), weights[1:]
