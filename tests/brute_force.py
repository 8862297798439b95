"""In-memory reference implementations used to verify the distributed statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def compare_score_pairs(scores, targets) -> np.ndarray:
    """Compare each (defaulted, paid) pair: 1 if the default scores higher, 0.5 if tied, else 0."""
    scores = np.asarray(scores)
    targets = np.asarray(targets)
    return (1 + np.sign(scores[targets == 1][:, None] - scores[targets == 0])) / 2


def auc(scores, targets) -> float:
    return compare_score_pairs(scores, targets).mean()


def design_matrix(loans: pd.DataFrame, training_loans: pd.DataFrame) -> pd.DataFrame:
    """Standardise and one-hot encode features based on ``training_loans``, intercept last."""
    columns = {
        name: (loans[name] - training_loans[name].mean())
        / (training_loans[name].std(ddof=0) or 1)
        for name in ("loan_amount", "term_months")
    }
    for name in ("naics_sector", "state"):
        columns |= {
            f"{name}_{code}": loans[name] == code
            for code in sorted(set(training_loans[name]))
        }
    return pd.DataFrame(columns).assign(intercept=1).astype(float)


def balanced_weights(targets: np.ndarray) -> np.ndarray:
    return len(targets) / (2 * np.bincount(targets)[targets])


def fit_logistic_regression(design: pd.DataFrame, targets, c: float = 1.0) -> pd.Series:
    """Fit L2-regularised logistic regression by dense, damped Newton steps; assert convergence."""
    x = design.to_numpy()
    y = np.asarray(targets, dtype=int)
    weights = c * balanced_weights(y)
    penalty_mask = (design.columns != "intercept").astype(float)
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = sigmoid(x @ beta)
        gradient = x.T @ (weights * (p - y)) + penalty_mask * beta
        hessian = (x.T * (weights * p * (1 - p))) @ x + np.diag(penalty_mask)
        beta -= np.linalg.solve(hessian, gradient) / 2
    assert np.abs(gradient).max() < 1e-7
    return pd.Series(beta, design.columns)


def resolved(loans: pd.DataFrame) -> pd.DataFrame:
    resolved_loans = loans[loans.status != "current"]
    return resolved_loans.assign(
        target=(resolved_loans.status == "default").astype(int)
    )


def cox_gradient(lifetimes: pd.DataFrame, coefficients: np.ndarray) -> np.ndarray:
    """Compute the gradient of the Cox partial log-likelihood by summing over default events."""
    x = np.column_stack([lifetimes.loan_amount / 1e6, lifetimes.term_months / 12])
    sectors = lifetimes.naics_sector.to_numpy()
    ages = lifetimes.age_months.to_numpy()
    gradient = np.zeros(2)
    for index in np.flatnonzero(lifetimes.defaulted):
        at_risk = x[(sectors == sectors[index]) & (ages >= ages[index])]
        scores = at_risk @ coefficients
        gradient += x[index] - np.average(
            at_risk, axis=0, weights=np.exp(scores - scores.max())
        )
    return gradient
