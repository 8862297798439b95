"""Compute one logistic regression Newton step from loan aggregates by class and segment.

This runs on executors. It only uses Hessian-vector products, computed per segment, so memory
scales with the number of segments rather than the square of the number of categories.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from lendwright.modeling.model import NUMERIC_FEATURES
from lendwright.modeling.newton import Step, conjugate_gradients

STEP_SCHEMA = pa.schema(
    {
        "model": "int32",
        "value": "double",
        "direction": pa.list_(pa.float64()),
        "change": "double",
    }
)


def l2_penalty(parameters: np.ndarray) -> float:
    """Return half the squared L2 norm of the parameters, excluding the trailing intercept."""
    return parameters[:-1] @ parameters[:-1] / 2


def solve_model(
    segment_sums: pa.Table,
    indicator_cols: Sequence[str],
    trial_params: Mapping[int, np.ndarray],
    c_by_model: Mapping[int, float],
) -> pa.Table:
    """Return one model's Newton step as a ``STEP_SCHEMA`` row, or no rows if a class is missing.

    ``indicator_cols`` names the columns that hold each segment's one-hot feature indices.
    """
    sums = {name: segment_sums[name].to_numpy() for name in segment_sums.column_names}
    model_id, steps = int(sums["model"][0]), []
    if np.ptp(sums["target"]):
        step = _compute_newton_step(
            sums,
            [sums[name] for name in indicator_cols],
            trial_params[model_id],
            c_by_model[model_id],
        )
        steps.append({"model": model_id, **step._asdict()})
    return pa.Table.from_pylist(steps, STEP_SCHEMA)


def _compute_newton_step(
    sums: Mapping[str, np.ndarray],
    indicators: list[np.ndarray],
    parameters: np.ndarray,
    c: float,
) -> Step:
    targets, counts = sums["target"], sums["loans"]
    weight = c * counts.sum() / (2 * np.bincount(targets, counts)[targets])

    # Indices of each segment's active parameters, and the factor that each one multiplies.
    n_numeric = len(NUMERIC_FEATURES)
    intercept_idx = len(parameters) - 1
    indices = np.stack(
        np.broadcast_arrays(
            *range(n_numeric), *indicators, np.full(len(counts), intercept_idx)
        )
    )
    factors = [*range(n_numeric), *[n_numeric] * (len(indicators) + 1)]
    grad_terms = weight * np.stack([sums[f"first_{i}"] for i in factors])
    hess_terms = weight * np.array(
        [[sums[f"second_{min(i, j)}{max(i, j)}"] for j in factors] for i in factors]
    )
    penalty_mask = np.arange(len(parameters)) != intercept_idx

    def sum_by_parameter(values: np.ndarray) -> np.ndarray:
        return np.bincount(indices.ravel(), values.ravel(), len(parameters))

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        return (
            sum_by_parameter(np.einsum("ijc,jc->ic", hess_terms, vector[indices]))
            + penalty_mask * vector
        )

    gradient = sum_by_parameter(grad_terms) + penalty_mask * parameters
    diagonal = sum_by_parameter(np.einsum("iic->ic", hess_terms)) + 1
    direction = conjugate_gradients(hessian_vector_product, diagonal, -gradient)
    return Step(
        weight @ sums["loss"] + l2_penalty(parameters),
        direction,
        gradient @ direction / 2,
    )
