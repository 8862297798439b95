"""Newton's method for convex objectives computed with Spark aggregations.

Multiple problems are optimised together so that they share one pass over the loans per iteration.
This module only handles parameter-sized vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

import numpy as np

# Newton's method converges quadratically, so a final step this small leaves an error of about 1e-8.
STEP_TOLERANCE = 1e-4
# Largest relative increase in the objective that is attributed to floating-point error.
_ROUNDING_TOLERANCE = 1e-9
# A linear solve has converged once its squared residual falls to this fraction of the initial value.
_RESIDUAL_TOLERANCE = 1e-26
_ITERATIONS_PER_UNKNOWN = 10


class Step(NamedTuple):
    """The objective value at a point, the Newton step, and the predicted change in the objective."""

    value: float
    direction: np.ndarray
    change: float


class Point(NamedTuple):
    """A parameter vector and its objective value."""

    parameters: np.ndarray
    value: float


Evaluate = Callable[[Mapping[int, np.ndarray]], Iterable[tuple[int, Step]]]


def newton_step(objective: float, gradient: np.ndarray, hessian: np.ndarray) -> Step:
    """Compute the Newton step for a small problem with an explicit, non-singular Hessian."""
    direction = np.linalg.solve(hessian, -gradient)
    return Step(objective, direction, gradient @ direction / 2)


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by matrix-free, Jacobi-preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(_ITERATIONS_PER_UNKNOWN * len(rhs)):
        if not norm_sq > _RESIDUAL_TOLERANCE * initial_norm_sq:
            break
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution


def minimize(
    evaluate: Evaluate,
    problem_ids: Iterable[int],
    param_scales: np.ndarray,
    max_passes: int,
) -> dict[int, Point]:
    """Minimise each problem, starting from zero and halving any step that increases the objective.

    ``evaluate`` takes the trial parameters of the active problems and yields their steps; any
    problem it omits is dropped. ``param_scales`` holds, per parameter, the change that shifts the
    most extreme loan's linear predictor by one. Problems that do not converge within
    ``max_passes`` are omitted from the result.
    """
    trials = {problem_id: np.zeros(len(param_scales)) for problem_id in problem_ids}
    best: dict[int, Point] = {}
    minima: dict[int, Point] = {}
    for _ in range(max_passes):
        if not trials:
            break
        current_trials, trials = trials, {}
        for problem_id, (objective, step, predicted_change) in evaluate(current_trials):
            params = current_trials[problem_id]
            prev = best.get(problem_id)
            if prev and not objective <= prev.value + _ROUNDING_TOLERANCE * abs(
                prev.value
            ):
                trials[problem_id] = (params + prev.parameters) / 2
            elif np.all(
                np.abs(step) <= STEP_TOLERANCE * (np.abs(params) + param_scales)
            ):
                minima[problem_id] = Point(params + step, objective + predicted_change)
            elif np.isfinite(step).all():
                best[problem_id] = Point(params, objective)
                trials[problem_id] = params + step
    return minima
