"""Class-balanced, L2-regularised logistic regression implemented with Spark aggregations.

The objective is ``C * sum(weight * log loss) + |coefficients|^2 / 2``. The intercept is not
penalised, and each row has weight ``total rows / (2 * rows in its class)``.

Loans in a segment share the same one-hot features, so a few sums per segment give the exact
gradient and Hessian. Newton's method then needs about ten passes where L-BFGS needs hundreds, is
equally accurate for rare and common categories, and fits many models (folds, states) in the same
passes.

Each model's Newton step is computed on an executor, so only one vector per model is collected. The
Hessian is never materialised, so the same solver handles any number of categories.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, get, lit
from pyspark.sql.pandas.types import from_arrow_schema

from lendwright.actions import cached
from lendwright.errors import TrainingError
from lendwright.functions.literals import typed_literal
from lendwright.modeling.features import encode, indicator_blocks
from lendwright.modeling.model import DefaultModel, FeatureSpace
from lendwright.modeling.newton import Point, Step, minimize
from lendwright.modeling.segment_steps import STEP_SCHEMA, l2_penalty, solve_model
from lendwright.workers import ship_library

MAX_ITERATIONS = 1000

_NUMERIC_COLUMNS = ("scaled_amount", "scaled_term")
# What a coefficient multiplies: a numeric feature, or 1 for the indicators and the intercept.
_FACTORS = (*_NUMERIC_COLUMNS, "1")
_FACTOR_PAIRS = tuple(itertools.combinations_with_replacement(range(len(_FACTORS)), 2))
# The absolute z-score of any of n values is at most sqrt(n); this bound assumes n = 1e12.
_MAX_SCALED_VALUE = 1e6


class FitResult(NamedTuple):
    """A fitted model and its total weighted log loss, excluding the L2 penalty."""

    model: DefaultModel
    total_log_loss: float

    @property
    def parameters(self) -> np.ndarray:
        """The coefficients in feature order, followed by the intercept."""
        return np.array([*self.model.coefficients.values(), self.model.intercept])


def fit_default_model(
    labelled: DataFrame, space: FeatureSpace, c: float = 1.0
) -> DefaultModel:
    """Fit a model on loans with a ``target``. A smaller ``c`` means stronger regularisation."""
    fits = fit_default_models(labelled, space, array(lit(0)), {0: c})
    if not fits:
        raise TrainingError(
            "the training loans must include both defaulted and paid loans"
        )
    return fits[0].model


def fit_default_models(
    labelled: DataFrame,
    space: FeatureSpace,
    model_ids: Column,
    c_by_model: Mapping[int, float],
) -> dict[int, FitResult]:
    """Fit several models at once, with zero-based IDs and each with its own C in ``c_by_model``.

    ``model_ids`` is an array column listing the models each loan is used to train. Models missing
    either class are omitted. Raises ``TrainingError`` if a model does not converge.
    """
    columns = ["target", *_NUMERIC_COLUMNS, *indicator_blocks(space)]
    encoded = encode(labelled, space).select(*columns, model_ids.alias("models"))
    with cached(encoded):
        rows = encoded.select(*columns, explode("models").alias("model"))
        minima = _minima(rows, space, c_by_model)

    fits = {}
    for model_id, (parameters, objective) in minima.items():
        *coefficients, intercept = parameters.tolist()
        model = DefaultModel(intercept, dict(zip(space.names, coefficients)), space)
        fits[model_id] = FitResult(
            model, float(objective - l2_penalty(parameters)) / c_by_model[model_id]
        )
    return fits


def with_log_odds(
    encoded: DataFrame, space: FeatureSpace, parameters: Mapping[int, np.ndarray]
) -> DataFrame:
    """Filter to rows whose ``model`` is in ``parameters`` and add that model's ``log_odds``.

    Parameters are looked up per row rather than inlined, so every iteration generates the same
    code and hits Spark's codegen cache.
    """
    model_ids = range(max(parameters) + 1)
    lookup = [
        parameters[model_id].tolist() if model_id in parameters else None
        for model_id in model_ids
    ]
    terms = [f"beta[{index}] * {name}" for index, name in enumerate(_NUMERIC_COLUMNS)]
    terms += [f"beta[{index}]" for index in (*indicator_blocks(space), space.width)]
    rows = encoded.withColumn(
        "beta", get(typed_literal(lookup, "array<array<double>>"), "model")
    )
    return rows.where("beta IS NOT NULL").withColumn(
        "log_odds", expr(" + ".join(terms))
    )


def _minima(
    rows: DataFrame, space: FeatureSpace, c_by_model: Mapping[int, float]
) -> dict[int, Point]:
    """Minimise the objective of each model with both classes. The last parameter is the intercept."""
    ship_library(rows.sparkSession)
    indicator_cols = list(indicator_blocks(space))
    solvable_ids = set()

    def evaluate(trial_params: Mapping[int, np.ndarray]) -> Iterator[tuple[int, Step]]:
        def solve(segment_sums: pa.Table) -> pa.Table:
            return solve_model(segment_sums, indicator_cols, trial_params, c_by_model)

        by_model = _segment_sums(rows, space, trial_params).groupBy("model")
        steps = by_model.applyInArrow(solve, from_arrow_schema(STEP_SCHEMA))
        for model_id, objective, direction, predicted_change in steps.collect():
            solvable_ids.add(model_id)
            yield model_id, Step(objective, np.array(direction), predicted_change)

    param_scales = np.ones(space.width + 1)
    param_scales[: len(_NUMERIC_COLUMNS)] = 1 / _MAX_SCALED_VALUE
    minima = minimize(evaluate, c_by_model, param_scales, MAX_ITERATIONS)
    if solvable_ids - minima.keys():
        raise TrainingError(
            "the fit did not converge; check the loans for absurd amounts"
        )
    return minima


def _segment_sums(
    rows: DataFrame, space: FeatureSpace, trial_params: Mapping[int, np.ndarray]
) -> DataFrame:
    """Sum the unweighted log loss, gradient and Hessian terms by model, class and segment."""
    # Using exp(-|margin|) keeps the loss, residual and curvature finite for any margin.
    losses = (
        with_log_odds(rows, space, trial_params)
        .selectExpr(
            "*", "(2 * target - 1) * log_odds AS margin", "exp(-abs(log_odds)) AS odds"
        )
        .selectExpr(
            "*",
            "log1p(odds) + greatest(-margin, 0) AS loss",
            "(1 - 2 * target) * if(margin > 0, odds, 1) / (1 + odds) AS residual",
            "odds / ((1 + odds) * (1 + odds)) AS curvature",
        )
    )
    agg_exprs = ["count(*) AS loans", "sum(loss) AS loss"]
    agg_exprs += [
        f"sum(residual * {factor}) AS first_{i}" for i, factor in enumerate(_FACTORS)
    ]
    agg_exprs += [
        f"sum(curvature * {_FACTORS[i]} * {_FACTORS[j]}) AS second_{i}{j}"
        for i, j in _FACTOR_PAIRS
    ]
    return losses.groupBy("model", "target", *indicator_blocks(space)).agg(
        *map(expr, agg_exprs)
    )
