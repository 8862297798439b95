"""When loans default. Open and repaid loans count for as long as they were observed.

Loans are first totalled by sector and age, so the calendar bounds every later step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    expm1,
    expr,
    get,
    greatest,
    lit,
    log1p,
    product,
    rint,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.window import Window

from lendwright.actions import cached
from lendwright.functions.dates import parse_date
from lendwright.functions.literals import typed_literal
from lendwright.functions.measures import is_defaulted, is_open
from lendwright.modeling.newton import Step, minimize, newton_step
from lendwright.operators.cleaning import clean_loans
from lendwright.operators.projection import with_columns_no_pushdown
from lendwright.sources.scratch import materialize

DAYS_PER_MONTH = 30
HAZARD_FEATURES = {
    "amount_millions": "loan_amount / 1000000",
    "term_years": "term_months / 12",
}

_MAX_PASSES = 100
# The moments 1, x and x x' of the two features, in the order the sums are kept.
_MOMENTS = ("1", "x0", "x1", "x0 * x0", "x0 * x1", "x1 * x1")
# Scores are summed relative to the nearest multiple of this, so that exp() never overflows.
_LEVEL_WIDTH = 100
# Information this small beside the features' own size is rounding error: a flat likelihood.
_FLATNESS_TOLERANCE = 1e-11


def loan_lifetimes(records: DataFrame) -> DataFrame:
    """Clean loans with their ``age_months`` when last seen, and whether they had ``defaulted``.

    Loans whose status date is unreadable or precedes their approval are left out.
    """
    loans = clean_loans(records, carry=["statusdate"])
    days = datediff(parse_date(col("statusdate")), "approval_date")
    observed = with_columns_no_pushdown(loans, days=days).filter("days >= 0")
    ages = {
        "age_months": expr(f"int(days div {DAYS_PER_MONTH})"),
        "defaulted": is_defaulted(),
    }
    return observed.withColumns(ages).drop("statusdate", "days")


def survival_curve(lifetimes: DataFrame, group: str) -> DataFrame:
    """The Kaplan-Meier estimate per group, at each age at which a loan defaulted."""
    ages = lifetimes.groupBy(group, "age_months").agg(
        count("*").alias("loans"), count_if("defaulted").alias("defaults")
    )
    curve = Window.partitionBy(group)
    at_risk = F.sum("loans").over(curve.orderBy(desc("age_months"))).alias("at_risk")
    events = ages.select(group, "age_months", at_risk, "defaults").filter(
        "defaults > 0"
    )
    survival = product(expr("1 - defaults / at_risk")).over(curve.orderBy("age_months"))
    return events.withColumn("survival", survival)


class HazardModel(NamedTuple):
    """A Cox model's coefficients by feature, empty without a unique finite maximum."""

    coefficients: dict[str, float]
    loans: int
    defaults: int


def fit_hazard_model(lifetimes: DataFrame) -> HazardModel:
    """A Cox model of ``HAZARD_FEATURES`` with a baseline per sector and Breslow's rule for ties."""
    rows = _with_features(lifetimes).select(
        "naics_sector", "age_months", "event", "x0", "x1"
    )

    def evaluate(trials: Mapping[int, np.ndarray]) -> Iterator[tuple[int, Step]]:
        yield 0, _compute_newton_step(_risk_sets(rows, trials[0]), trials[0])

    with cached(rows):
        summary = rows.selectExpr(
            "count(*)", "count_if(event = 1)", "max(abs(x0))", "max(abs(x1))"
        )
        loans, defaults, *largest = summary.first()
        if not defaults or not all(largest):
            return HazardModel({}, loans, defaults)
        minima = minimize(evaluate, [0], 1 / np.array(largest), _MAX_PASSES)
    coefficients = minima[0].parameters.tolist() if minima else []
    return HazardModel(dict(zip(HAZARD_FEATURES, coefficients)), loans, defaults)


def forecast_defaults(lifetimes: DataFrame, model: HazardModel) -> DataFrame:
    """Each open loan's chance and expected loss of a default within a year and within its term.

    They follow from its sector's baseline between its age and that horizon, and are null if the
    model has no coefficients. ``lifetimes`` is read twice, so it should be a stored table.
    """
    loans = _with_features(lifetimes)
    horizons = {
        "next_year": "least(age_months + 12, term_months)",
        "lifetime": "term_months",
    }
    chances = dict.fromkeys(horizons, expr("double(NULL)"))
    if model.coefficients:
        coefficients = np.array(list(model.coefficients.values()))
        loans = loans.join(
            materialize(_baseline_hazards(loans, coefficients)), "naics_sector", "left"
        )

        def log_baseline(age: str) -> Column:
            held = expr(
                f"get(log_baseline, least({age}, array_size(log_baseline) - 1))"
            )
            return coalesce(held, lit(-math.inf))

        for name, horizon in horizons.items():
            now = log_baseline("age_months")
            then = log_baseline(horizon)
            hazard = exp(then + _linear_predictor(coefficients)) * -expm1(now - then)
            chances[name] = when(then > now, -expm1(-hazard)).otherwise(0.0)
    return loans.filter(is_open()).select(
        "loan_id",
        "naics_sector",
        "age_months",
        *(chance.alias(f"{name}_pd") for name, chance in chances.items()),
        *(expr(f"{name}_pd * loan_amount AS {name}_loss") for name in chances),
    )


def _with_features(lifetimes: DataFrame) -> DataFrame:
    features = [
        f"{value} AS x{index}" for index, value in enumerate(HAZARD_FEATURES.values())
    ]
    return lifetimes.selectExpr("*", "int(defaulted) AS event", *features)


def _linear_predictor(coefficients: np.ndarray) -> Column:
    """The coefficients are looked up, not inlined, so that every pass reuses one compiled plan."""
    table = typed_literal([coefficients.tolist()] * 2, "array<array<double>>")
    own = get(table, "event")
    return col("x0") * own[0] + col("x1") * own[1]


def _risk_sets(rows: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """For the defaults of each sector and age: their moments, and those of all loans as old.

    The latter are weighted by hazard, relative to ``peak``, the highest score level among those
    loans. Only that level and the one below it count; lower ones vanish beside them.
    """
    score = _linear_predictor(coefficients)
    level = rint(score / _LEVEL_WIDTH) * _LEVEL_WIDTH
    events = {
        f"event_{i}": f"sum(event * {moment})" for i, moment in enumerate(_MOMENTS[:3])
    }
    hazards = {
        f"hazard_{i}": f"sum(hazard * {moment})" for i, moment in enumerate(_MOMENTS)
    }
    cells = (
        rows.withColumns({"level": level, "hazard": exp(score - level)})
        .groupBy("naics_sector", "age_months", "level")
        .agg(*(expr(total).alias(name) for name, total in (events | hazards).items()))
    )
    oldest_first = Window.orderBy(desc("age_months"))
    highest = F.max("level").over(oldest_first.partitionBy("naics_sector"))
    # A cell adds to the running sums of two peaks, and reads off those of its own.
    roles = f"level, 1D, level + {_LEVEL_WIDTH}, exp(-{_LEVEL_WIDTH}), highest, 0D"
    running = oldest_first.partitionBy("naics_sector", "peak")
    return (
        cells.withColumn("highest", highest)
        .selectExpr("*", f"stack(3, {roles}) AS (peak, share)")
        .withColumns(
            {name: F.sum(col(name) * col("share")).over(running) for name in hazards}
        )
        .filter("share = 0 AND event_0 > 0")
    )


def _compute_newton_step(risk_sets: DataFrame, coefficients: np.ndarray) -> Step:
    """The step on the negative partial log likelihood; not finite where that has gone flat."""
    mean = [f"try_divide(hazard_{i}, hazard_0)" for i in range(len(_MOMENTS))]
    pairs = ((1, 1, 3), (1, 2, 4), (2, 1, 4), (2, 2, 5))
    terms = ["event_0 * (peak + ln(hazard_0))", "event_1", "event_2"]
    terms += [f"event_0 * {mean[i]} - event_{i}" for i in (1, 2)]
    terms += [f"event_0 * {mean[i]}" for i in (3, 5)]
    terms += [
        f"event_0 * ({mean[both]} - {mean[i]} * {mean[j]})" for i, j, both in pairs
    ]
    (sums,) = risk_sets.selectExpr(*(f"sum({term})" for term in terms)).collect()
    (exposure,), observed, gradient, squares, rest = np.split(
        np.array(sums, float), [1, 3, 5, 7]
    )

    value = exposure - observed @ coefficients
    information = rest.reshape(2, 2)
    beyond_rounding = information - _FLATNESS_TOLERANCE * np.diag(squares)
    if not (beyond_rounding[0, 0] > 0 and np.linalg.det(beyond_rounding) > 0):
        return Step(value, np.full(2, math.nan), 0.0)
    return newton_step(value, gradient, information)


def _baseline_hazards(rows: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Per sector, the log of Breslow's cumulative hazard at every age up to its last default."""
    rises = _risk_sets(rows, coefficients).groupBy("naics_sector", "age_months")
    rises = rises.agg(expr("ln(sum(event_0)) - max(peak + ln(hazard_0)) AS rise"))
    sectors = rises.groupBy("naics_sector").agg(
        expr("map_from_entries(collect_list(struct(age_months, rise))) AS rises"),
        expr("sequence(0, max(age_months)) AS ages"),
    )

    def extended(so_far: Column, age: Column) -> Column:
        last = try_element_at(so_far, lit(-1))
        rise = try_element_at("rises", age)
        added = zeroifnull(log1p(exp(-F.abs(last - rise))))
        return array_append(so_far, greatest(last, rise) + added)

    curve = aggregate("ages", typed_literal([], "array<double>"), extended)
    return sectors.select("naics_sector", curve.alias("log_baseline"))
