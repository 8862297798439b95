"""Column expressions for loan outcomes, rates and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    lit,
    negative,
    sqrt,
    try_divide,
    when,
)

from lendwright.schemas import CURRENT, DEFAULTED, PAID


def is_defaulted() -> Column:
    """Return whether the loan was charged off or is in default."""
    return expr(f"status = '{DEFAULTED}'")


def is_resolved() -> Column:
    """Return whether the loan has a known outcome: defaulted or paid in full."""
    return expr(f"status IN ('{DEFAULTED}', '{PAID}')")


def is_open() -> Column:
    """Return whether the loan is still active."""
    return expr(f"status = '{CURRENT}'")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def default_rate_pct() -> Column:
    """Return ``defaulted_loans`` as a percentage of ``resolved_loans``; 0 if none are resolved."""
    return ratio_or_zero(expr("defaulted_loans * 100"), "resolved_loans")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability, saturating at exactly 0 or 1 for extreme values."""
    return 1.0 / (1.0 + exp(negative(log_odds)))


def scale_odds(probability: Column, factor: Column | float) -> Column:
    """Multiply the odds of ``probability`` by ``factor`` and return the resulting probability."""
    scaled = probability * factor
    return scaled / (1.0 - probability + scaled)


def wilson_interval_pct(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval of a rate in percent, or 0 to 100 for zero trials."""
    centre = successes + z * z / 2
    margin = z * sqrt(try_divide(successes, trials) * (trials - successes) + z * z / 4)
    adjusted_trials = trials + z * z
    return (
        when(successes == 0, 0.0).otherwise((centre - margin) / adjusted_trials * 100),
        when(successes == trials, 100.0).otherwise(
            (centre + margin) / adjusted_trials * 100
        ),
    )
