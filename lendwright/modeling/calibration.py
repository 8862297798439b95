"""Calibrate predicted probabilities per sector so that they sum to the observed default count.

Balanced class weights inflate the probabilities. Multiplying a sector's odds by a single factor
removes that bias and preserves the ranking of its scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, nullifzero

from lendwright.actions import cached, collect_bounded
from lendwright.functions.measures import is_defaulted, is_resolved, scale_odds
from lendwright.modeling.features import get_labelled_loans
from lendwright.operators.lookups import with_lookup

_TOLERANCE = 1e-6
# Cap the log factor so that its exponential does not overflow a double.
_MAX_LOG_FACTOR = 709.0


def _logit(probability: float) -> float:
    return math.log(probability) - math.log1p(-probability)


@dataclass
class _BracketedNewtonSolver:
    """Solver for one sector's log odds factor, using Newton's method with a bisection fallback."""

    wanted_mean: float
    low: float
    shift: float
    high: float

    @classmethod
    def start(cls, sector: Row) -> _BracketedNewtonSolver:
        """Initialize the estimate from the mean score and the bracket from the max and min."""
        target = sector.defaults / sector.loans
        mean = min(max(sector.mean, sector.lowest), sector.highest)
        shifts = (
            _logit(target) - _logit(score)
            for score in (sector.highest, mean, sector.lowest)
        )
        return cls(target, *(min(shift, _MAX_LOG_FACTOR) for shift in shifts))

    def advance(self, mean: float, slope: float) -> bool:
        """Update ``shift`` from the current calibrated mean and slope; return True if converged."""
        if mean < self.wanted_mean:
            self.low = self.shift
        else:
            self.high = self.shift
        step = math.inf
        if 0 < mean < 1 and slope > 0:
            step = (_logit(self.wanted_mean) - _logit(mean)) * mean * (1 - mean) / slope
        if abs(step) < _TOLERANCE or self.low < self.shift + step < self.high:
            self.shift += step
            return abs(step) < _TOLERANCE
        self.shift = (self.low + self.high) / 2
        return self.high - self.low < _TOLERANCE**2


def sector_odds_factors(scored: DataFrame) -> dict[str, float]:
    """Fit the odds factor of each solvable sector. All sectors share each pass over the loans.

    Scaling the odds cannot change a probability of exactly 0 or 1, so the remaining loans are
    calibrated to the observed default count minus the number of loans scored 1.
    """
    scores_df = get_labelled_loans(scored).selectExpr(
        "naics_sector",
        "if(predicted_pd > 0 AND predicted_pd < 1, predicted_pd, NULL) AS movable",
        "target - int(predicted_pd = 1) AS left_over",
    )
    with cached(scores_df):
        summary_df = scores_df.groupBy("naics_sector").agg(
            count("movable").alias("loans"),
            F.sum("left_over").alias("defaults"),
            F.min("movable").alias("lowest"),
            avg("movable").alias("mean"),
            F.max("movable").alias("highest"),
        )
        solvable = collect_bounded(
            summary_df.filter("0 < defaults AND defaults < loans"), "sectors"
        )
        solvers = {
            sector.naics_sector: _BracketedNewtonSolver.start(sector)
            for sector in solvable
        }
        factors = {}
        while solvers:
            estimates = {
                code: math.exp(solver.shift) for code, solver in solvers.items()
            }
            for code, mean, slope in collect_bounded(
                _calibrated_means(scores_df, estimates), "sectors"
            ):
                if solvers[code].advance(mean, slope):
                    factors[code] = math.exp(solvers.pop(code).shift)
    return factors


def _calibrated_means(scores_df: DataFrame, factors: dict[str, float]) -> DataFrame:
    with_factor_df = with_lookup(scores_df, "naics_sector", factors, "factor").filter(
        "factor > 0"
    )
    score = scale_odds(col("movable"), col("factor"))
    return with_factor_df.groupBy("naics_sector").agg(
        avg(score), avg(score * (1 - score))
    )


def calibrated_losses(scored: DataFrame) -> DataFrame:
    """Return the odds factor and raw and calibrated expected loss per sector with both classes."""
    factors = sector_odds_factors(scored)
    loans_df = with_lookup(scored, "naics_sector", factors, "factor")
    factor = nullifzero("factor")
    calibrated_pd = scale_odds(col("predicted_pd"), factor)
    sectors_df = loans_df.groupBy("naics_sector").agg(
        count_if(is_resolved()).alias("resolved_loans"),
        count_if(is_defaulted()).alias("defaulted_loans"),
        F.max(factor).alias("odds_factor"),
        F.sum("expected_loss").alias("expected_loss"),
        F.sum(calibrated_pd * col("loan_amount")).alias("calibrated_expected_loss"),
    )
    return sectors_df.filter("0 < defaulted_loans AND defaulted_loans < resolved_loans")
