"""Simulate tail losses on open loans with a one-factor Gaussian model of correlated defaults.

Conditional on the systematic factor Z, loans default independently. The few hundred largest risk
contributors are simulated individually. The remaining loss is approximated by a normal
distribution, with mean and variance derived from totals by state and default probability. Loans
are therefore only aggregated, and the simulation cost does not depend on portfolio size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    greatest,
    lit,
    log,
    rint,
    when,
)

from lendwright.functions.literals import typed_literal
from lendwright.functions.measures import is_open, sigmoid
from lendwright.schemas import ALL
from lendwright.workers import Columns, map_partitions

MAX_UNPOOLED_LOANS = 300
# Stratified sampling: Z takes one value per equal-probability stratum, shared by its scenarios.
STRATA, SCENARIOS_PER_STRATUM = 2000, 400
# Pooled loans are grouped by their log-odds, rounded to this step.
_LOG_ODDS_STEP = 0.01
# Probabilities of 0 and 1 have no finite log-odds, so clip them by these margins.
_NEXT_TO_ZERO, _NEXT_TO_ONE = 1e-100, 1e-15
_NORMAL = NormalDist()
_normal_cdf = np.vectorize(lambda x: math.erfc(-x / math.sqrt(2)) / 2, otypes=[float])


@dataclass(frozen=True)
class _PooledPortfolio:
    """The aggregated portfolio. Each row is one loan or a pool sharing a state and risk bucket."""

    states: np.ndarray
    state_of: np.ndarray
    thresholds: np.ndarray
    threshold_of: np.ndarray
    is_single: np.ndarray
    amounts: np.ndarray
    squared_amounts: np.ndarray
    correlation: float

    def scenarios(self, stratum: int) -> np.ndarray:
        """Simulate losses by state, one row per scenario, using ``stratum`` as the random seed."""
        systematic_shock = _NORMAL.inv_cdf((stratum + 0.5) / STRATA) * math.sqrt(
            self.correlation
        )
        conditional_probs = _normal_cdf(
            (self.thresholds - systematic_shock) / math.sqrt(1 - self.correlation)
        )
        prob = conditional_probs[self.threshold_of]
        is_single = self.is_single
        pooled_prob = prob * ~is_single
        means = np.bincount(self.state_of, pooled_prob * self.amounts)
        variances = np.bincount(
            self.state_of, pooled_prob * (1 - prob) * self.squared_amounts
        )

        rng = np.random.default_rng(stratum)
        losses = rng.normal(
            means, np.sqrt(variances), (SCENARIOS_PER_STRATUM, len(means))
        )
        scenario, loan = np.nonzero(
            rng.random((len(losses), is_single.sum())) < prob[is_single]
        )
        np.add.at(
            losses,
            (scenario, self.state_of[is_single][loan]),
            self.amounts[is_single][loan],
        )
        return losses


def tail_losses(
    scored_loans: DataFrame,
    correlation: float = 0.12,
    confidence_pcts: Sequence[int] = (95, 99),
) -> DataFrame:
    """Estimate portfolio value at risk (VaR) and expected shortfall at each confidence level.

    A state's ``tail_loss`` is its mean loss over the scenarios at or above the portfolio VaR, so
    the states sum to the portfolio row. Only open loans with a positive amount are included, and
    loss given default is 100%. Results are deterministic across runs.
    """
    exposures = scored_loans.filter(is_open() & (col("loan_amount") > 0))
    totals = exposures.rollup("state").agg(
        count("*").alias("open_loans"), F.sum("expected_loss").alias("expected_loss")
    )
    spark = exposures.sparkSession
    portfolio = spark.sparkContext.broadcast(
        _pool_small_exposures(exposures, correlation)
    )
    strata = spark.range(STRATA if len(portfolio.value.states) else 0)

    def simulate_scenarios(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            portfolio.value.scenarios(n)
            for batch in batches
            for n in batch["id"].to_pylist()
        )

    def simulate_portfolio_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        return ({"loss": losses.sum(axis=1)} for losses in simulate_scenarios(batches))

    var_indices = [
        (100 - pct) * STRATA * SCENARIOS_PER_STRATUM // 100 for pct in confidence_pcts
    ]
    simulated = map_partitions(strata, simulate_portfolio_losses, "loss double")
    top_losses = (
        simulated.orderBy(desc("loss"))
        .limit(max(var_indices) + 1)
        .toArrow()["loss"]
        .to_numpy()
    )
    var_thresholds = top_losses[var_indices] if len(top_losses) else top_losses

    def sum_tail_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        state_labels = [*portfolio.value.states, ALL]
        for losses in simulate_scenarios(batches):
            losses = np.column_stack([losses, losses.sum(axis=1)])
            for level, threshold in enumerate(var_thresholds):
                if len(tail := losses[losses[:, -1] >= threshold]):
                    yield {
                        "level": [level] * len(state_labels),
                        "state": state_labels,
                        "scenarios": [len(tail)] * len(state_labels),
                        "loss": tail.sum(axis=0),
                    }

    tail_sums = map_partitions(
        strata, sum_tail_losses, "level int, state string, scenarios int, loss double"
    )
    tail_means = tail_sums.groupBy("level", "state").agg(
        expr("sum(loss) / sum(scenarios) AS tail_loss")
    )
    return tail_means.join(totals.fillna(ALL, "state"), "state").select(
        get(typed_literal(list(confidence_pcts), "array<int>"), "level").alias(
            "confidence_pct"
        ),
        "state",
        "open_loans",
        "expected_loss",
        get(typed_literal(var_thresholds.tolist(), "array<double>"), "level").alias(
            "book_value_at_risk"
        ),
        "tail_loss",
    )


def _pool_small_exposures(exposures: DataFrame, correlation: float) -> _PooledPortfolio:
    """Pool all loans except those with the highest loss volatility in a downturn."""
    prob = col("predicted_pd")
    volatility = col("loan_amount") * F.pow(prob * (1 - prob), 0.25)
    top_loans = (
        exposures.orderBy(volatility.desc(), "loan_id")
        .select("loan_id")
        .limit(MAX_UNPOOLED_LOANS)
    )
    unpooled_id = when(
        col("loan_id").isin([row[0] for row in top_loans.collect()]), col("loan_id")
    )

    odds = greatest(prob, lit(_NEXT_TO_ZERO)) / greatest(1 - prob, lit(_NEXT_TO_ONE))
    binned_prob = sigmoid(rint(log(odds) / _LOG_ODDS_STEP) * _LOG_ODDS_STEP)
    pools = exposures.groupBy(
        "state", unpooled_id.alias("single"), binned_prob.alias("chance")
    ).agg(
        F.sum("loan_amount").alias("amount"),
        expr("sum(loan_amount * loan_amount) AS squared"),
    )
    # Safe to collect: at most one row per state and log-odds bucket, plus the unpooled loans.
    table = pools.toArrow().sort_by([(name, "ascending") for name in pools.columns])
    unique_probs, threshold_indices = np.unique(
        table["chance"].to_numpy(), return_inverse=True
    )
    return _PooledPortfolio(
        *np.unique(table["state"].to_numpy(), return_inverse=True),
        np.array([_NORMAL.inv_cdf(value) for value in unique_probs]),
        threshold_indices,
        table["single"].is_valid().to_numpy(),
        table["amount"].to_numpy(),
        table["squared"].to_numpy(),
        correlation,
    )
