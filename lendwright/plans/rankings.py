"""Observed default rates by sector, state, segment and period. These jobs do not require a model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendwright.actions import run_concurrently
from lendwright.operators import rankings
from lendwright.operators.totals import loan_totals, roll_up
from lendwright.plans import outputs
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio, read_loans
from lendwright.plans.progress import running
from lendwright.schemas import SEGMENT_KEYS
from lendwright.sources.exports import export_csv
from lendwright.sources.scratch import materialize, materialized

_RANKING_OUTPUTS = {
    "naics_sector": outputs.INDUSTRY_RANKING,
    "state": outputs.STATE_RANKING,
}


def _export_ranking(ranking: DataFrame, dimension: str, out: Outputs) -> None:
    export_csv(
        ranking,
        out.csv(_RANKING_OUTPUTS[dimension]),
        ["risk_rank", dimension],
        places=2,
    )


def _publish_ranking(loans: DataFrame, dimension: str, out: Outputs) -> DataFrame:
    ranking = materialize(rankings.risk_ranking(loans, dimension))
    _export_ranking(ranking, dimension, out)
    return ranking


def publish_rankings(spark: SparkSession, loan_table: str, output_dir: str) -> None:
    """Export the sector and state rankings from a single scan of the loan table."""
    loans = read_loans(spark, loan_table)
    out = Outputs(spark, output_dir)
    with running(out, "rankings"), materialized(
        loan_totals(loans, *SEGMENT_KEYS)
    ) as totals:
        # With only one row per segment, coalesce to a single partition to avoid a shuffle.
        ranked = {
            dim: rankings.rank_by_default_rate(roll_up(totals.coalesce(1), dim), dim)
            for dim in _RANKING_OUTPUTS
        }
        run_concurrently(
            spark,
            *(
                partial(_export_ranking, ranking, dim, out)
                for dim, ranking in ranked.items()
            ),
        )


def industry_risk_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank industry sectors by observed default rate, and export the ranking."""
    loans = open_portfolio(spark, data_dir).loans()
    return _publish_ranking(loans, "naics_sector", Outputs(spark, output_dir))


def state_risk_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank states by observed default rate, and export the ranking."""
    return _publish_ranking(
        open_portfolio(spark, data_dir).loans(), "state", Outputs(spark, output_dir)
    )


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lending volume and observed default rate by approval year."""
    return rankings.yearly_trends(open_portfolio(spark, data_dir).loans())


def trailing_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's default rate and risk rank over trailing 12-month approval cohorts."""
    return rankings.trailing_default_rates(open_portfolio(spark, data_dir).loans())


def segment_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use confidence intervals to classify segment default rates as high, low or inconclusive."""
    portfolio = open_portfolio(spark, data_dir)
    return rankings.rate_intervals(portfolio.loans(), portfolio.policy)
