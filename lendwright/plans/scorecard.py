"""Score the portfolio and derive a policy action per segment from its expected loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwright.actions import run_concurrently
from lendwright.operators import scorecard
from lendwright.operators.backtest import policy_backtest
from lendwright.operators.cleaning import clean_loans
from lendwright.operators.scoring import with_expected_loss, with_scores
from lendwright.operators.skew import repartition_if_needed
from lendwright.operators.totals import loan_totals
from lendwright.plans import outputs
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio, read_loans
from lendwright.plans.progress import running
from lendwright.policy import Policy
from lendwright.schemas import SEGMENT_KEYS
from lendwright.sources.exports import export_csv
from lendwright.sources.scratch import materialize


def _export_loss_summary(summary: DataFrame, out: Outputs) -> None:
    export_csv(summary, out.csv(outputs.LOSS_SUMMARY), ["naics_sector"], places=2)


def _publish_scorecard(
    scored_loans: DataFrame, policy: Policy, out: Outputs
) -> DataFrame:
    """Write the scorecard and export it with the loss summary, scanning the loans only once."""
    # With one row per segment, a single partition is enough and avoids further shuffles.
    totals = materialize(scorecard.segment_totals(scored_loans)).coalesce(1)
    scorecard_df = scorecard.build_scorecard(totals, policy)
    with running(out, "scorecard"):
        stored, *_ = run_concurrently(
            out.spark,
            lambda: out.store(outputs.SCORECARD, scorecard_df),
            lambda: export_csv(
                scorecard_df, out.csv(outputs.SCORECARD), SEGMENT_KEYS, places=2
            ),
            lambda: _export_loss_summary(scorecard.loss_summary(totals), out),
        )
    return stored


def publish_scorecard(
    spark: SparkSession, scored_table: str, output_dir: str
) -> DataFrame:
    """Build the scorecard and the loss summary from a loan table that has ``predicted_pd``.

    The loans are also written with ``expected_loss``, unless the input table is the output table
    and already has that column.
    """
    out = Outputs(spark, output_dir)
    input_df = read_loans(spark, scored_table)
    loans = with_expected_loss(input_df)
    if (
        scored_table != out.table(outputs.SCORED_LOANS)
        or "expected_loss" not in input_df.columns
    ):
        loans = out.store(outputs.SCORED_LOANS, loans)
    return _publish_scorecard(loans, open_portfolio(spark, output_dir).policy, out)


def score_portfolio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every loan with the live model's default probability and expected loss."""
    scored = open_portfolio(spark, data_dir).scored_loans()
    stored = Outputs(spark, output_dir).store(outputs.SCORED_LOANS, scored)
    return stored.select(
        "loan_id",
        *SEGMENT_KEYS,
        "status",
        "loan_amount",
        "predicted_pd",
        "expected_loss",
    )


def segment_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign Grow, Maintain or Tighten to each sector-state segment; write and export the result.

    Also writes the scored loans and the loss summary.
    """
    portfolio = open_portfolio(spark, data_dir)
    out = Outputs(spark, output_dir)
    scored = portfolio.scored_loans()
    stored, _ = run_concurrently(
        spark,
        lambda: _publish_scorecard(scored, portfolio.policy, out),
        lambda: out.store(outputs.SCORED_LOANS, scored),
    )
    return stored


def expected_loss_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate exposure and expected loss by sector, and export the summary."""
    totals = loan_totals(open_portfolio(spark, data_dir).scored_loans(), "naics_sector")
    summary = materialize(scorecard.loss_summary(totals))
    _export_loss_summary(summary, Outputs(spark, output_dir))
    return summary


def tighten_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether default rate, expected loss or both triggered each Tighten action."""
    portfolio = open_portfolio(spark, data_dir)
    return scorecard.tighten_causes(portfolio.segment_totals(), portfolio.policy)


def policy_cutoff_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action's portfolio coverage under alternative policy thresholds."""
    portfolio = open_portfolio(spark, data_dir)
    return scorecard.policy_grid(portfolio.segment_totals(), portfolio.policy)


def backtest_segment_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest start-of-year segment actions against the performance of that year's new loans."""
    portfolio = open_portfolio(spark, data_dir)
    loans = clean_loans(
        repartition_if_needed(portfolio.raw_loans()), carry=["statusdate"]
    )
    return policy_backtest(with_scores(loans, portfolio.model), portfolio.policy)
