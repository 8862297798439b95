"""Risk exposure jobs: loan, borrower and lender exposure, stress tests and survival analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, year

from lendwright.functions.literals import typed_literal
from lendwright.modeling import severity, survival
from lendwright.modeling.tail_loss import tail_losses
from lendwright.operators import borrowers, losses
from lendwright.operators.cleaning import clean_loans
from lendwright.operators.lenders import lender_performance
from lendwright.operators.sampling import sample_by_segment
from lendwright.operators.scoring import with_scores
from lendwright.operators.skew import repartition_if_needed
from lendwright.plans.portfolio import open_portfolio
from lendwright.sources.scratch import materialize


def _load_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.loan_lifetimes(
        repartition_if_needed(open_portfolio(spark, data_dir).raw_loans())
    )


def top_loss_loans_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watch list of the top ten open loans by expected loss in each Tighten segment."""
    portfolio = open_portfolio(spark, data_dir)
    return losses.build_watch_list(portfolio.scored_loans(), portfolio.scorecard())


def loss_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of expected loss in the top 1%, 2%, etc. of all loans."""
    return losses.concentration_curve(open_portfolio(spark, data_dir).scored_loans())


def stressed_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected loss of open loans per sector under stressed default odds."""
    portfolio = open_portfolio(spark, data_dir)
    return losses.stressed_losses(portfolio.scored_loans(), portfolio.policy)


def portfolio_tail_loss(
    spark: SparkSession, data_dir: str, correlation: float = 0.12
) -> DataFrame:
    """Estimate tail loss on open loans under correlated defaults, and each state's contribution."""
    return tail_losses(open_portfolio(spark, data_dir).scored_loans(), correlation)


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of amount, default probability and expected loss, per sector and overall."""
    return losses.loan_quantiles(
        repartition_if_needed(open_portfolio(spark, data_dir).scored_loans())
    )


def representative_loan_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 10% stratified sample of the loan book that covers every segment."""
    return sample_by_segment(open_portfolio(spark, data_dir).loans())


def borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure, open expected loss and past defaults per borrower with multiple loans."""
    return borrowers.repeat_borrowers(
        repartition_if_needed(open_portfolio(spark, data_dir).scored_loans())
    )


def link_borrower_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve borrower name variants to firms and add the firm's total exposure to each loan."""
    return borrowers.link_firms(
        repartition_if_needed(open_portfolio(spark, data_dir).loans())
    )


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct borrower counts per segment, sector, state and overall."""
    return borrowers.distinct_borrowers(
        repartition_if_needed(open_portfolio(spark, data_dir).loans())
    )


def lender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lenders with more defaults than predicted from their loan amounts, terms and segments."""
    portfolio = open_portfolio(spark, data_dir)
    loans = clean_loans(
        repartition_if_needed(portfolio.raw_loans()), carry=["bankname"]
    )
    return lender_performance(with_scores(loans, portfolio.model))


def realized_loss_given_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare realized loss given default (LGD) per sector with the assumed 100%."""
    return losses.loss_given_default(open_portfolio(spark, data_dir).raw_loans())


def train_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a loss severity model and scale each loan's expected loss by its predicted LGD."""
    portfolio = open_portfolio(spark, data_dir)
    loans = clean_loans(
        repartition_if_needed(portfolio.raw_loans()), carry=["chargeoffamount"]
    )
    observed = materialize(
        severity.with_observed_share(loans).drop("borr_name", "program")
    )
    predicted = severity.with_predicted_share(observed, portfolio.policy)
    return with_scores(predicted, portfolio.model).selectExpr(
        "loan_id",
        "split",
        "observed_share",
        "predicted_share",
        "expected_loss",
        "expected_loss * predicted_share AS adjusted_loss",
    )


def default_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves per sector: the share of loans reaching each age without default."""
    return survival.survival_curve(_load_lifetimes(spark, data_dir), "naics_sector")


def vintage_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves per approval year, to compare vintages at the same loan age."""
    lifetimes = _load_lifetimes(spark, data_dir).withColumn(
        "vintage", year("approval_date")
    )
    return survival.survival_curve(lifetimes, "vintage")


def fit_default_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate default hazard ratios for amount and term from open and resolved loans."""
    model = survival.fit_hazard_model(_load_lifetimes(spark, data_dir))
    coefficients = {
        name: model.coefficients.get(name) for name in survival.HAZARD_FEATURES
    }
    coefficients_df = spark.range(0, 1, 1, 1).select(
        explode(typed_literal(coefficients, "map<string, double>"))
    )
    return coefficients_df.selectExpr(
        "key AS feature",
        "exp(value) AS hazard_ratio",
        f"{model.loans}L AS loans",
        f"{model.defaults}L AS defaults",
    )


def forecast_open_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one-year and lifetime default probability and expected loss for each open loan."""
    lifetimes = materialize(
        _load_lifetimes(spark, data_dir).drop("borr_name", "program")
    )
    return survival.forecast_defaults(lifetimes, survival.fit_hazard_model(lifetimes))
