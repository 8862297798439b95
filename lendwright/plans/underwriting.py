"""Underwrite applications in batch and monitor the decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwright.actions import cached, run_concurrently
from lendwright.errors import JobError
from lendwright.operators import monitoring, reasons, underwriting, views
from lendwright.operators.scoring import (
    with_effects,
    with_explained_scores,
    with_probability,
)
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import Portfolio, open_portfolio
from lendwright.schemas import APPLICATIONS
from lendwright.sources.model_store import load_all_models
from lendwright.sources.scratch import materialize
from lendwright.sources.tables import read_table


def _decide_requests(
    portfolio: Portfolio, requests: DataFrame, scorecard: DataFrame
) -> DataFrame:
    valid_df = underwriting.accepted_requests(requests, scorecard, portfolio.policy)
    return underwriting.with_decisions(
        valid_df, portfolio.model, scorecard, portfolio.policy
    )


def _decide_all_requests(portfolio: Portfolio) -> DataFrame:
    return _decide_requests(
        portfolio, portfolio.requests(), materialize(portfolio.scorecard())
    )


def underwrite_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    applications: str | None = None,
    scorecard_table: str | None = None,
) -> DataFrame:
    """Validate, score and underwrite applications, and write the decisions with their reasons.

    Invalid applications are written to a separate table with their failed checks.
    ``applications`` overrides the portfolio's application table. ``scorecard_table`` names a
    precomputed scorecard, which avoids scanning the loans.
    """
    portfolio = open_portfolio(spark, data_dir)
    out = Outputs(spark, output_dir)
    policy = portfolio.policy
    requests = portfolio.requests(applications)
    stored_scorecard = read_table(spark, scorecard_table) if scorecard_table else None
    scorecard = (
        materialize(portfolio.scorecard())
        if stored_scorecard is None
        else stored_scorecard
    )
    with cached(underwriting.with_checks(requests, scorecard, policy)) as checked:
        valid_df = checked.filter("accepted")
        decisions = underwriting.with_decisions(
            valid_df, portfolio.model, scorecard, policy
        )
        stored_decisions, _ = run_concurrently(
            spark,
            lambda: out.store(
                "decisions", decisions.select(*underwriting.DECISION_COLUMNS)
            ),
            lambda: out.store(
                "invalid_applications", underwriting.get_invalid_requests(checked)
            ),
        )
    return stored_decisions


def assess_application(
    spark: SparkSession,
    data_dir: str,
    amount: float,
    term_months: int,
    sector: str,
    state: str,
) -> DataFrame:
    """Underwrite a single application without saving the decision; return one row per reason."""
    portfolio = open_portfolio(spark, data_dir)
    row = (0, None, None, float(amount), term_months, sector, state)
    request = spark.createDataFrame([row], APPLICATIONS)
    scorecard = materialize(portfolio.scorecard())
    checked = underwriting.with_checks(request, scorecard, portfolio.policy)
    if invalid_row := underwriting.get_invalid_requests(checked).first():
        raise JobError(
            f"the application fails the checks of its {invalid_row.failed_checks}"
        )
    effects = with_effects(request, portfolio.model)
    reasons_df = reasons.explain(effects, portfolio.industry_names(), portfolio.policy)
    assessed = _decide_requests(portfolio, request, scorecard).join(
        reasons_df, "application_id"
    )
    return assessed.orderBy("position").select(
        "decision_label",
        "predicted_pd",
        "expected_loss",
        "segment_default_rate_pct",
        "message",
    )


def validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each application's amount and term, and that its sector and state are in the portfolio."""
    portfolio = open_portfolio(spark, data_dir)
    known_segments = portfolio.known_segments()
    checked = underwriting.with_checks(
        portfolio.requests(), known_segments, portfolio.policy
    )
    return checked.select("application_id", *underwriting.CHECK_COLUMNS, "accepted")


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every application, valid or not, and include the sector and state coefficients."""
    portfolio = open_portfolio(spark, data_dir)
    return with_explained_scores(portfolio.requests(), portfolio.model).select(
        "application_id",
        "sector_coefficient",
        "state_coefficient",
        "predicted_pd",
        "expected_loss",
    )


def risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one to four plain-language risk reasons for each valid application."""
    portfolio = open_portfolio(spark, data_dir)
    requests = with_effects(portfolio.accepted_requests(), portfolio.model)
    return reasons.explain(requests, portfolio.industry_names(), portfolio.policy)


def application_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid states and sectors for an application, with display labels."""
    portfolio = open_portfolio(spark, data_dir)
    return views.application_domains(portfolio.loans(), portfolio.industry_names())


def manual_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-state manual review queue of large applications in Tighten segments."""
    portfolio = open_portfolio(spark, data_dir)
    return underwriting.build_review_queue(
        _decide_all_requests(portfolio), portfolio.policy
    )


def counteroffer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest qualifying term, if any, for each declined application."""
    portfolio = open_portfolio(spark, data_dir)
    return underwriting.find_counteroffers(
        _decide_all_requests(portfolio), portfolio.model, portfolio.policy
    )


def monthly_decision_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down application count, amount and expected loss by month, sector and decision."""
    return monitoring.decision_mix(
        _decide_all_requests(open_portfolio(spark, data_dir))
    )


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare underwriting decisions between each earlier model version and the live model."""
    portfolio = open_portfolio(spark, data_dir)
    models = load_all_models(portfolio.model_files())
    return monitoring.model_swap_impact(
        portfolio.requests(), portfolio.loans(), models, portfolio.policy
    )


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature and score drift of applications relative to the portfolio."""
    portfolio = open_portfolio(spark, data_dir)
    requests = with_probability(portfolio.accepted_requests(), portfolio.model)
    return monitoring.population_stability(
        requests, portfolio.scored_loans(), portfolio.policy
    )


def reason_band_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the reasons given to applicants against the portfolio's observed default rates."""
    portfolio = open_portfolio(spark, data_dir)
    loans = with_effects(portfolio.loans(), portfolio.model)
    return reasons.reason_band_default_rates(loans, portfolio.policy)
