"""Portfolio reports: summary KPIs, heatmap matrices, scorecard views and ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwright.operators import headlines, views
from lendwright.operators.totals import loan_totals
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio
from lendwright.schemas import ALL
from lendwright.sources.exports import export_csv
from lendwright.sources.scratch import materialize


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize portfolio KPIs and the sectors and states to grow, tighten or monitor."""
    portfolio = open_portfolio(spark, data_dir)
    totals = materialize(portfolio.segment_totals())
    scorecard = portfolio.scorecard(totals)
    return headlines.executive_summary(totals, scorecard, portfolio.industry_names())


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, default rate and expected loss of the whole portfolio."""
    return headlines.compute_kpis(
        loan_totals(open_portfolio(spark, data_dir).scored_loans())
    )


def top_grow_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sectors by loan count in Grow segments."""
    portfolio = open_portfolio(spark, data_dir)
    return headlines.top_grow_sectors(portfolio.scorecard(), portfolio.industry_names())


def top_tighten_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sectors by expected loss in Tighten segments."""
    portfolio = open_portfolio(spark, data_dir)
    return headlines.top_tighten_sectors(
        portfolio.scorecard(), portfolio.industry_names()
    )


def top_loss_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three states by expected loss."""
    scored = open_portfolio(spark, data_dir).scored_loans()
    return headlines.top_loss_states(loan_totals(scored, "state"))


def industry_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's exposure, expected loss and display name."""
    portfolio = open_portfolio(spark, data_dir)
    totals = loan_totals(portfolio.scored_loans(), "naics_sector")
    return headlines.industry_exposure(totals, portfolio.industry_names())


def _export_grid(
    spark: SparkSession, data_dir: str, measure: str, export_path: str
) -> DataFrame:
    """Export the matrix of a scorecard measure in wide format and return it in long format."""
    portfolio = open_portfolio(spark, data_dir)
    segments = materialize(
        portfolio.scorecard().select("state", "naics_sector", measure)
    )
    labels = views.sector_labels(segments, portfolio.industry_names())
    export_csv(
        views.wide_grid(segments, measure, labels), export_path, ["state"], places=2
    )
    return views.grid_cells(segments, measure, labels)


def default_rate_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the state-by-sector default rate matrix and return it in long format."""
    export_path = Outputs(spark, output_dir).csv("default_rate_matrix")
    return _export_grid(spark, data_dir, "observed_default_rate_pct", export_path)


def expected_loss_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the state-by-sector expected loss matrix and return it in long format."""
    export_path = Outputs(spark, output_dir).csv("expected_loss_matrix")
    return _export_grid(spark, data_dir, "total_expected_loss", export_path)


def scorecard_report(
    spark: SparkSession,
    data_dir: str,
    state: str = ALL,
    sector: str = ALL,
    action: str = ALL,
) -> DataFrame:
    """Format the scorecard for analysts, optionally filtered by state, sector or action."""
    portfolio = open_portfolio(spark, data_dir)
    selected = views.select_segments(portfolio.scorecard(), state, sector, action)
    return views.scorecard_report(selected, portfolio.industry_names())


def filter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each saved state, sector and action filter to the scorecard."""
    portfolio = open_portfolio(spark, data_dir)
    return views.apply_saved_filters(
        portfolio.scorecard(), portfolio.scorecard_filters()
    )


def scorecard_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states, sectors and actions available as scorecard filter values."""
    return views.scorecard_domains(open_portfolio(spark, data_dir).scorecard())


def risk_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total defaults, exposure and expected loss by every combination of sector, state and year."""
    return views.subtotals(open_portfolio(spark, data_dir).scored_loans())


def query_portfolio(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL over the tables ``{loans}``, ``{scored_loans}`` and ``{scorecard}``."""
    portfolio = open_portfolio(spark, data_dir)
    loaders = (portfolio.loans, portfolio.scored_loans, portfolio.scorecard)
    tables = {
        loader.__name__: loader()
        for loader in loaders
        if f"{{{loader.__name__}}}" in sql
    }
    return spark.sql(sql, **tables)
