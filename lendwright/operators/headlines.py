"""KPIs and top-N rankings for the portfolio's headline report.

``totals`` is any ``loan_totals`` output at a fine enough grain, such as the segment totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, expr, lit, row_number
from pyspark.sql.window import Window

from lendwright.functions.formats import (
    format_grouped_number,
    format_millions,
    percent,
    sector_title,
    format_thousands,
)
from lendwright.operators.lookups import with_industry_name
from lendwright.operators.totals import roll_up
from lendwright.policy import GROW, TIGHTEN

TOP_N = 3

# Default recommendations, shown when no segment is marked Grow or Tighten.
FALLBACK_GROW_SECTORS = "Healthcare, Professional Services"
FALLBACK_TIGHTEN_SECTORS = "Accommodation & Food Services, Retail Trade"


def compute_kpis(totals: DataFrame) -> DataFrame:
    """Return size, default rate and expected loss in one row. Division by zero yields null."""
    portfolio_totals = roll_up(totals).fillna(0)
    return portfolio_totals.selectExpr(
        "total_loans",
        "total_portfolio_amount",
        "try_divide(total_portfolio_amount, total_loans) AS avg_loan_amount",
        "try_divide(defaulted_loans, resolved_loans) * 100 AS default_rate_pct",
        "total_expected_loss",
        "try_divide(total_expected_loss, total_portfolio_amount) * 100 AS expected_loss_ratio_pct",
    )


def industry_exposure(totals: DataFrame, industry_names: DataFrame) -> DataFrame:
    """Return exposure and expected loss for each sector, with its display name."""
    return with_industry_name(
        roll_up(totals, "naics_sector"), industry_names
    ).selectExpr(
        "naics_sector",
        "total_portfolio_amount AS portfolio_amt",
        "total_expected_loss AS expected_loss",
        "industry_name AS industry",
    )


def _top_n_by_measure(totals: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    """Return the top ``n`` keys by the sum of ``measure``, breaking ties by ascending key."""
    order = [desc(measure), asc(key)]
    top = (
        totals.groupBy(key).agg(F.sum(measure).alias(measure)).orderBy(*order).limit(n)
    )
    return top.select(
        row_number().over(Window.orderBy(*order)).alias("position"), key, measure
    )


def _top_sectors_for_action(
    scorecard: DataFrame, industry_names: DataFrame, action: str, measure: str, n: int
) -> DataFrame:
    segments = scorecard.filter(col("recommended_action") == action)
    top = with_industry_name(
        _top_n_by_measure(segments, "naics_sector", measure, n), industry_names
    )
    return top.select("position", "naics_sector", "industry_name", measure)


def top_grow_sectors(
    scorecard: DataFrame, industry_names: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the sectors with the most loans in segments marked Grow."""
    return _top_sectors_for_action(scorecard, industry_names, GROW, "total_loans", n)


def top_tighten_sectors(
    scorecard: DataFrame, industry_names: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the sectors with the highest expected loss in segments marked Tighten."""
    return _top_sectors_for_action(
        scorecard, industry_names, TIGHTEN, "total_expected_loss", n
    )


def top_loss_states(totals: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the states with the highest expected loss."""
    return _top_n_by_measure(totals, "state", "total_expected_loss", n)


def _format_top_list(ranking: DataFrame, entry: Column, fallback: str) -> Column:
    """Format a ranking as a comma-separated string, or return ``fallback`` if it is empty."""
    joined = expr("listagg(entry, ', ') WITHIN GROUP (ORDER BY position)")
    return coalesce(
        ranking.withColumn("entry", entry).agg(joined).scalar(), lit(fallback)
    )


def executive_summary(
    totals: DataFrame, scorecard: DataFrame, industry_names: DataFrame
) -> DataFrame:
    """Return one formatted row of KPIs, sectors to grow or tighten, and states to watch."""
    grow = top_grow_sectors(scorecard, industry_names)
    tighten = top_tighten_sectors(scorecard, industry_names)
    return compute_kpis(totals).select(
        format_millions(col("total_portfolio_amount"), 1).alias("portfolio_size"),
        format_grouped_number("total_loans", 0).alias("total_loans"),
        percent("default_rate_pct").alias("default_rate"),
        format_millions(col("total_expected_loss"), 2).alias("expected_loss"),
        percent("expected_loss_ratio_pct").alias("expected_loss_ratio"),
        format_thousands(col("avg_loan_amount"), 1).alias("avg_loan_size"),
        _format_top_list(grow, sector_title(), FALLBACK_GROW_SECTORS).alias(
            "grow_sectors"
        ),
        _format_top_list(tighten, sector_title(), FALLBACK_TIGHTEN_SECTORS).alias(
            "tighten_sectors"
        ),
        _format_top_list(top_loss_states(totals), col("state"), "").alias(
            "loss_states"
        ),
    )
