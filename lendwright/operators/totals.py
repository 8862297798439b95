"""Additive aggregates shared by all rankings, scorecards and reports.

These are plain counts and sums, so Spark partially aggregates them before the shuffle and skewed
groups add no extra cost. Aggregates that a report does not select are pruned, along with their
input columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from lendwright.functions.measures import is_defaulted, is_resolved

TOTAL_COLUMNS = (
    "total_loans",
    "defaulted_loans",
    "resolved_loans",
    "total_portfolio_amount",
    "total_expected_loss",
)


def loan_aggregates(loans: DataFrame) -> list[Column]:
    """Return the aggregates for ``TOTAL_COLUMNS``, omitting expected loss for unscored loans."""
    measures = [
        count("*").alias("total_loans"),
        count_if(is_defaulted()).alias("defaulted_loans"),
        count_if(is_resolved()).alias("resolved_loans"),
        F.sum("loan_amount").alias("total_portfolio_amount"),
    ]
    if "expected_loss" in loans.columns:
        measures.append(F.sum("expected_loss").alias("total_expected_loss"))
    return measures


def loan_totals(loans: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` grouped by ``keys``."""
    return loans.groupBy(*keys).agg(*loan_aggregates(loans))


def rollup_aggregates(totals: DataFrame) -> list[Column]:
    """Return the aggregates that roll ``loan_totals`` up to a coarser grain."""
    return [
        expr(f"sum({name}) AS {name}")
        for name in TOTAL_COLUMNS
        if name in totals.columns
    ]


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll ``loan_totals`` up to a coarser grain without rescanning the loans."""
    return totals.groupBy(*keys).agg(*rollup_aggregates(totals))
