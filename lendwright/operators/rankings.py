"""Observed default rates: rankings, trends and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr, trunc, when, year
from pyspark.sql.window import Window

from lendwright.functions.measures import (
    default_rate_pct,
    ratio_or_zero,
    wilson_interval_pct,
)
from lendwright.operators.totals import loan_totals
from lendwright.policy import STANDARD_POLICY, Policy
from lendwright.schemas import SEGMENT_KEYS


def risk_ranking(loans: DataFrame, dimension: str) -> DataFrame:
    """Rank sectors or states by default rate, with rank 1 as the riskiest."""
    return rank_by_default_rate(loan_totals(loans, dimension), dimension)


def rank_by_default_rate(totals: DataFrame, dimension: str) -> DataFrame:
    """Compute ``risk_ranking`` from pre-aggregated sector or state totals.

    Dense ranks are computed on the unrounded rates. Output values are then rounded half away from
    zero. The unpartitioned window only processes one row per sector or state.
    """
    rate = default_rate_pct()
    return totals.select(
        dimension,
        "total_loans",
        "defaulted_loans",
        "resolved_loans",
        F.round(rate, 2).alias("default_rate_pct"),
        expr("round(total_portfolio_amount / total_loans, 2) AS avg_loan_amount"),
        F.round("total_portfolio_amount", 2).alias("total_portfolio_amount"),
        dense_rank()
        .over(Window.orderBy(rate.desc()))
        .cast("bigint")
        .alias("risk_rank"),
    )


def yearly_trends(loans: DataFrame) -> DataFrame:
    """Compute lending volume and default rate per calendar year of approval."""
    return loan_totals(loans, year("approval_date").alias("year")).select(
        "year",
        "total_loans",
        col("total_portfolio_amount").alias("total_portfolio"),
        "defaulted_loans",
        "resolved_loans",
        (ratio_or_zero("defaulted_loans", "resolved_loans") * 100).alias(
            "default_rate"
        ),
    )


def trailing_default_rates(loans: DataFrame, months: int = 12) -> DataFrame:
    """Compute each sector's monthly default rate and rank over the trailing ``months`` months."""
    monthly = loan_totals(
        loans, "naics_sector", trunc("approval_date", "month").alias("month")
    )
    window = Window.partitionBy("naics_sector").orderBy(
        expr("year(month) * 12 + month(month)")
    )
    trailing_window = window.rangeBetween(1 - months, 0)
    cohorts = monthly.select(
        "naics_sector",
        "month",
        col("total_loans").alias("month_loans"),
        F.sum("defaulted_loans").over(trailing_window).alias("defaulted_loans"),
        F.sum("resolved_loans").over(trailing_window).alias("resolved_loans"),
        F.sum("total_portfolio_amount").over(trailing_window).alias("cohort_amount"),
    ).withColumn("default_rate_pct", default_rate_pct())
    rank_window = Window.partitionBy("month").orderBy(desc("default_rate_pct"))
    return cohorts.withColumn(
        "risk_rank", dense_rank().over(rank_window).cast("bigint")
    )


def rate_intervals(
    loans: DataFrame, policy: Policy = STANDARD_POLICY, z: float = 1.96
) -> DataFrame:
    """Compute each segment's Wilson interval and classify it against the policy's thresholds."""
    lower, upper = wilson_interval_pct(col("defaulted_loans"), col("resolved_loans"), z)
    intervals = loan_totals(loans, *SEGMENT_KEYS).select(
        *SEGMENT_KEYS,
        "defaulted_loans",
        "resolved_loans",
        lower.alias("lower_pct"),
        upper.alias("upper_pct"),
    )
    lower = col("lower_pct")
    upper = col("upper_pct")
    evidence = (
        when(lower > policy.tighten_above_pct, "high")
        .when(upper < policy.grow_below_pct, "low")
        .when(
            (lower >= policy.grow_below_pct) & (upper <= policy.tighten_above_pct),
            "middle",
        )
        .otherwise("unclear")
    )
    return intervals.withColumn("evidence", evidence)
