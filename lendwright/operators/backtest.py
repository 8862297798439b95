"""Backtest the segment policy using point-in-time data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    when,
    year,
)

from lendwright.functions.dates import parse_date
from lendwright.functions.measures import default_rate_pct, is_defaulted, total
from lendwright.operators.scorecard import with_actions
from lendwright.operators.totals import loan_aggregates, rollup_aggregates
from lendwright.policy import MAINTAIN, STANDARD_POLICY, Policy
from lendwright.schemas import SEGMENT_KEYS
from lendwright.sources.scratch import materialize


def policy_backtest(
    scored_loans: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Aggregate loan outcomes by vintage and by the segment's action at the start of that year.

    Each year's scorecard covers earlier vintages. It counts an outcome only if ``statusdate`` lies
    between the loan's approval and the start of that year. A segment without earlier loans
    defaults to Maintain. The loans are scanned once; only their totals are exploded across years.
    """
    parsed = scored_loans.withColumn("seen", parse_date(col("statusdate")))
    outcome_year = expr("if(seen >= approval_date, year(seen), NULL) AS outcome_year")
    defaulted_amount = total(when(is_defaulted(), col("loan_amount"))).alias(
        "defaulted_amount"
    )
    by_cohort = parsed.groupBy(
        *SEGMENT_KEYS, year("approval_date").alias("vintage"), outcome_year
    )
    cohorts = materialize(by_cohort.agg(*loan_aggregates(parsed), defaulted_amount))

    point_in_time_totals = (
        cohorts.withColumn("years", cohorts.agg(collect_set("vintage")).scalar())
        .withColumn("year", explode("years"))
        .filter("vintage < year")
        .groupBy("year", *SEGMENT_KEYS)
        .agg(
            expr("sum(total_expected_loss) AS total_expected_loss"),
            expr("sum(if(outcome_year < year, defaulted_loans, 0)) AS defaulted_loans"),
            expr("sum(if(outcome_year < year, resolved_loans, 0)) AS resolved_loans"),
        )
    )
    actions = with_actions(point_in_time_totals, policy, ["year"]).select(
        "year", *SEGMENT_KEYS, "recommended_action"
    )
    outcomes = (
        cohorts.withColumnRenamed("vintage", "year")
        .join(actions, ["year", *SEGMENT_KEYS], "left")
        .fillna(MAINTAIN, "recommended_action")
        .groupBy("year", "recommended_action")
        .agg(
            count_distinct(*SEGMENT_KEYS).alias("segments"),
            F.sum("defaulted_amount").alias("defaulted_amount"),
            *rollup_aggregates(cohorts),
        )
    )
    return outcomes.select(
        "year",
        "recommended_action",
        "segments",
        "total_loans",
        "total_portfolio_amount",
        "defaulted_loans",
        "resolved_loans",
        "defaulted_amount",
        default_rate_pct().alias("default_rate_pct"),
    )
