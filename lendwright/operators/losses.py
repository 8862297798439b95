"""Expected loss concentration, stress testing and realized losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.window import Window

from lendwright.functions.literals import typed_literal
from lendwright.functions.measures import is_defaulted, is_open, scale_odds, total
from lendwright.functions.numbers import parse_amount
from lendwright.operators.cleaning import clean_loans
from lendwright.operators.skew import coalesce_for_sketches, with_tiles
from lendwright.policy import STANDARD_POLICY, TIGHTEN, Policy
from lendwright.schemas import ALL, SEGMENT_KEYS

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000


def _expected_loss_order() -> list[Column]:
    return [desc("expected_loss"), asc("loan_id")]


def build_watch_list(
    scored_loans: DataFrame, scorecard: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` open loans by expected loss in each segment marked Tighten.

    Spark applies the limit in every task before the shuffle, so a large segment shuffles only
    ``n`` loans per task.
    """
    rank_window = Window.partitionBy(*SEGMENT_KEYS).orderBy(*_expected_loss_order())
    tighten_segments = scorecard.filter(col("recommended_action") == TIGHTEN).select(
        *SEGMENT_KEYS
    )
    return (
        scored_loans.filter(is_open())
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= n)
        .join(tighten_segments, list(SEGMENT_KEYS))
        .select(
            *SEGMENT_KEYS,
            "position",
            "loan_id",
            "borr_name",
            "loan_amount",
            "expected_loss",
        )
    )


def concentration_curve(scored_loans: DataFrame) -> DataFrame:
    """Compute the exact share of expected loss in the top 1%, 2%, ... 100% of all loans."""
    losses = scored_loans.select("loan_id", "loan_amount", "expected_loss")
    by_tile = with_tiles(losses, _expected_loss_order(), 100).groupBy("tile")
    tiles = by_tile.agg(
        count("*").alias("loans"),
        F.sum("loan_amount").alias("amount"),
        F.sum("expected_loss").alias("loss"),
        F.min("expected_loss").alias("smallest_expected_loss"),
    )
    running_window = Window.orderBy("tile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    loss = F.sum("loss")
    curve = tiles.select(
        # With fewer than 100 loans, forward-fill empty tiles from the preceding tile.
        sequence("tile", lead("tile", 1, 101).over(running_window) - 1).alias(
            "top_pct"
        ),
        F.sum("loans").over(running_window).alias("loans"),
        F.sum("amount").over(running_window).alias("cumulative_amount"),
        loss.over(running_window).alias("cumulative_expected_loss"),
        "smallest_expected_loss",
        (try_divide(loss.over(running_window), loss.over(full_window)) * 100).alias(
            "loss_share_pct"
        ),
    )
    return curve.withColumn("top_pct", explode("top_pct"))


def stressed_losses(
    scored_loans: DataFrame,
    policy: Policy = STANDARD_POLICY,
    odds_pcts: Sequence[int] = (100, 150, 200, 300),
) -> DataFrame:
    """Compute open loans' expected loss per sector, scaling default odds by each percentage."""

    def aggregate_scenario(odds_pct: int) -> Column:
        stressed_pd = scale_odds(col("predicted_pd"), odds_pct / 100)
        return struct(
            lit(odds_pct).alias("odds_pct"),
            "naics_sector",
            count("*").alias("open_loans"),
            F.sum("loan_amount").alias("open_amount"),
            F.sum(stressed_pd * col("loan_amount")).alias("stressed_loss"),
            count_if(stressed_pd > policy.tighten_above_pct / 100).alias(
                "loans_above_limit"
            ),
        )

    by_sector = scored_loans.filter(is_open()).groupBy("naics_sector")
    scenarios = by_sector.agg(
        array(*map(aggregate_scenario, odds_pcts)).alias("scenarios")
    )
    return scenarios.select(inline("scenarios"))


def loan_quantiles(
    scored_loans: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of amount, probability and expected loss, per sector and overall."""
    measures = ["loan_amount", "predicted_pd", "expected_loss"]
    quantiles = [percentile / 100 for percentile in percentiles]
    sketches = (
        coalesce_for_sketches(scored_loans)
        .rollup("naics_sector")
        .agg(
            count("*").alias("loans"),
            *(
                percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias(name)
                for name in measures
            ),
        )
    )
    by_measure = sketches.unpivot(
        ["naics_sector", "loans"], measures, "measure", "estimates"
    )
    estimates = map_from_arrays(
        typed_literal(list(percentiles), "array<int>"), "estimates"
    )
    exploded = by_measure.select(
        "*", explode(estimates).alias("percentile", "estimate")
    )
    return exploded.fillna(ALL, "naics_sector").select(
        "naics_sector", "measure", "percentile", "loans", "estimate"
    )


def realized_loss() -> Column:
    """Return a defaulted loan's charge-off, clamped between 0 and the loan amount.

    The result is null unless the loan defaulted and has a positive amount. A missing or
    unparseable ``chargeoffamount`` also yields null rather than a zero loss.
    """
    charge_off = parse_amount(col("chargeoffamount"))
    amount = col("loan_amount")
    is_measurable = is_defaulted() & (amount > 0) & charge_off.isNotNull()
    return when(is_measurable, greatest(least(charge_off, amount), lit(0.0)))


def loss_given_default(records: DataFrame) -> DataFrame:
    """Compute dollar-weighted loss given default per sector, over defaults with a known loss."""
    loans = clean_loans(records, carry=["chargeoffamount"])
    defaults = loans.filter(is_defaulted() & (col("loan_amount") > 0))
    by_sector = defaults.withColumn("loss", realized_loss()).groupBy("naics_sector")
    sectors = by_sector.agg(
        count("*").alias("defaulted_loans"),
        count("loss").alias("measured_loans"),
        total(when(isnotnull("loss"), col("loan_amount"))).alias("measured_amount"),
        total("loss").alias("realized_loss"),
    )
    lgd_pct = try_divide("realized_loss", "measured_amount") * 100
    return sectors.withColumn("loss_given_default_pct", lgd_pct)
