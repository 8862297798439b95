"""The segment scorecard: a Grow, Maintain or Tighten action for each sector and state.

Everything downstream of ``segment_totals`` operates on one row per segment. That table's size is
bounded by the number of two-character codes, not by the number of loans.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, map_from_arrays, when
from pyspark.sql.window import Window

from lendwright.functions.formats import round_half_even
from lendwright.functions.literals import typed_literal
from lendwright.functions.measures import default_rate_pct
from lendwright.operators.totals import loan_totals, roll_up, rollup_aggregates
from lendwright.policy import GROW, MAINTAIN, STANDARD_POLICY, TIGHTEN, Policy
from lendwright.schemas import SEGMENT_KEYS


def segment_totals(scored_loans: DataFrame) -> DataFrame:
    """Aggregate counts, exposure and expected loss per sector and state, without rounding."""
    return loan_totals(scored_loans, *SEGMENT_KEYS)


def _loss_threshold(
    policy: Policy, percentile: float, per: Sequence[str] = ()
) -> Column:
    """Return the exact, interpolated loss percentile, or a fixed limit if segments are too few.

    Uses a window instead of a second aggregation: floating-point sums can differ in the last bit
    between evaluations, and a segment whose loss is the threshold must compare equal to it.
    """
    window = Window.partitionBy(*per)
    threshold = F.percentile("total_expected_loss", percentile / 100).over(window)
    has_enough_segments = count("*").over(window) > policy.few_segments
    return when(has_enough_segments, threshold).otherwise(
        policy.few_segments_loss_limit
    )


def _is_concentrated() -> Column:
    return expr("total_expected_loss >= loss_threshold")


def _recommended_action(
    grow_below: Column | float, tighten_above: Column | float
) -> Column:
    rate = col("default_rate_pct")
    return (
        when((rate > tighten_above) | _is_concentrated(), TIGHTEN)
        .when(rate < grow_below, GROW)
        .otherwise(MAINTAIN)
    )


def with_actions(
    totals: DataFrame, policy: Policy = STANDARD_POLICY, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``default_rate_pct``, ``loss_threshold`` and ``recommended_action`` to segment totals.

    ``per`` lists the columns to partition by when the table contains multiple scorecards.
    """
    return totals.withColumns(
        {
            "default_rate_pct": default_rate_pct(),
            "loss_threshold": _loss_threshold(policy, policy.loss_percentile, per),
        }
    ).withColumn(
        "recommended_action",
        _recommended_action(policy.grow_below_pct, policy.tighten_above_pct),
    )


def _round_column(name: str, expression: str | None = None) -> Column:
    return round_half_even(expr(expression or name)).alias(name)


def build_scorecard(totals: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Build the published scorecard. Values are rounded only after actions are assigned."""
    return with_actions(totals, policy).select(
        *SEGMENT_KEYS,
        "total_loans",
        _round_column("total_portfolio_amount"),
        _round_column("total_expected_loss"),
        "defaulted_loans",
        "resolved_loans",
        _round_column("observed_default_rate_pct", "default_rate_pct"),
        _round_column("avg_loan_size", "total_portfolio_amount / total_loans"),
        _round_column(
            "expected_loss_ratio_pct",
            "try_divide(total_expected_loss * 100, total_portfolio_amount)",
        ),
        "recommended_action",
    )


def loss_summary(totals: DataFrame) -> DataFrame:
    """Roll up unrounded segment totals to exposure and expected loss per sector."""
    return roll_up(totals, "naics_sector").select(
        "naics_sector",
        "total_loans",
        _round_column("total_portfolio_amount"),
        _round_column("total_expected_loss"),
        _round_column(
            "expected_loss_ratio_pct",
            "try_divide(total_expected_loss, total_portfolio_amount) * 100",
        ),
    )


def tighten_causes(totals: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Label each Tighten segment with its cause: 'rate', 'loss' or 'both'."""
    is_high_rate = col("default_rate_pct") > policy.tighten_above_pct
    cause = (
        when(~is_high_rate, "loss").when(_is_concentrated(), "both").otherwise("rate")
    )
    tighten_segments = with_actions(totals, policy).filter(
        col("recommended_action") == TIGHTEN
    )
    return tighten_segments.select(
        *SEGMENT_KEYS,
        "default_rate_pct",
        "total_expected_loss",
        "loss_threshold",
        cause.alias("cause"),
    )


def policy_grid(
    totals: DataFrame,
    policy: Policy = STANDARD_POLICY,
    grow_below: Sequence[int] = (4, 6, 8),
    tighten_above: Sequence[int] = (10, 13, 16),
    loss_percentiles: Sequence[int] = (80, 90, 95),
) -> DataFrame:
    """Compute portfolio totals per action for every combination of the given thresholds."""
    param_cols = ("grow_below", "tighten_above", "loss_percentile")
    combinations = itertools.product(grow_below, tighten_above, loss_percentiles)
    param_grid = typed_literal(
        [dict(zip(param_cols, values)) for values in combinations],
        "array<struct<grow_below: int, tighten_above: int, loss_percentile: int>>",
    )
    thresholds = map_from_arrays(
        typed_literal(list(loss_percentiles), "array<int>"),
        array(
            *(_loss_threshold(policy, percentile) for percentile in loss_percentiles)
        ),
    )
    scenarios = (
        totals.withColumns(
            {"default_rate_pct": default_rate_pct(), "thresholds": thresholds}
        )
        .select("*", inline(param_grid))
        .withColumn("loss_threshold", expr("thresholds[loss_percentile]"))
        .withColumn(
            "recommended_action",
            _recommended_action(col("grow_below"), col("tighten_above")),
        )
    )
    action_totals = scenarios.groupBy(*param_cols, "recommended_action").agg(
        count("*").alias("segments"), *rollup_aggregates(totals)
    )
    return action_totals.drop("defaulted_loans", "resolved_loans")


def compare_scorecards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two scorecards by segment. A segment missing from either is flagged as changed."""
    compared_cols = {
        "loans": "total_loans",
        "default_rate_pct": "observed_default_rate_pct",
        "expected_loss": "total_expected_loss",
        "action": "recommended_action",
    }
    select_exprs = [
        f"{side}.{column} AS {side}_{name}"
        for name, column in compared_cols.items()
        for side in ("old", "new")
    ]
    changed_expr = (
        "NOT (old.recommended_action <=> new.recommended_action) AS action_changed"
    )
    joined = old.alias("old").join(new.alias("new"), list(SEGMENT_KEYS), "full")
    return joined.selectExpr(*SEGMENT_KEYS, *select_exprs, changed_expr)
