"""Estimate loss given default (LGD) from historical charge-offs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.window import Window

from lendwright.modeling.splitting import plan_holdout
from lendwright.operators.losses import realized_loss
from lendwright.policy import STANDARD_POLICY, Policy
from lendwright.sources.scratch import materialize

# Grouping columns from coarsest to finest, each with its prior weight: the number of loans at
# which a group's own mean gets the same weight as its parent group's estimate.
_REFINEMENTS = {"is_long": 5, "naics_sector": 10, "size_class": 100}


def with_observed_share(loans: DataFrame) -> DataFrame:
    """Replace ``chargeoffamount`` with ``observed_share``, null unless a default's loss is known."""
    observed_lgd = try_divide(realized_loss(), "loan_amount")
    return loans.withColumn("observed_share", observed_lgd).drop("chargeoffamount")


def with_predicted_share(
    loans: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add ``split`` and ``predicted_share`` to a materialised loan table with ``observed_share``.

    20% of the loans with an observed LGD are held out. The rest are used to fit hierarchical
    credibility-weighted means: by term length (a proxy for collateral), then sector, then size.
    With no training data, the predicted LGD falls back to 100%.
    """
    labelled = loans.withColumn("target", when(isnotnull("observed_share"), 1))
    holdout = plan_holdout(labelled.filter("target = 1"))
    amount = col("loan_amount")
    size_class = when(amount < policy.small_amount, 0).when(
        amount <= policy.large_amount, 1
    )
    segmented = labelled.withColumns(
        {
            "split": holdout.side(),
            "is_long": col("term_months") >= policy.long_term,
            "size_class": size_class.otherwise(2),
        }
    )
    group_keys = list(_REFINEMENTS)
    train_lgd = expr("if(split = 'train', observed_share, NULL)")
    group_stats = segmented.groupBy(group_keys).agg(
        F.count(train_lgd).alias("loans"), zeroifnull(F.sum(train_lgd)).alias("shares")
    )

    def sum_at_depth(depth: int) -> list[Column]:
        return [
            F.sum(name).over(Window.partitionBy(*group_keys[:depth]))
            for name in ("shares", "loans")
        ]

    estimate = coalesce(try_divide(*sum_at_depth(0)), lit(1.0))
    for depth, prior_weight in enumerate(_REFINEMENTS.values(), 1):
        lgd_sum, count = sum_at_depth(depth)
        estimate = (lgd_sum + prior_weight * estimate) / (count + prior_weight)
    lgd_lookup = materialize(
        group_stats.select(*group_keys, estimate.alias("predicted_share"))
    )
    return segmented.join(lgd_lookup, group_keys).select(
        *loans.columns, "split", "predicted_share"
    )
