"""Evaluate how well scores separate defaults (positives) from paid loans (negatives).

Inputs are resolved loans with ``loan_id``, ``target`` and ``predicted_pd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    percentile_approx,
    spark_partition_id,
    try_divide,
)
from pyspark.sql.window import Window

from lendwright.functions.literals import typed_literal
from lendwright.functions.measures import ratio_or_zero, total
from lendwright.operators.skew import coalesce_for_sketches, with_tiles

CLASSIFICATION_THRESHOLD = 0.5

_SKETCH_POINTS = 1000
_SKETCH_ACCURACY = 10_000


def classification_metrics(scored: DataFrame, *groups: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1; undefined ratios are 0."""
    predicted = col("predicted_pd") > CLASSIFICATION_THRESHOLD
    actual = col("target") == 1
    tp = count_if(predicted & actual)
    fp = count_if(predicted & ~actual)
    fn = count_if(~predicted & actual)
    tn = count_if(~predicted & ~actual)
    return scored.groupBy(*groups).agg(
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        fn.alias("false_negatives"),
        tn.alias("true_negatives"),
        ratio_or_zero(tp + tn, count("*")).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )


def roc_auc(scored: DataFrame, *groups: str) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half; null if either class is missing.

    Uses one range sort and no loan-level window. Within each ``partition_by_score`` partition, the
    positions of the positive rows determine how many paid loans precede them.
    """
    # The low 33 bits of this ID are the row index within the partition.
    position = expr("monotonically_increasing_id() & 8589934591")
    sorted_df = partition_by_score(scored, *groups).withColumns(
        {"slice": spark_partition_id(), "position": position}
    )
    slices_df = sorted_df.groupBy(*groups, "slice").agg(
        F.sum("target").alias("marks"),
        expr("sum(1 - target) AS paid"),
        expr("sum(target * position) AS mark_positions"),
        F.min("position").alias("start"),
    )
    u_statistic = expr(
        "double(mark_positions - marks * start - marks * (marks - 1) div 2)"
    )
    return auc_from_slices(slices_df.withColumn("wins", u_statistic), *groups)


def partition_by_score(scored: DataFrame, *groups: str) -> DataFrame:
    """Sort loans by ascending score into balanced range partitions, with two rows per default.

    One row sorts before paid loans with the same score and the other after them. Counting the paid
    loans preceding each row therefore gives 2 for a concordant pair and 1 for a tie, even when
    tied scores span many partitions.
    """
    tie_order_expr = "explode(if(target = 1, array(0, 2), array(1))) AS tie_place"
    exploded_df = scored.selectExpr(
        *groups, "predicted_pd", tie_order_expr, "loan_id", "target"
    )
    sort_cols = [*groups, "predicted_pd", "tie_place"]
    return exploded_df.repartitionByRange(*sort_cols, "loan_id").sortWithinPartitions(
        *sort_cols
    )


def auc_from_slices(slices_df: DataFrame, *groups: str) -> DataFrame:
    """Combine per-partition aggregates into ROC AUC.

    Each row has ``slice`` (partition ID), ``marks`` (positive row count), ``paid`` (negative row
    count) and ``wins`` (the Mann-Whitney U statistic within the partition).
    """
    cumulative_window = Window.partitionBy(*groups).orderBy("slice")
    totals_df = (
        slices_df.withColumn("paid_so_far", F.sum("paid").over(cumulative_window))
        .groupBy(*groups)
        .agg(
            total("marks").alias("marks"),
            total("paid").alias("paid_loans"),
            expr("sum(wins + double(marks) * (paid_so_far - paid)) AS wins"),
        )
    )
    return totals_df.selectExpr(
        *groups,
        "marks div 2 AS defaulted_loans",
        "paid_loans",
        "try_divide(wins, double(marks) * paid_loans) AS roc_auc",
    )


def approx_auc_and_ks(scored: DataFrame, group_col: str) -> DataFrame:
    """Estimate ROC AUC and the Kolmogorov-Smirnov statistic for each group with both classes.

    One pass reduces each class to 1,000 evenly spaced quantiles, whose CDF is within 0.0006 of the
    class's CDF everywhere. Both metrics are computed from these quantiles, which keeps them within
    0.002 of the exact values without shuffling any loan rows.
    """
    midpoints = [(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)]
    probabilities = typed_literal(midpoints, "array<double>")
    sketches_df = (
        coalesce_for_sketches(scored)
        .groupBy(group_col, "target")
        .agg(
            count("*").alias("loans"),
            percentile_approx("predicted_pd", probabilities, _SKETCH_ACCURACY).alias(
                "points"
            ),
        )
    )
    quantiles_df = sketches_df.withColumn("score", explode("points"))

    # A range frame includes all tied scores. Also ordering by class excludes the tied paid
    # quantiles, so averaging the two counts weights a tie as half.
    by_score = Window.partitionBy(group_col).orderBy("score")
    defaults_first = Window.partitionBy(group_col).orderBy("score", desc("target"))
    paid = F.sum(1 - col("target"))
    cdf_df = quantiles_df.withColumns(
        {
            "gap": F.abs(F.sum("target").over(by_score) - paid.over(by_score))
            / _SKETCH_POINTS,
            "beaten": (paid.over(by_score) + paid.over(defaults_first))
            / (2 * _SKETCH_POINTS),
        }
    )
    metrics_df = cdf_df.groupBy(group_col).agg(
        expr("max(loans) FILTER (WHERE target = 1) AS defaulted_loans"),
        expr("max(loans) FILTER (WHERE target = 0) AS paid_loans"),
        expr("avg(beaten) FILTER (WHERE target = 1) AS roc_auc"),
        F.max("gap").alias("separation"),
    )
    return metrics_df.dropna(subset=["defaulted_loans", "paid_loans"])


def decile_backtest(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual defaults by exact score decile; decile 1 is the riskiest."""
    loans_df = scored.select("loan_id", "predicted_pd", "target", "loan_amount")
    deciles_df = with_tiles(loans_df, [desc("predicted_pd"), asc("loan_id")], 10)
    outcomes_df = deciles_df.groupBy(col("tile").alias("decile")).agg(
        count("*").alias("resolved_loans"),
        F.sum("target").alias("defaulted_loans"),
        avg("predicted_pd").alias("mean_pd"),
        avg("target").alias("default_share"),
        expr("sum(predicted_pd * loan_amount) AS expected_loss"),
        expr("sum(if(target = 1, loan_amount, 0)) AS defaulted_amount"),
    )
    defaults = F.sum("defaulted_loans")
    cumulative = defaults.over(Window.orderBy("decile"))
    overall = defaults.over(Window.partitionBy())
    return outcomes_df.withColumn("captured_share", try_divide(cumulative, overall))


def cutoff_sweep(scored: DataFrame) -> DataFrame:
    """Compute the defaults avoided and paid loans forgone at each decline cutoff from 1% to 99%.

    Loans are aggregated by the highest cutoff that declines them, then summed cumulatively.
    """
    buckets_df = scored.groupBy(
        expr("int(ceil(predicted_pd * 100)) - 1 AS cutoff_pct")
    ).agg(
        expr("count_if(target = 1) AS declined_defaults"),
        expr("count_if(target = 0) AS declined_paid"),
        expr("sum(if(target = 1, loan_amount, 0)) AS avoided_amount"),
        expr("sum(if(target = 0, loan_amount, 0)) AS forgone_amount"),
    )
    cutoffs_df = scored.sparkSession.range(1, 100, 1, 1)
    reported_df = cutoffs_df.selectExpr("int(id) AS cutoff_pct", "true AS reported")
    grid_df = reported_df.unionByName(buckets_df, allowMissingColumns=True).fillna(0)
    cumulative_window = Window.orderBy(desc("cutoff_pct"))
    sweep_df = grid_df.select(
        "cutoff_pct",
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in buckets_df.columns[1:]
        ),
        F.sum("declined_defaults").over(Window.partitionBy()).alias("all_defaults"),
        "reported",
    )
    total_declined = expr("declined_defaults + declined_paid")
    return sweep_df.filter("reported").select(
        *buckets_df.columns,
        ratio_or_zero("declined_defaults", total_declined).alias("precision"),
        ratio_or_zero("declined_defaults", "all_defaults").alias("recall"),
    )
