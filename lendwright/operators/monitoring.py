"""Monitor loan applications: decision mix, drift, rolling volume and model changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    when,
)
from pyspark.sql.window import Window

from lendwright.functions.dates import month_start
from lendwright.functions.literals import typed_literal
from lendwright.modeling.model import DefaultModel
from lendwright.operators.reasons import risk_directions
from lendwright.operators.scorecard import with_actions
from lendwright.operators.scoring import score_with_models
from lendwright.operators.totals import loan_totals
from lendwright.operators.underwriting import accepted_requests, decision
from lendwright.policy import STANDARD_POLICY, Policy
from lendwright.schemas import SEGMENT_KEYS
from lendwright.sources.scratch import materialize

# Floor for bin shares in the population stability index, to avoid log(0).
MIN_BIN_SHARE = 0.0001


def _submission_month() -> Column:
    return month_start(col("submitted_at")).alias("month")


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("applications"),
        F.sum("loan_amount").alias("requested_amount"),
    ]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def decision_mix(decisions: DataFrame) -> DataFrame:
    """Compute the distribution of application decisions per month and sector."""
    by_decision = decisions.groupBy(_submission_month(), "naics_sector", "decision")
    mix = by_decision.agg(*_volume_aggregates(), *_sum_columns("expected_loss"))
    total_applications = F.sum("applications").over(
        Window.partitionBy("month", "naics_sector")
    )
    return mix.withColumn("share_pct", col("applications") * 100 / total_applications)


def daily_volume(scored_requests: DataFrame) -> DataFrame:
    """Aggregate applications, requested amount and expected loss by submission day and state."""
    by_day = scored_requests.groupBy(expr("date(submitted_at) AS day"), "state")
    return by_day.agg(*_volume_aggregates(), *_sum_columns("expected_loss"))


def sliding_volume(daily: DataFrame, days: int = 7) -> DataFrame:
    """Aggregate ``daily_volume`` over windows of ``days`` days that slide by one day.

    Exploding daily totals processes each application once, whereas a sliding ``window`` over the
    applications would replicate each one into every overlapping window.
    """
    exploded = daily.withColumn(
        "days_in", explode(typed_literal(list(range(days)), "array<int>"))
    )
    by_window = exploded.groupBy(
        date_sub("day", "days_in").alias("window_start"), "state"
    )
    return by_window.agg(
        *_sum_columns("applications", "requested_amount", "expected_loss")
    )


def _bin_counts(scored: DataFrame, policy: Policy, *keys: Column) -> DataFrame:
    """Return the number of ``rows`` and a map of ``counts`` by bin, per ``keys`` and feature."""
    bands = risk_directions(policy)
    score = col("predicted_pd")
    score_band = (
        when(score < policy.grow_below_pct / 100, "low")
        .when(score > policy.tighten_above_pct / 100, "high")
        .otherwise("middle")
    )
    bins = {
        "naics_sector": col("naics_sector"),
        "state": col("state"),
        "loan_amount": bands["amount"],
        "term_months": bands["term"],
        "predicted_pd": score_band,
    }
    joint_counts = scored.groupBy(
        *keys, *(band.alias(feature) for feature, band in bins.items())
    ).count()
    group_cols = joint_counts.columns[: len(keys)]
    by_feature = joint_counts.unpivot(
        [*group_cols, "count"], list(bins), "feature", "bin"
    )
    counts = by_feature.groupBy(*group_cols, "feature", "bin").agg(
        *_sum_columns("count")
    )
    return counts.groupBy(*group_cols, "feature").agg(
        F.sum("count").alias("rows"),
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
    )


def population_stability(
    scored_requests: DataFrame,
    scored_loans: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each feature and the score.

    The loan portfolio is the baseline distribution.
    """
    monthly = _bin_counts(scored_requests, policy, _submission_month())
    baseline = _bin_counts(scored_loans, policy).toDF(
        "feature", "book_rows", "book_counts"
    )

    def compute_psi_term(_bin: Column, count: Column, baseline_count: Column) -> Column:
        share = greatest(count / col("rows"), lit(MIN_BIN_SHARE))
        baseline_share = greatest(baseline_count / col("book_rows"), lit(MIN_BIN_SHARE))
        return (share - baseline_share) * log(share / baseline_share)

    psi_terms = map_values(map_zip_with("counts", "book_counts", compute_psi_term))
    return monthly.join(baseline, "feature").select(
        "month",
        "feature",
        col("rows").alias("applications"),
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias(
            "stability_index"
        ),
    )


def model_swap_impact(
    requests: DataFrame,
    loans: DataFrame,
    models: Mapping[int, DefaultModel],
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Summarize how decisions change between each older model version and the latest.

    Each model uses its own scorecard; all scorecards are built in a single scan of the loans.
    """
    keys = ["model_version", *SEGMENT_KEYS]
    totals = loan_totals(score_with_models(loans, models), *keys)
    scorecards = with_actions(totals, policy, per=["model_version"])
    actions = materialize(scorecards.select(*keys, "recommended_action"))

    def with_decisions(
        df: DataFrame, scoring_models: Mapping[int, DefaultModel], prefix: str
    ) -> DataFrame:
        scored = score_with_models(df, scoring_models).join(actions, keys, "left")
        return scored.select(
            *df.columns,
            col("model_version").alias(f"{prefix}_model_version"),
            decision(col("recommended_action"), policy).alias(f"{prefix}_decision"),
            col("expected_loss").alias(f"{prefix}_expected_loss"),
        )

    latest_version = max(models)
    new_decisions = with_decisions(
        accepted_requests(requests, actions, policy),
        {latest_version: models[latest_version]},
        "new",
    )
    return (
        with_decisions(new_decisions, models, "old")
        .filter("old_model_version != new_model_version")
        .groupBy("old_model_version", "old_decision", "new_decision")
        .agg(
            *_volume_aggregates(),
            *_sum_columns("old_expected_loss", "new_expected_loss"),
        )
    )
