"""Validation experiments that refit the default model by regularization, period and state."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    row_number,
    year,
)
from pyspark.sql.window import Window

from lendwright.actions import run_concurrently
from lendwright.functions.literals import typed_literal
from lendwright.functions.measures import sigmoid
from lendwright.modeling.evaluation import roc_auc
from lendwright.modeling.features import encode, fit_feature_space, get_labelled_loans
from lendwright.modeling.logistic import (
    fit_default_model,
    fit_default_models,
    with_log_odds,
)
from lendwright.modeling.splitting import plan_folds
from lendwright.operators.lookups import with_lookup
from lendwright.operators.scoring import with_probability
from lendwright.operators.skew import repartition_if_needed
from lendwright.operators.totals import loan_totals
from lendwright.schemas import SEGMENT_KEYS


def cross_validate(
    loans: DataFrame,
    log10_strengths: Sequence[int] = (-3, -2, -1, 0, 1),
    folds: int = 5,
) -> DataFrame:
    """Summarize ROC AUC on held-out folds for each C; ``is_best`` marks the highest mean.

    Models for all strengths and folds share the same training passes and one evaluation pass.
    """
    labelled = get_labelled_loans(loans)
    space, fold = run_concurrently(
        loans.sparkSession,
        lambda: fit_feature_space(loans),
        lambda: plan_folds(labelled, folds),
    )
    grid = dict(
        enumerate((log10_c, k) for log10_c in log10_strengths for k in range(folds))
    )
    test_models = [
        [n for n, (_, holdout) in grid.items() if holdout == k] for k in range(folds)
    ]
    train_models = [
        [n for n in grid if n not in model_ids] for model_ids in test_models
    ]

    train_model_ids = get(typed_literal(train_models, "array<array<int>>"), fold)
    strengths = {model_id: 10.0**log10_c for model_id, (log10_c, _) in grid.items()}
    df = repartition_if_needed(labelled)
    # Each loan contributes to its segment's sums in many models, so sorting by segment is faster.
    fits = fit_default_models(
        df.sortWithinPartitions(*SEGMENT_KEYS), space, train_model_ids, strengths
    )

    test_model_id = explode(get(typed_literal(test_models, "array<array<int>>"), fold))
    held_out = encode(df, space).withColumn("model", test_model_id)
    scored = with_log_odds(
        held_out, space, {n: fit.parameters for n, fit in fits.items()}
    )
    auc_scores = roc_auc(
        scored.withColumn("predicted_pd", sigmoid(col("log_odds"))), "model"
    )

    log10_c = get(
        typed_literal([log10_c for log10_c, _ in grid.values()], "array<int>"), "model"
    )
    summary = auc_scores.groupBy(log10_c.alias("log10_c")).agg(
        expr("sum(defaulted_loans + paid_loans) AS tested_loans"),
        F.min("roc_auc").alias("min_auc"),
        avg("roc_auc").alias("mean_auc"),
        F.max("roc_auc").alias("max_auc"),
    )
    rank_window = Window.orderBy(desc("mean_auc"), "log10_c")
    return summary.withColumn("is_best", row_number().over(rank_window) == 1)


def validate_out_of_time(loans: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on loans approved before ``cutoff`` and evaluate on the rest, by approval year."""
    is_before_cutoff = col("approval_date") < cutoff
    train_df = loans.filter(is_before_cutoff)
    model = fit_default_model(get_labelled_loans(train_df), fit_feature_space(train_df))
    test_df = with_probability(
        get_labelled_loans(loans.filter(~is_before_cutoff)), model
    )
    test_df = test_df.withColumn("year", year("approval_date"))
    yearly_stats = test_df.groupBy("year").agg(
        count("*").alias("resolved_loans"), avg("predicted_pd").alias("mean_pd")
    )
    return yearly_stats.join(roc_auc(test_df, "year"), "year").select(
        "year", "resolved_loans", "defaulted_loans", "mean_pd", "roc_auc"
    )


def compare_states(loans: DataFrame) -> DataFrame:
    """Fit a model for each state with both outcomes and return its amount and term odds ratios.

    All states use portfolio-wide feature scaling, so their effects are comparable. The models are
    fitted together from partial aggregates, so a large state is never collected into one task.
    """
    portfolio_space = fit_feature_space(loans)
    state_ids = {
        state: state_id for state_id, state in enumerate(portfolio_space.states)
    }
    indexed = with_lookup(
        get_labelled_loans(loans), "state", state_ids, "state_number", "int"
    )
    space = dataclasses.replace(portfolio_space, states=())
    strengths = dict.fromkeys(state_ids.values(), 1.0)
    fits = fit_default_models(indexed, space, array("state_number"), strengths)

    metrics = {
        "amount_odds_ratio": lambda fit: math.exp(
            fit.model.coefficients["loan_amount"]
        ),
        "term_odds_ratio": lambda fit: math.exp(fit.model.coefficients["term_months"]),
        "log_loss": lambda fit: fit.total_log_loss,
    }
    states = loan_totals(loans, "state").select(
        "state", "resolved_loans", "defaulted_loans"
    )
    states = states.filter("0 < defaulted_loans AND defaulted_loans < resolved_loans")
    for name, metric in metrics.items():
        values = {
            portfolio_space.states[state_id]: metric(fit)
            for state_id, fit in fits.items()
        }
        states = with_lookup(states, "state", values, name)
    return states.withColumn("log_loss", expr("log_loss / resolved_loans"))
