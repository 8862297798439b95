"""Train the probability-of-default model and evaluate it on a holdout set."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendwright.modeling.evaluation import (
    CLASSIFICATION_THRESHOLD,
    classification_metrics,
    roc_auc,
)
from lendwright.modeling.features import (
    get_labelled_loans,
    profile_portfolio,
    with_target,
)
from lendwright.modeling.logistic import fit_default_model
from lendwright.modeling.model import DefaultModel
from lendwright.modeling.splitting import HoldoutSplit, plan_holdout
from lendwright.operators.scoring import with_probability

log = logging.getLogger(__name__)

METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its train/test split."""

    model: DefaultModel
    holdout: HoldoutSplit

    def with_split(self, loans: DataFrame) -> DataFrame:
        """Add each loan's ``target`` label and ``split`` assignment."""
        return with_target(loans).withColumn("split", self.holdout.side())

    def predictions(self, loans: DataFrame) -> DataFrame:
        """Return ``target``, ``predicted_pd`` and ``predicted_class`` for each test-set loan."""
        scored = with_probability(
            self.with_split(loans).filter("split = 'test'"), self.model
        )
        class_expr = (
            f"int(predicted_pd > {CLASSIFICATION_THRESHOLD}) AS predicted_class"
        )
        return scored.selectExpr("loan_id", "target", "predicted_pd", class_expr)


def holdout_summary(predictions: DataFrame) -> DataFrame:
    """Return a single row of test-set counts and unweighted ``METRICS``."""
    auc = roc_auc(predictions).select("roc_auc").scalar()
    metrics = classification_metrics(predictions).withColumn("roc_auc", auc)
    return metrics.selectExpr(
        "true_positives + false_positives + false_negatives + true_negatives AS test_loans",
        "true_positives + false_negatives AS test_defaults",
        "true_positives",
        "false_positives",
        *METRICS,
    )


def train(loans: DataFrame) -> TrainingResult:
    """Fit the model on 80% of the resolved loans.

    The feature list and scaling are derived from all loans so that every loan can be scored.
    Test-set labels are never used in the fit.
    """
    profile = profile_portfolio(loans)
    labelled = get_labelled_loans(loans)
    n_labelled = sum(profile.class_sizes)
    n_defaults = profile.class_sizes[1]
    default_pct = 100 * n_defaults / max(n_labelled, 1)
    log.info(
        "%d loans, %d resolved, %.2f%% defaulted",
        profile.loans,
        n_labelled,
        default_pct,
    )
    holdout = plan_holdout(labelled, sizes=profile.class_sizes)
    model = fit_default_model(labelled.filter(holdout.side() == "train"), profile.space)
    return TrainingResult(model, holdout)
