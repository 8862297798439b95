"""Validate the PD model with backtests, out-of-time tests, per-state fits and a challenger."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendwright.modeling import evaluation, validation
from lendwright.modeling.bootstrap import auc_interval
from lendwright.modeling.calibration import calibrated_losses
from lendwright.modeling.challenger import challenger_scores
from lendwright.modeling.features import get_labelled_loans
from lendwright.modeling.training import train
from lendwright.operators.scoring import score_with_models
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio
from lendwright.sources.exports import export_json
from lendwright.sources.model_store import load_all_models

log = logging.getLogger(__name__)


def _load_scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the resolved loans with their labels and the live model's scores."""
    return get_labelled_loans(open_portfolio(spark, data_dir).scored_loans())


def _evaluate_saved_models(
    spark: SparkSession, data_dir: str, measure: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Return one row of metrics per saved model, with nulls if there are no resolved loans."""
    portfolio = open_portfolio(spark, data_dir)
    model_files = portfolio.model_files()
    scored = score_with_models(
        get_labelled_loans(portfolio.loans()), load_all_models(model_files)
    )
    versions = model_files.select("model_version")
    return versions.join(measure(scored, "model_version"), "model_version", "left")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 of every saved model."""
    return _evaluate_saved_models(
        spark, data_dir, evaluation.classification_metrics
    ).fillna(0)


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every saved model."""
    auc_df = _evaluate_saved_models(spark, data_dir, evaluation.roc_auc)
    return auc_df.fillna(0, ["defaulted_loans", "paid_loans"])


def approx_sector_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the live model's AUC and KS statistic per sector in a single pass."""
    return evaluation.approx_auc_and_ks(
        _load_scored_outcomes(spark, data_dir), "naics_sector"
    )


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the live model's ROC AUC."""
    return auc_interval(_load_scored_outcomes(spark, data_dir))


def pd_decile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live model's probabilities and losses with actual defaults, by score decile."""
    return evaluation.decile_backtest(_load_scored_outcomes(spark, data_dir))


def pd_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the defaults avoided and good loans forgone at each decline cutoff."""
    return evaluation.cutoff_sweep(_load_scored_outcomes(spark, data_dir))


def calibrate_sector_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the live model to each sector's observed defaults, and restate expected loss."""
    return calibrated_losses(open_portfolio(spark, data_dir).scored_loans())


def out_of_time_validation(
    spark: SparkSession, data_dir: str, train_before: str = "2021-01-01"
) -> DataFrame:
    """Train the PD model on older loans, and evaluate it on each later approval year."""
    loans = open_portfolio(spark, data_dir).loans()
    return validation.validate_out_of_time(loans, dt.date.fromisoformat(train_before))


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the PD model's regularization strength by five-fold cross-validation."""
    return validation.cross_validate(open_portfolio(spark, data_dir).loans())


def fit_state_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one PD model per state to compare the effects of amount and term across states."""
    return validation.compare_states(open_portfolio(spark, data_dir).loans())


def challenger_default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare a random forest with the logistic baseline to measure the cost of interpretability.

    Writes both scores for each loan and exports both models' holdout ROC AUC.
    """
    loans = open_portfolio(spark, data_dir).loans()
    out = Outputs(spark, output_dir)
    scores = out.store("challenger_scores", challenger_scores(loans, train(loans)))
    test_scores = scores.filter("split = 'test'").unpivot(
        ["loan_id", "target"], ["baseline_pd", "challenger_pd"], "model", "predicted_pd"
    )
    auc_rows = evaluation.roc_auc(test_scores, "model").collect()
    report = {
        row.model.replace("_pd", "_roc_auc"): row.roc_auc for row in sorted(auc_rows)
    }
    export_json(spark, report, out.json("challenger_metrics"))
    log.info("on held-out loans: %s", report)
    return scores
