"""Train, export and inspect the probability-of-default (PD) model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lendwright.actions import cached, run_concurrently
from lendwright.modeling import features, inspection
from lendwright.modeling.logistic import fit_default_model
from lendwright.modeling.model import DefaultModel
from lendwright.modeling.splitting import balanced_class_weight, plan_holdout
from lendwright.modeling.training import METRICS, TrainingResult, holdout_summary, train
from lendwright.operators.scoring import with_probability, with_scores
from lendwright.plans import outputs
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio, read_loans
from lendwright.plans.progress import running
from lendwright.sources import model_store
from lendwright.sources.exports import export_csv, export_json

log = logging.getLogger(__name__)

_SPLIT_SCORE_COLUMNS = ("loan_id", "target", "split", "predicted_pd")


def _fit_on_all_loans(loans: DataFrame) -> DefaultModel:
    return fit_default_model(
        features.get_labelled_loans(loans), features.fit_feature_space(loans)
    )


def _publish_metrics(
    training: TrainingResult, loans: DataFrame, out: Outputs
) -> DataFrame:
    with cached(training.predictions(loans)) as predictions:
        summary = holdout_summary(predictions)
        (metrics,) = summary.collect()
    report = {name: metrics[name] for name in METRICS}
    export_json(out.spark, report, out.json(outputs.MODEL_METRICS))
    log.info("on held-out loans: %s", report)
    return out.spark.createDataFrame([metrics], summary.schema)


def _publish_importance(model_file: DataFrame, out: Outputs) -> DataFrame:
    ranked = inspection.feature_importance(model_store.parse_models(model_file))
    sort_keys = [ranked.abs_coefficient.desc(), "feature"]
    export_csv(ranked.drop("position"), out.csv(outputs.FEATURE_IMPORTANCE), sort_keys)
    return ranked


def train_and_publish(loans: DataFrame, out: Outputs) -> DataFrame:
    """Train the model, write all its artifacts and return the scored loans with their split."""
    training = train(loans)
    with running(out, "model"):
        model_store.save_model(
            out.spark, training.model, out.json(outputs.MODEL_PARAMS)
        )
        scored, *_ = run_concurrently(
            out.spark,
            lambda: out.store(outputs.SCORED_LOANS, with_scores(loans, training.model)),
            lambda: _publish_metrics(training, loans, out),
            lambda: _publish_importance(
                model_store.as_model_file(out.spark, training.model), out
            ),
        )
    return training.with_split(scored)


def publish_model(spark: SparkSession, loan_table: str, output_dir: str) -> DataFrame:
    """Train on a loan table; export the model, metrics and importance; write the scored loans."""
    scored = train_and_publish(
        read_loans(spark, loan_table), Outputs(spark, output_dir)
    )
    return scored.select(*_SPLIT_SCORE_COLUMNS)


def train_default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and export the PD model, and score every loan in the portfolio."""
    scored = train_and_publish(
        open_portfolio(spark, data_dir).loans(), Outputs(spark, output_dir)
    )
    return scored.select(*_SPLIT_SCORE_COLUMNS)


def holdout_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model, evaluate it on the holdout set and export the five metrics."""
    loans = open_portfolio(spark, data_dir).loans()
    return _publish_metrics(train(loans), loans, Outputs(spark, output_dir))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its holdout predictions for error analysis."""
    loans = open_portfolio(spark, data_dir).loans()
    return train(loans).predictions(loans)


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model's features and scaling parameters, fitted on the whole portfolio."""
    return features.feature_dictionary(open_portfolio(spark, data_dir).loans())


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled training table with named MLlib vectors; return the encoded features."""
    loans = open_portfolio(spark, data_dir).loans()
    feature_space = features.fit_feature_space(loans)
    encoded = features.encode(features.get_labelled_loans(loans), feature_space).select(
        "loan_id",
        "target",
        "scaled_amount",
        "scaled_term",
        "sector_position",
        "state_position",
    )
    vectors = features.with_feature_vectors(encoded, feature_space)
    stored = Outputs(spark, output_dir).store("training_features", vectors)
    return stored.selectExpr(*encoded.columns, f"{feature_space.width} AS width")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the resolved loans 80/20, stratified by target, and add balanced class weights."""
    labelled = features.get_labelled_loans(open_portfolio(spark, data_dir).loans())
    holdout = plan_holdout(labelled)
    weight = balanced_class_weight(holdout.train_sizes).alias("class_weight")
    return labelled.select("loan_id", "target", holdout.side().alias("split"), weight)


def fit_default_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the PD model on all resolved loans, and list its coefficients and odds ratios."""
    model = _fit_on_all_loans(open_portfolio(spark, data_dir).loans())
    return inspection.odds_ratios(
        model_store.parse_models(model_store.as_model_file(spark, model))
    )


def model_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a fitted model, and score valid applications with the original and reloaded models."""
    portfolio = open_portfolio(spark, data_dir)
    fitted_model, requests = run_concurrently(
        spark, lambda: _fit_on_all_loans(portfolio.loans()), portfolio.accepted_requests
    )
    path = Outputs(spark, output_dir).json(outputs.MODEL_PARAMS)
    model_store.save_model(spark, fitted_model, path)
    scored = with_probability(requests, fitted_model, "fitted_pd")
    scored = with_probability(
        scored, model_store.load_model(spark, path), "reloaded_pd"
    )
    return scored.select("application_id", "fitted_pd", "reloaded_pd")


def feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the live model's features by absolute coefficient, and export the ranking."""
    model_file = model_store.select_latest_version(
        open_portfolio(spark, data_dir).model_files()
    )
    return _publish_importance(model_file, Outputs(spark, output_dir))


def coefficient_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every saved model into intercept, numeric, industry and state effects."""
    models = model_store.parse_models(open_portfolio(spark, data_dir).model_files())
    return inspection.coefficient_families(models)
