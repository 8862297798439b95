"""Tests comparing fitted models with dense, in-memory reference implementations."""

import csv
import datetime as dt
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lendwright.errors import TrainingError
from lendwright.modeling import features, logistic, newton, splitting
from lendwright.modeling.validation import cross_validate
from lendwright.operators.scoring import with_probability
from lendwright.plans import training, validation
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio
from lendwright.sources.model_store import load_model
from tests import brute_force
from tests.builders import make_loan, read_table_rows, write_portfolio
from tests.comparison import assert_same_rows

OUTCOMES = ("paid-in-full", "default")


def read_loan_book(data_dir):
    return pd.DataFrame(read_table_rows(data_dir, "loan_book"))


def compute_reference_scores(train_loans, loans_to_score, feature_space_loans, c=1.0):
    design = brute_force.design_matrix(train_loans, feature_space_loans)
    optimum = brute_force.fit_logistic_regression(design, train_loans.target, c)
    return brute_force.sigmoid(
        brute_force.design_matrix(loans_to_score, feature_space_loans) @ optimum
    )


@pytest.mark.parametrize("portfolio", ["small_dir", "awkward_dir"])
def test_coefficients_match_reference_solution(spark, request, portfolio):
    data_dir = request.getfixturevalue(portfolio)
    loan_book = read_loan_book(data_dir)
    labelled = brute_force.resolved(loan_book)
    optimum = brute_force.fit_logistic_regression(
        brute_force.design_matrix(labelled, loan_book), labelled.target
    )
    fitted = (
        training.fit_default_coefficients(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert fitted.coefficient.to_dict() == pytest.approx(optimum.to_dict(), abs=1e-6)
    np.testing.assert_allclose(fitted.odds_ratio, np.exp(fitted.coefficient))


def test_fit_converges_with_high_cardinality_features(spark, tmp_path):
    rng = np.random.default_rng(0)
    codes = [f"{chr(0x4E00 + n)}x" for n in range(3000)]
    rows = zip(
        *rng.choice(codes, (2, 9000)).tolist(), rng.integers(12, 300, 9000).tolist()
    )
    loan_book = [
        make_loan(
            n,
            naics_sector=sector,
            state=state,
            term_months=term,
            status=OUTCOMES[n % 7 == 0],
        )
        for n, (sector, state, term) in enumerate(rows)
    ]
    data_dir = write_portfolio(tmp_path, loan_book=loan_book)
    labelled_df = features.get_labelled_loans(open_portfolio(spark, data_dir).loans())
    model = logistic.fit_default_model(
        labelled_df, features.fit_feature_space(labelled_df)
    )
    assert len(model.coefficients) > 5000

    scored = with_probability(labelled_df, model).toPandas()
    weights = brute_force.balanced_weights(scored.target.to_numpy())
    weighted_residuals = weights * (scored.target - scored.predicted_pd)
    assert weighted_residuals.sum() == pytest.approx(0, abs=1e-5)
    for column in ("naics_sector", "state"):
        residual_sums = weighted_residuals.groupby(scored[column]).sum().to_dict()
        assert model.effects(f"{column}_") == pytest.approx(residual_sums, abs=1e-6)


def test_fit_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    with pytest.raises(TrainingError, match="did not converge"):
        training.fit_default_coefficients(spark, awkward_dir)


def test_holdout_is_unchanged_when_initial_search_misses(spark, small_dir, monkeypatch):
    labelled_df = features.get_labelled_loans(open_portfolio(spark, small_dir).loans())
    expected = splitting.plan_holdout(labelled_df)
    monkeypatch.setattr(splitting, "_SEARCH_REACH", 0.001)
    assert splitting.plan_holdout(labelled_df) == expected


def test_training_scans_loan_book_five_times(spark, small_dir, tmp_path):
    loans_df = open_portfolio(spark, small_dir).loans()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    training.train_and_publish(
        loans_df.mapInArrow(count_rows, loans_df.schema), Outputs(spark, str(tmp_path))
    )
    assert rows_read.value == 5 * loans_df.count()


def test_newton_backtracks_when_step_overshoots():
    def evaluate(trial_params):
        distance = trial_params[0] - 5
        value = np.sqrt(1 + distance @ distance)
        yield 0, newton.newton_step(value, distance / value, np.array([[value**-3]]))

    (minimum,) = newton.minimize(evaluate, [0], np.ones(1), max_passes=100).values()
    assert minimum.parameters == pytest.approx([5]) and minimum.value == pytest.approx(
        1
    )


@pytest.mark.parametrize("statuses", [[], ["current"], ["paid-in-full"] * 9])
@pytest.mark.parametrize(
    "job", [training.fit_default_coefficients, training.train_default_model]
)
def test_training_requires_both_classes(spark, tmp_path, job, statuses):
    loan_book = [
        make_loan(loan_id, status=status) for loan_id, status in enumerate(statuses)
    ]
    with pytest.raises(TrainingError, match="both defaulted and paid"):
        job(spark, write_portfolio(tmp_path, loan_book=loan_book))


def test_constant_columns_have_unit_scale(spark, tmp_path):
    data_dir = write_portfolio(
        tmp_path, loan_book=[make_loan(n, loan_amount=0.1) for n in range(49)]
    )
    dictionary_df = training.feature_dictionary(spark, data_dir).orderBy("position")
    assert [row.scale for row in dictionary_df.collect()] == [1.0, 1.0, None, None]


def test_training_table_stores_vectors_with_feature_names(spark, awkward_dir, tmp_path):
    training.assemble_features(spark, awkward_dir, str(tmp_path))
    features_df = (
        Outputs(spark, str(tmp_path)).read("training_features").orderBy("loan_id")
    )
    loan_book = read_loan_book(awkward_dir)
    design = brute_force.design_matrix(brute_force.resolved(loan_book), loan_book).drop(
        columns="intercept"
    )
    attributes = features_df.schema["features"].metadata["ml_attr"]["attrs"]["numeric"]
    assert [attribute["name"] for attribute in attributes] == list(design.columns)
    np.testing.assert_allclose(
        [row.features.toArray() for row in features_df.collect()], design
    )


def test_model_job_trains_scores_and_exports(spark, small_dir, tmp_path):
    out = Outputs(spark, str(tmp_path))
    loan_book = read_loan_book(small_dir)
    loans = loan_book.merge(
        training.train_default_model(spark, small_dir, out.folder).toPandas()
    )
    assert len(loans) == len(loan_book)
    assert ((loans.split == "unlabelled") == (loans.status == "current")).all()
    expected = compute_reference_scores(loans[loans.split == "train"], loans, loan_book)
    np.testing.assert_allclose(loans.predicted_pd, expected, atol=1e-6)

    test = loans[loans.split == "test"]
    predicted_default = test.predicted_pd > 0.5
    actual_default = test.target == 1
    true_positives = (predicted_default & actual_default).sum()
    metrics = {
        "accuracy": (predicted_default == actual_default).mean(),
        "precision": true_positives / predicted_default.sum(),
        "recall": true_positives / actual_default.sum(),
        "f1_score": 2
        * true_positives
        / (predicted_default.sum() + actual_default.sum()),
        "roc_auc": brute_force.auc(test.predicted_pd, test.target),
    }
    assert json.loads(Path(out.json("model_metrics")).read_text()) == pytest.approx(
        metrics
    )
    counts = (
        len(test),
        actual_default.sum(),
        true_positives,
        predicted_default.sum() - true_positives,
    )
    metrics_row = training.holdout_metrics(spark, small_dir).first()
    assert tuple(metrics_row) == pytest.approx((*counts, *metrics.values()))
    predictions_df = training.holdout_predictions(spark, small_dir).select(
        "loan_id", "predicted_class"
    )
    assert dict(predictions_df.collect()) == dict(zip(test.loan_id, predicted_default))

    exported_model = load_model(spark, out.json("model_params"))
    rescored_df = with_probability(out.read("scored_loans"), exported_model, "again")
    assert rescored_df.where("again = predicted_pd").count() == len(loan_book)
    importance = csv.DictReader(
        Path(out.csv("model_feature_importance")).read_text().splitlines()
    )
    by_magnitude = sorted(
        exported_model.coefficients.items(),
        key=lambda entry: (-abs(entry[1]), entry[0]),
    )
    assert [
        (row["feature"], float(row["coefficient"])) for row in importance
    ] == by_magnitude


def test_exported_model_scores_match_fitted_model(spark, awkward_dir):
    loan_book = read_loan_book(awkward_dir)
    applications = pd.DataFrame(read_table_rows(awkward_dir, "applications"))
    scores = training.model_export_round_trip(spark, awkward_dir).toPandas()
    assert (
        scores.application_id.is_unique
        and (scores.fitted_pd == scores.reloaded_pd).all()
    )
    scores = scores.merge(applications)
    expected = compute_reference_scores(
        brute_force.resolved(loan_book), scores, loan_book
    )
    np.testing.assert_allclose(scores.fitted_pd, expected, atol=1e-6)


def test_out_of_time_fit_excludes_loans_after_cutoff(spark, small_dir):
    loan_book = read_loan_book(small_dir)
    is_before_cutoff = loan_book.approval_date < dt.date(2021, 1, 1)
    train = loan_book[is_before_cutoff]
    test = brute_force.resolved(loan_book[~is_before_cutoff])
    test = test.assign(
        score=compute_reference_scores(brute_force.resolved(train), test, train)
    )
    metrics_by_year = {
        row.year: row
        for row in validation.out_of_time_validation(spark, small_dir).collect()
    }
    for year, loans in test.groupby(test.approval_date.map(lambda date: date.year)):
        auc = (
            brute_force.auc(loans.score, loans.target)
            if loans.target.nunique() == 2
            else None
        )
        expected = (year, len(loans), loans.target.sum(), loans.score.mean(), auc)
        assert tuple(metrics_by_year.pop(year)) == pytest.approx(expected, abs=1e-6)
    assert not metrics_by_year


@pytest.mark.parametrize("portfolio", ["small_dir", "awkward_dir"])
def test_state_models_match_reference_solutions(spark, request, portfolio):
    data_dir = request.getfixturevalue(portfolio)
    loan_book = read_loan_book(data_dir)
    fits_by_state = {
        row.state: row[1:]
        for row in validation.fit_state_models(spark, data_dir).collect()
    }
    for state, loans in brute_force.resolved(loan_book).groupby("state"):
        if loans.target.nunique() < 2:
            continue
        design = brute_force.design_matrix(loans, loan_book).filter(regex="^(?!state_)")
        targets = loans.target.to_numpy()
        optimum = brute_force.fit_logistic_regression(design, targets)
        losses = np.logaddexp(0, (1 - 2 * targets) * (design @ optimum))
        log_loss = (brute_force.balanced_weights(targets) * losses).mean()
        expected = (len(loans), targets.sum(), *np.exp(optimum.iloc[:2]), log_loss)
        assert fits_by_state.pop(state) == pytest.approx(expected, rel=1e-6)
    assert not fits_by_state


def test_cross_validation_uses_out_of_fold_predictions(spark, small_dir):
    loans_df = open_portfolio(spark, small_dir).loans()
    loan_book = read_loan_book(small_dir)
    labelled_df = features.get_labelled_loans(loans_df)
    labelled = labelled_df.withColumn(
        "fold", splitting.plan_folds(labelled_df, 3)
    ).toPandas()
    results = cross_validate(loans_df, log10_strengths=(-2, 1), folds=3).collect()
    for row in results:
        fold_aucs = []
        for fold, holdout in labelled.groupby("fold"):
            scores = compute_reference_scores(
                labelled[labelled.fold != fold], holdout, loan_book, 10.0**row.log10_c
            )
            fold_aucs.append(brute_force.auc(scores, holdout.target))
        expected = (len(labelled), min(fold_aucs), np.mean(fold_aucs), max(fold_aucs))
        assert row[1:5] == pytest.approx(expected, abs=1e-4)
        assert row.is_best == (row.mean_auc == max(other.mean_auc for other in results))
    assert len(results) == 2


def test_challenger_holdout_auc_is_competitive_with_baseline(
    spark, medium_dir, tmp_path
):
    scores = validation.challenger_default_model(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert scores.challenger_pd.between(0, 1).all()
    feature_cols = ["loan_amount", "term_months", "naics_sector", "state"]
    assert (
        scores.merge(read_loan_book(medium_dir))
        .groupby(feature_cols)
        .challenger_pd.nunique()
        .max()
        == 1
    )

    test = scores[scores.split == "test"]
    aucs = {
        f"{name}_roc_auc": brute_force.auc(test[f"{name}_pd"], test.target)
        for name in ("baseline", "challenger")
    }
    assert aucs["challenger_roc_auc"] > aucs["baseline_roc_auc"] - 0.02
    exported_metrics = json.loads(
        (tmp_path / "exports" / "challenger_metrics.json").read_text()
    )
    assert exported_metrics == pytest.approx(aucs)


def test_challenger_is_independent_of_input_partitioning(spark, small_dir, tmp_path):
    loans_df = open_portfolio(spark, small_dir).loans()
    loans_df.repartition(4).write.parquet(str(tmp_path / "loan_book.parquet"))
    data_dirs = (small_dir, str(tmp_path))
    assert_same_rows(
        *(
            validation.challenger_default_model(spark, data_dir)
            for data_dir in data_dirs
        )
    )
