"""Test default forecasts, loss severity and tail losses against in-memory reference versions."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from lendwright.modeling import survival
from lendwright.modeling.tail_loss import tail_losses
from lendwright.plans import exposure
from lendwright.plans.sql import build_statement
from tests.builders import make_df, model, make_model_file, record, write_portfolio
from tests.comparison import assert_same_rows, run_sql

LIFETIMES_SCHEMA = (
    "loan_id bigint, naics_sector string, age_months int, status string, defaulted boolean, "
    "loan_amount double, term_months int"
)
EXPOSURES_SCHEMA = (
    "loan_id bigint, state string, status string, loan_amount double, predicted_pd double, "
    "expected_loss double"
)


def assert_forecast_matches_baseline(forecast_df, lifetimes, coefficients):
    scores = lifetimes.loan_amount / 1e6 * coefficients[0]
    loans = lifetimes.assign(
        score=scores + lifetimes.term_months / 12 * coefficients[1]
    )
    actual_by_id = {row.loan_id: row[3:] for row in forecast_df.collect()}
    for _, sector in loans.groupby("naics_sector"):
        ages = sector.age_months[sector.status == "default"].to_numpy()
        risk_sets = [sector.score[sector.age_months >= age].to_numpy() for age in ages]
        log_sums = np.array([np.logaddexp.reduce(risk_set) for risk_set in risk_sets])
        for loan in sector[sector.status == "current"].itertuples():
            hazards = np.exp(np.minimum(loan.score - log_sums, 100)) * (
                ages > loan.age_months
            )
            horizons = (min(loan.age_months + 12, loan.term_months), loan.term_months)
            default_probs = [
                -np.expm1(-hazards[ages <= horizon].sum()) for horizon in horizons
            ]
            expected = (
                *default_probs,
                *(prob * loan.loan_amount for prob in default_probs),
            )
            assert actual_by_id.pop(loan.loan_id) == pytest.approx(
                expected, rel=1e-7, abs=0
            )
    assert not actual_by_id


def test_open_loan_forecasts_use_sector_baseline_hazard(spark, small_dir):
    lifetimes = run_sql(build_statement("loan_lifetimes"), small_dir).to_pandas()
    ratios = sorted(exposure.fit_default_hazard(spark, small_dir).collect())
    forecast_df = exposure.forecast_open_defaults(spark, small_dir)
    assert_forecast_matches_baseline(
        forecast_df, lifetimes, np.log([row.hazard_ratio for row in ratios])
    )


def test_forecast_handles_extreme_amounts_and_expired_terms(spark):
    cases = [
        (0, True, 1e6, 60),
        (1, False, 2e9, 60),
        (2, False, -1e6, 60),
        (2, False, 1e6, -12),
    ]
    cases += [
        (3, True, 2e6, 60),
        (14, False, 0.0, 14),
        (20, False, -2e9, 99),
        (30, True, -2e9, 99),
    ]
    rows = [
        (n, "72", age, "default" if defaulted else "current", defaulted, amount, term)
        for n, (age, defaulted, amount, term) in enumerate(cases)
    ]
    lifetimes_df = make_df(
        spark, [*rows, (9, "62", 0, "current", False, 1.0, 60)], LIFETIMES_SCHEMA
    )
    hazard_model = survival.HazardModel(
        {"amount_millions": 1.0, "term_years": -0.1}, 9, 3
    )
    forecast_df = survival.forecast_defaults(lifetimes_df, hazard_model)
    assert_forecast_matches_baseline(forecast_df, lifetimes_df.toPandas(), (1.0, -0.1))
    null_forecast_df = survival.forecast_defaults(
        lifetimes_df, survival.HazardModel({}, 9, 3)
    )
    assert [row[3:] for row in null_forecast_df.collect()] == [(None,) * 4] * 6


def test_severity_model_is_fit_on_train_split_only(spark, tmp_path):
    rng = np.random.default_rng(0)
    sectors = rng.choice(["11", "22", "33"], 3001)
    terms = rng.choice([84, 300], 3001)
    shares = (
        0.7 - 0.3 * (terms > 239) - 0.2 * (sectors == "22") + rng.normal(0, 0.2, 3001)
    )

    def train_and_predict(name, shares):
        values = {
            "naicscode": sectors,
            "terminmonths": terms,
            "chargeoffamount": shares * 1e5,
        }
        rows = pd.DataFrame(values).astype(str).to_dict("records")
        records = [record(n, loanstatus="CHGOFF", **row) for n, row in enumerate(rows)]
        records += [
            record(9000, chargeoffamount="5"),
            record(9001, loanstatus="CHGOFF"),
        ]
        tables = {"raw_loans": records, "model_files": [make_model_file(1, model(0.0))]}
        result = exposure.train_severity_model(
            spark, write_portfolio(tmp_path / name, **tables)
        )
        return result.orderBy("loan_id").toPandas()

    loans = train_and_predict("given", shares)
    assert loans.split.value_counts().to_dict() == {
        "train": 2400,
        "test": 601,
        "unlabelled": 2,
    }
    np.testing.assert_allclose(
        loans.observed_share, [*shares.clip(0, 1), np.nan, np.nan]
    )
    np.testing.assert_allclose(loans.adjusted_loss, 50_000 * loans.predicted_share)
    labelled = loans[:3001]
    is_test = labelled.split == "test"
    train_labels = labelled.observed_share.where(labelled.split == "train")
    baseline = train_labels.groupby([sectors, terms]).transform("mean")
    errors = [
        (pred - labelled.observed_share) ** 2
        for pred in (labelled.predicted_share, baseline)
    ]
    assert errors[0][is_test].mean() <= 1.01 * errors[1][is_test].mean()

    altered = train_and_predict("altered", np.where(is_test, 0, shares))
    np.testing.assert_allclose(altered.predicted_share, loans.predicted_share)
    assert set(train_and_predict("unmeasured", shares * np.nan).predicted_share) == {1}


@pytest.mark.parametrize("correlation", [0.0, 0.12])
def test_tail_losses_match_loan_level_monte_carlo(spark, correlation):
    rng = np.random.default_rng(0)
    amounts = rng.lognormal(12, 1.5, 900)
    probs = rng.beta(1, 8, 900)
    amounts[0], probs[0], states = 1e8, 0.02, rng.choice(["CA", "TX", "NY"], 900)
    rows = list(
        zip(range(900), states, ["current"] * 900, amounts, probs, amounts * probs)
    )
    rows += [
        (-1, "ZZ", "default", 1e9, 0.5, 5e8),
        (-2, "ZZ", "current", -5.0, 0.5, -2.5),
    ]
    rows += [(-3, "AK", "current", 7.0, 1.0, 7.0), (-4, "AK", "current", 9.0, 0.0, 0.0)]
    loans_df = make_df(spark, rows, EXPOSURES_SCHEMA)
    estimates = tail_losses(loans_df, correlation).toArrow()

    thresholds = np.array([NormalDist().inv_cdf(prob) for prob in probs])
    idiosyncratic = rng.standard_normal((60_000, 900), np.float32)
    systematic = rng.normal(size=(60_000, 1))
    defaults = (
        idiosyncratic
        < (thresholds - correlation**0.5 * systematic) / (1 - correlation) ** 0.5
    )
    losses = {
        name: defaults[:, states == name] @ amounts[states == name]
        for name in set(states)
    }
    losses |= {"AK": np.full(60_000, 7.0), "All": sum(losses.values())}
    assert estimates.num_rows == 10
    for row in estimates.to_pylist():
        value_at_risk = np.percentile(losses["All"], row["confidence_pct"])
        expected = (
            value_at_risk,
            losses[row["state"]][losses["All"] >= value_at_risk].mean(),
        )
        assert (row["book_value_at_risk"], row["tail_loss"]) == pytest.approx(
            expected, rel=0.04
        )
    by_level = estimates.to_pandas().pivot(index="state", columns="confidence_pct")
    for name in ("open_loans", "expected_loss", "tail_loss"):
        np.testing.assert_allclose(
            by_level[name].drop("All").sum(), by_level[name].loc["All"]
        )
    if correlation:
        assert_same_rows(tail_losses(loans_df.repartition(5), correlation), estimates)


def test_tail_losses_are_empty_without_open_loans(spark):
    assert (
        tail_losses(
            make_df(spark, [(1, "CA", "default", 1.0, 0.5, 0.5)], EXPOSURES_SCHEMA)
        ).count()
        == 0
    )
