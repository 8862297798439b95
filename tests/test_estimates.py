"""Tests for ROC AUC, sketches, calibration and hazard models against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from lendwright.modeling import bootstrap, calibration, evaluation, survival
from lendwright.plans import exposure, validation
from lendwright.plans.sql import build_statement
from tests import brute_force
from tests.builders import make_df
from tests.comparison import run_sql

LIFETIMES_SCHEMA = "naics_sector string, age_months int, defaulted boolean, loan_amount double, term_months int"


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scored(data_dir):
    return run_sql(build_statement("scored_loans"), data_dir).to_pandas()


def make_outcomes_df(spark, scores, targets):
    rows = zip(range(len(scores)), map(float, scores), map(int, targets))
    return make_df(spark, rows, "loan_id bigint, predicted_pd double, target int")


@pytest.mark.parametrize("levels", [1, 3, 1000])
def test_auc_is_exact_with_many_tied_scores(spark, levels):
    rng = np.random.default_rng(levels)
    scores = rng.integers(0, levels, 900) / levels
    targets = rng.random(900) < 0.1 + scores / 2
    loans_df = make_outcomes_df(spark, scores, targets).selectExpr(
        "*", "loan_id % 2 AS half"
    )
    auc_by_half = dict(
        evaluation.roc_auc(loans_df, "half").select("half", "roc_auc").collect()
    )
    expected = {
        half: brute_force.auc(scores[half::2], targets[half::2]) for half in (0, 1)
    }
    assert auc_by_half == pytest.approx(expected, abs=1e-14)


@pytest.mark.parametrize("targets", [[], [0, 0], [1]])
def test_auc_is_null_without_both_classes(spark, targets):
    loans_df = make_outcomes_df(spark, [0.5] * len(targets), targets)
    class_counts = (sum(targets), len(targets) - sum(targets))
    assert evaluation.roc_auc(loans_df).collect() == [(*class_counts, None)]
    assert bootstrap.auc_interval(loans_df).collect() == [
        (*class_counts, None, None, None)
    ]


def test_bootstrap_interval_matches_delong_and_is_deterministic(
    spark, data_dir, scored
):
    resolved_loans = brute_force.resolved(scored)
    pairs = brute_force.compare_score_pairs(
        resolved_loans.predicted_pd, resolved_loans.target
    )
    std_error = np.sqrt(
        sum(means.var(ddof=1) / len(means) for means in (pairs.mean(0), pairs.mean(1)))
    )
    interval = validation.bootstrap_auc_interval(spark, data_dir).first()
    assert interval[:3] == pytest.approx((*pairs.shape, pairs.mean()))
    expected_bounds = (pairs.mean() - 1.96 * std_error, pairs.mean() + 1.96 * std_error)
    assert interval[3:] == pytest.approx(expected_bounds, abs=0.7 * std_error)
    assert validation.bootstrap_auc_interval(spark, data_dir).first() == interval


def test_approx_auc_and_ks_are_accurate_for_all_sector_sizes(spark, data_dir, scored):
    estimates = {
        row[0]: row[1:]
        for row in validation.approx_sector_auc(spark, data_dir).collect()
    }
    for sector, loans in brute_force.resolved(scored).groupby("naics_sector"):
        if loans.target.nunique() < 2:
            continue
        cdfs = pd.crosstab(
            loans.predicted_pd, loans.target, normalize="columns"
        ).cumsum()
        auc = brute_force.auc(loans.predicted_pd, loans.target)
        cdf_diff = (cdfs[0] - cdfs[1]).abs()
        expected = (loans.target.sum(), (loans.target == 0).sum(), auc, cdf_diff.max())
        assert estimates.pop(sector) == pytest.approx(expected, abs=0.002)
    assert not estimates


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, scored):
    rows = exposure.approx_loan_quantiles(spark, data_dir).collect()
    groups = {"All": scored, **dict(list(scored.groupby("naics_sector")))}
    assert len({row[:3] for row in rows}) == len(rows) == len(groups) * 3 * 4
    for row in rows:
        values = groups[row.naics_sector][row.measure].to_numpy()
        quantile = row.percentile / 100
        is_equal = np.isclose(values, row.estimate, rtol=1e-12, atol=0)
        num_below = ((values < row.estimate) & ~is_equal).sum()
        assert row.loans == len(values) and is_equal.any()
        assert num_below <= (quantile + 0.001) * len(values) + 1
        assert num_below + is_equal.sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_distinct_borrowers_is_within_five_percent(spark, data_dir, scored):
    named_loans = scored.assign(borrower=scored.borr_name.str.strip().str.upper())
    named_loans = named_loans[~named_loans.borrower.isin(["", "UNKNOWN BORROWER"])]
    cube = pd.concat([named_loans, named_loans.assign(state="All")])
    cube = pd.concat([cube, cube.assign(naics_sector="All")])
    exact_counts = cube.groupby(["naics_sector", "state"]).borrower.agg(
        ["size", "nunique"]
    )
    rows = exposure.approx_distinct_borrowers(spark, data_dir).collect()
    assert {row[:2]: row.loans for row in rows} == exact_counts["size"].to_dict()
    expected = exact_counts["nunique"].to_dict()
    assert {row[:2]: row.borrowers for row in rows} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_calibrated_probabilities_sum_to_observed_defaults(spark, data_dir, scored):
    rows = validation.calibrate_sector_pd(spark, data_dir).collect()
    has_both_classes = (
        brute_force.resolved(scored).groupby("naics_sector").target.nunique() == 2
    )
    assert sorted(row.naics_sector for row in rows) == list(
        has_both_classes[has_both_classes].index
    )
    for row in rows:
        loans = scored[scored.naics_sector == row.naics_sector]
        scaled_pd = row.odds_factor * loans.predicted_pd
        calibrated_pd = scaled_pd / (1 - loans.predicted_pd + scaled_pd)
        assert row.defaulted_loans == (loans.status == "default").sum()
        assert calibrated_pd[loans.status != "current"].sum() == pytest.approx(
            row[2], rel=1e-10
        )
        expected = (loans.expected_loss.sum(), calibrated_pd @ loans.loan_amount)
        assert row[-2:] == pytest.approx(expected, rel=1e-10)


def test_calibration_handles_boundary_and_extreme_probabilities(spark):
    loans_by_sector = {
        "stuck high": [(1.0, "default"), (1.0, "paid-in-full"), (0.5, "paid-in-full")],
        "stuck low": [(0.0, "default"), (0.5, "paid-in-full")],
        "partly certain": [(1.0, "default"), (0.2, "default"), (0.2, "paid-in-full")],
        "far apart": [
            (1e-200, "default"),
            (1e-200, "default"),
            (0.999, "paid-in-full"),
        ],
    }
    rows = [
        (sector, *loan, 1.0, 0.0)
        for sector, loans in loans_by_sector.items()
        for loan in loans
    ]
    schema = (
        "naics_sector string, predicted_pd double, status string, loan_amount double"
    )
    loans_df = make_df(spark, rows, f"{schema}, expected_loss double")
    calibrated_df = calibration.calibrated_losses(loans_df)
    factors = dict(calibrated_df.select("naics_sector", "odds_factor").collect())
    expected = {
        "stuck high": None,
        "stuck low": None,
        "partly certain": 4.0,
        "far apart": 1e200,
    }
    assert factors == pytest.approx(expected)


def test_hazard_ratios_maximise_partial_likelihood(spark, medium_dir):
    lifetimes = run_sql(build_statement("loan_lifetimes"), medium_dir).to_pandas()
    lifetimes["defaulted"] = lifetimes.status == "default"
    amount_row, term_row = sorted(
        exposure.fit_default_hazard(spark, medium_dir).collect()
    )
    assert amount_row[2:] == term_row[2:] == (len(lifetimes), lifetimes.defaulted.sum())
    coefficients = np.log([amount_row.hazard_ratio, term_row.hazard_ratio])
    assert brute_force.cox_gradient(lifetimes, coefficients) == pytest.approx(
        [0, 0], abs=1e-5
    )


def test_hazard_fit_does_not_overflow_on_outlier_loan_amount(spark):
    rng = np.random.default_rng(0)
    amounts = rng.uniform(0, 3e6, 80)
    terms = rng.integers(12, 300, 80)
    ages = 1 + rng.exponential(40 * np.exp(-amounts / 1e6)).astype(int)
    rows = [
        ("72", age, True, amount, term)
        for age, amount, term in zip(ages, amounts, terms)
    ]
    lifetimes_df = make_df(spark, [*rows, ("72", 0, True, 2e9, 60)], LIFETIMES_SCHEMA)
    coefficients = np.array(
        list(survival.fit_hazard_model(lifetimes_df).coefficients.values())
    )
    assert coefficients[0] * 2000 > 710
    gradient = brute_force.cox_gradient(lifetimes_df.toPandas(), coefficients)
    assert gradient == pytest.approx([0, 0], abs=1e-5)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, False, 1e6, 12), (2, False, 2e6, 24)],
        [(1, True, 2e6, 84), (2, False, 1e6, 84), (3, False, 4e6, 84)],
        [(1, True, 2e6, 24), (2, False, 1e6, 12), (3, False, 4e6, 48)],
        [(1, True, 5e6, 24), (2, False, 1e6, 12), (3, False, 2e6, 48)],
    ],
    ids=["no loans", "no default", "one term", "collinear", "separated"],
)
def test_hazard_fit_returns_no_coefficients_without_unique_finite_maximum(spark, rows):
    lifetimes_df = make_df(
        spark, [("72", *row) for row in rows], LIFETIMES_SCHEMA
    ).coalesce(1)
    assert survival.fit_hazard_model(lifetimes_df) == (
        {},
        len(rows),
        sum(row[1] for row in rows),
    )


def test_hazard_fit_scales_to_many_sectors_and_ages(spark):
    def make_lifetimes_df(num_sectors):
        return spark.range(num_sectors * 660).selectExpr(
            "string(id div 660) AS naics_sector",
            "int(id % 660) AS age_months",
            "age_months % 3 = 0 AS defaulted",
            "double(pmod(hash(age_months), 2000000) + age_months * 1000) AS loan_amount",
            "pmod(hash(age_months, 1), 300) AS term_months",
        )

    model = survival.fit_hazard_model(make_lifetimes_df(330))
    assert (model.loans, model.defaults) == (217_800, 72_600)
    coefficients = np.array(list(model.coefficients.values()))
    gradient = brute_force.cox_gradient(make_lifetimes_df(1).toPandas(), coefficients)
    assert gradient == pytest.approx([0, 0], abs=1e-5)
