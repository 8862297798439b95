"""Tests for report jobs on small synthetic loan datasets, with hand-calculated expected values."""

import datetime as dt
import math

import pytest

from lendwright.plans import (
    exposure,
    ingest,
    rankings,
    scorecard,
    underwriting,
    updates,
    validation,
)
from tests.builders import (
    make_application,
    make_loan,
    model,
    make_model_file,
    record,
    update,
    write_portfolio,
)

DEFAULT, PAID = "default", "paid-in-full"
# This model predicts a default probability of 0.205 in sector 'lo', 0.795 in 'hi' and 0.5 otherwise.
EFFECT = math.log(0.795 / 0.205)
MODELS = [
    make_model_file(1, model(0.0, naics_sector_lo=-EFFECT, naics_sector_hi=EFFECT))
]
day = dt.date.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        data_dir = write_portfolio(tmp_path, **{"model_files": MODELS, **tables})
        result_df = job(spark, data_dir)
        return [
            tuple(row) for row in result_df.orderBy(result_df.columns[:3]).collect()
        ]

    return run_job


def approx_rows(*rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def logit(probability):
    return math.log(probability / (1 - probability))


def test_quarter_end_portfolio_applies_late_updates_and_skips_invalid_ones(run):
    loan_updates = [
        update(1, 1, "2025-04-01", loanstatus="CHGOFF", grossapproval="80"),
        update(2, 1, "2025-03-31", grossapproval="60"),
        update(3, 2, "2025-06-30", grossapproval="-10"),
        update(4, 1, "2025-12-01", approvaldate="never"),
    ]
    assert run(
        updates.quarter_end_portfolio,
        loan_book=[make_loan(1)],
        loan_updates=loan_updates * 2,
    ) == [
        (day("2025-03-31"), "72", "current", 1, 60, 30),
        (day("2025-06-30"), "72", "current", 1, -10, -5),
        (day("2025-06-30"), "72", DEFAULT, 1, 80, 40),
        (day("2025-12-31"), "72", "current", 1, -10, -5),
        (day("2025-12-31"), "72", DEFAULT, 1, 80, 40),
    ]


def test_status_history_and_transitions_are_ordered_by_effective_date(run):
    loan_updates = [
        update(9, 1, "2025-01-10"),
        update(8, 1, "2025-02-01", loanstatus="CHGOFF"),
        update(2, 1, "2025-05-01", loanstatus="PIF"),
        update(3, 1, "2025-05-01"),
        update(4, 2, "2025-02-02", loanstatus="PIF"),
    ]
    tables = {
        "loan_book": [make_loan(1), make_loan(3)],
        "loan_updates": loan_updates + loan_updates[:2],
    }
    assert run(updates.loan_status_history, **tables) == [
        (1, 1, "current", None, day("2025-02-01")),
        (1, 2, DEFAULT, day("2025-02-01"), day("2025-05-01")),
        (1, 3, "current", day("2025-05-01"), None),
        (2, 1, PAID, day("2025-02-02"), None),
    ]
    assert run(updates.status_transitions, **tables) == [
        (day("2025-03-31"), None, PAID, 1, 1),
        (day("2025-03-31"), "current", DEFAULT, 1, 0),
        (day("2025-06-30"), DEFAULT, "current", 1, 1),
    ]


def test_application_drift_includes_bins_empty_in_either_population(run):
    loans = [make_loan(1), make_loan(2, state="TX")]
    applications = [make_application(1, term_months=60)] * 2 + [
        make_application(2, state="ZZ")
    ]
    expected_state_psi = 0.5 * math.log(2) + 0.4999 * math.log(5000)
    expected_term_psi = 2 * 0.9999 * math.log(10_000)
    drift_rows = run(
        underwriting.application_drift, loan_book=loans, applications=applications
    )
    assert [row[1:] for row in drift_rows] == approx_rows(
        ("loan_amount", 1, 0.0),
        ("naics_sector", 1, 0.0),
        ("predicted_pd", 1, 0.0),
        ("state", 1, expected_state_psi),
        ("term_months", 1, expected_term_psi),
    )


def test_model_swap_impact_reports_decision_changes(run):
    models = [
        make_model_file(n, model(logit(pd)))
        for n, pd in ((1, 0.2), (2, 0.1), (3, 0.05))
    ]
    applications = [
        make_application(1),
        make_application(1),
        make_application(2),
        make_application(3, term_months=1),
    ]
    tables = {"loan_book": [make_loan(1, status=PAID)], "applications": applications}
    assert run(
        underwriting.model_swap_impact, model_files=models, **tables
    ) == approx_rows(
        (1, "Tighten", "Grow", 2, 500e3, 100e3, 25e3),
        (2, "Maintain", "Grow", 2, 500e3, 50e3, 25e3),
    )
    assert run(underwriting.model_swap_impact, **tables) == []


def test_roc_auc_handles_many_saved_models(run):
    models = [
        make_model_file(n, model(-0.5, state_TX=n % 3 - 1.0)) for n in range(1200)
    ]
    loans = [make_loan(1, status=DEFAULT, state="TX"), make_loan(2, status=PAID)]
    auc_rows = run(validation.exact_roc_auc, loan_book=loans, model_files=models)
    assert auc_rows == [(n, 1, 1, n % 3 / 2) for n in range(1200)]


def test_decile_backtest_breaks_score_ties_by_loan_id(run):
    loans = [
        make_loan(n, status=DEFAULT if n < 3 else PAID, loan_amount=10.0)
        for n in range(1, 20)
    ]
    loans += [make_loan(99, status=DEFAULT, naics_sector="hi", loan_amount=1000.0)]
    assert run(
        validation.pd_decile_backtest, loan_book=[*loans, make_loan(0)]
    ) == approx_rows(
        (1, 2, 2, 0.6475, 1.0, 800.0, 1010.0, 2 / 3),
        (2, 2, 1, 0.5, 0.5, 10.0, 10.0, 1.0),
        *((decile, 2, 0, 0.5, 0.0, 10.0, 0.0, 1.0) for decile in range(3, 11)),
    )


def test_score_equal_to_cutoff_is_not_declined(run):
    loans = [
        make_loan(1, status=DEFAULT, naics_sector="hi", loan_amount=7.0),
        make_loan(2, status=PAID, loan_amount=-3.0),
        make_loan(3, status=DEFAULT, naics_sector="lo", loan_amount=1.0),
    ]
    assert run(
        validation.pd_cutoff_sweep, loan_book=[*loans, make_loan(4)]
    ) == approx_rows(
        *((cutoff, 2, 1, 8.0, -3.0, 2 / 3, 1.0) for cutoff in range(1, 21)),
        *((cutoff, 1, 1, 7.0, -3.0, 0.5, 0.5) for cutoff in range(21, 50)),
        *((cutoff, 1, 0, 7.0, 0.0, 1.0, 0.5) for cutoff in range(50, 80)),
        *((cutoff, 0, 0, 0.0, 0.0, 0.0, 0.0) for cutoff in range(80, 100)),
    )


def test_loss_concentration_can_exceed_100_percent_with_negative_loan_amount(run):
    loans = [
        make_loan(n, loan_amount=amount) for n, amount in enumerate([40.0, -20.0, 80.0])
    ]
    assert run(exposure.loss_concentration_curve, loan_book=loans) == approx_rows(
        *((top_pct, 1, 80.0, 40.0, 40.0, 80.0) for top_pct in range(1, 34)),
        *((top_pct, 2, 120.0, 60.0, 20.0, 120.0) for top_pct in range(34, 67)),
        *((top_pct, 3, 100.0, 50.0, -10.0, 100.0) for top_pct in range(67, 101)),
    )


def test_segment_rate_intervals_handle_edge_cases(run):
    statuses_by_state = {
        "AA": [DEFAULT],
        "BB": [PAID] * 61,
        "CC": ["current"],
        "DD": [DEFAULT, PAID] * 50,
    }
    state_status_pairs = [
        (state, status)
        for state, statuses in statuses_by_state.items()
        for status in statuses
    ]
    loans = [
        make_loan(n, state=state, status=status)
        for n, (state, status) in enumerate(state_status_pairs)
    ]
    half_width = 98 / math.sqrt(103.8416)
    assert run(rankings.segment_rate_intervals, loan_book=loans) == approx_rows(
        ("72", "AA", 1, 1, 100 / 4.8416, 100, "high"),
        ("72", "BB", 0, 61, 0, 384.16 / 64.8416, "low"),
        ("72", "CC", 0, 0, 0, 100, "unclear"),
        ("72", "DD", 50, 100, 50 - half_width, 50 + half_width, "high"),
    )


def test_survival_curves_keep_loans_at_risk_until_default_or_censoring(run):
    outcomes = [
        ("CHGOFF", 29),
        ("PIF", 30),
        ("CHGOFF", 59),
        ("EXEMPT", 60),
        ("CHGOFF", 90),
    ]
    records = [
        record(
            n, loanstatus=status, statusdate=str(day("2020-01-05") + dt.timedelta(days))
        )
        for n, (status, days) in enumerate([*outcomes, ("CHGOFF", -1)])
    ] + [record(9, loanstatus="CHGOFF")]
    expected_curve = [(0, 5, 1, 0.8), (1, 4, 1, 0.6), (3, 1, 1, 0)]
    group_key_by_job = {
        exposure.default_survival_curve: "72",
        exposure.vintage_survival_curve: 2020,
    }
    for job, group_key in group_key_by_job.items():
        assert run(job, raw_loans=records) == approx_rows(
            *((group_key, *point) for point in expected_curve)
        )


def test_lender_scorecard_compares_actual_to_expected_defaults(run):
    records = [
        record(1, bankname=" elm", loanstatus="CHGOFF", naicscode="lo"),
        record(2, bankname="ELM", grossapproval="10"),
        record(3, bankname="N/A", loanstatus="PIF", naicscode="hi"),
    ]
    assert run(exposure.lender_scorecard, raw_loans=records) == approx_rows(
        ("ELM", 2, 1, 1, 100_010.0, 20_505.0, 100.0, 0.205, 1 / 0.205),
        ("Unknown", 1, 0, 1, 100_000.0, 79_500.0, 0.0, 0.795, 0.0),
    )


def test_delivery_audit_counts_delays_over_one_day_as_late(run):
    loan_updates = [update(1, 1, "2025-12-31")] * 3 + [update(2, 1, "2025-12-30")]
    assert run(
        ingest.feed_delivery_audit,
        loan_updates=loan_updates,
        applications=[make_application(1)],
    ) == [
        ("applications", day("2026-03-01"), 1, 0, 0, 0),
        ("loan_updates", day("2026-01-01"), 2, 2, 1, 2),
    ]


def test_policy_backtest_uses_only_defaults_from_prior_years(run):
    records = [
        record(1, loanstatus="CHGOFF", statusdate="2021-01-01", grossapproval="5"),
        record(2, approvaldate="2021-06-01", loanstatus="PIF", statusdate="2019-01-01"),
        record(3, approvaldate="2022-06-01"),
        record(4, approvaldate="2022-06-01", borrstate="TX"),
    ]
    assert run(scorecard.backtest_segment_policy, raw_loans=records) == [
        (2020, "Maintain", 1, 1, 5, 1, 1, 5, 100),
        (2021, "Grow", 1, 1, 100e3, 0, 1, 0, 0),
        (2022, "Maintain", 1, 1, 100e3, 0, 0, 0, 0),
        (2022, "Tighten", 1, 1, 100e3, 0, 0, 0, 0),
    ]


def test_counteroffer_selects_nearest_eligible_term(run):
    annual_odds_halving_model = model(
        0.0, term_months=-math.log(2) * 80 / 12, state_NY=30.0
    )
    loans = [
        make_loan(1),
        make_loan(2, state="TX", status=DEFAULT),
        make_loan(3, state="NY"),
    ]
    applications = [
        make_application(n, state=state) for n, state in enumerate(["CA", "TX", "NY"])
    ]
    tables = {
        "loan_book": loans,
        "applications": [*applications, make_application(3, term_months=360)],
    }
    tables["model_files"] = [make_model_file(1, annual_odds_halving_model)]
    assert run(underwriting.counteroffer_terms, **tables) == approx_rows(
        (0, 120, 0.5, "offered", 156, 1 / 9, 250e3 / 9, "Maintain"),
        (1, 120, 0.5, "segment_blocked", None, None, None, None),
        (2, 120, 1.0, "no_term", None, None, None, None),
    )
