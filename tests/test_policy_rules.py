"""Boundary tests for rankings, segment actions, underwriting decisions and reason codes."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from lendwright import schemas
from lendwright.errors import JobError, MissingColumnError, MissingInputError
from lendwright.modeling.model import DefaultModel, FeatureSpace
from lendwright.operators import rankings, reasons, scorecard, scoring, underwriting
from lendwright.plans import reports
from lendwright.plans import scorecard as scorecard_jobs
from lendwright.plans import underwriting as underwriting_jobs
from lendwright.plans.outputs import Outputs
from lendwright.plans.sql import build_statement
from tests.builders import (
    make_application,
    make_df,
    make_loan,
    make_loans_df,
    model,
    make_model_file,
    write_portfolio,
)
from tests.comparison import assert_same_rows, run_sql

SEGMENTS_SCHEMA = (
    "defaulted_loans bigint, resolved_loans bigint, total_expected_loss double"
)


def test_risk_ranking_uses_unrounded_rates(spark):
    outcomes = {
        "A": (311, 5166),
        "B": (8, 133),
        "C": (1, 32),
        "D": (2, 64),
        "E": (0, 9),
    }
    loans = [make_loan(0, state="F")] + [
        make_loan(0, state=state, status="default" if i < defaults else "paid-in-full")
        for state, (defaults, resolved) in outcomes.items()
        for i in range(resolved)
    ]
    ranking_df = rankings.risk_ranking(make_loans_df(spark, loans), "state").orderBy(
        "state"
    )
    actual = ranking_df.select("default_rate_pct", "risk_rank").collect()
    assert actual == [(6.02, 1), (6.02, 2), (3.13, 3), (3.13, 3), (0.0, 4), (0.0, 4)]


def test_segment_actions_at_rate_boundaries(spark):
    cases = {
        (5999, 100_000, 1.0): "Grow",
        (6, 100, 1.0): "Maintain",
        (13, 100, 1.0): "Maintain",
        (13_001, 100_000, 1.0): "Tighten",
        (0, 0, 1e9 - 1): "Grow",
        (0, 5, 1e9): "Tighten",
    }
    actions_df = scorecard.with_actions(make_df(spark, cases, SEGMENTS_SCHEMA))
    assert {row[:3]: row.recommended_action for row in actions_df.collect()} == cases


@pytest.mark.parametrize(
    "segments, threshold, tightened",
    [(10, 1e9, []), (11, 10, [10, 11]), (12, 10.9, [11, 12])],
)
def test_loss_threshold_depends_on_segment_count(spark, segments, threshold, tightened):
    totals_df = make_df(
        spark, [(0, 1, float(loss)) for loss in range(1, segments + 1)], SEGMENTS_SCHEMA
    )
    rows = sorted(scorecard.with_actions(totals_df).collect())
    assert rows[0].loss_threshold == pytest.approx(threshold)
    assert [row[2] for row in rows if row.recommended_action == "Tighten"] == tightened


def test_decision_combines_pd_and_segment_action(spark):
    actions = ["Grow", "Maintain", None, "Tighten"]
    expected = {
        0.0599: ["Grow", "Maintain", "Maintain", "Tighten"],
        0.06: ["Maintain", "Maintain", "Maintain", "Tighten"],
        0.13: ["Maintain", "Maintain", "Maintain", "Tighten"],
        0.1301: ["Tighten"] * 4,
    }
    cases = [
        (score, *pair)
        for score, decisions in expected.items()
        for pair in zip(actions, decisions)
    ]
    df = make_df(spark, cases, "predicted_pd double, action string, expected string")
    assert (
        df.filter(underwriting.decision(col("action")) != col("expected")).collect()
        == []
    )


def test_reason_codes_at_boundaries(spark):
    cases = {
        (0.3, 61, 100_000.0, 0.15): "industry:neutral",
        (-0.3, 239, 1_000_000.0, -0.15): "industry:neutral",
        (
            0.31,
            60,
            99_999.0,
            0.16,
        ): "industry:raises,term:raises,amount:raises,state:raises",
        (
            -0.31,
            240,
            1_000_001.0,
            -0.16,
        ): "industry:lowers,term:lowers,amount:lowers,state:lowers",
    }
    schema = "sector_coefficient double, term_months int, loan_amount double, state_coefficient double"
    reasons_df = make_df(spark, cases, schema).withColumn(
        "reasons", reasons.reason_codes()
    )
    assert {row[:4]: row.reasons for row in reasons_df.collect()} == cases


def test_reason_messages_include_subject_and_direction(spark, awkward_dir):
    reasons_df = underwriting_jobs.risk_reasons(spark, awkward_dir)
    assert_same_rows(
        reasons_df.drop("message"),
        run_sql(build_statement("reason_directions"), awkward_dir),
    )
    applications_df = spark.read.parquet(f"{awkward_dir}/applications.parquet")
    for row in reasons_df.join(applications_df, "application_id").collect():
        subject = {
            "industry": (
                "Inns, Cafés" if row.naics_sector in ("62", "72") else row.naics_sector
            ),
            "term": f"{row.term_months} months",
            "amount": f"${row.loan_amount:,.2f}",
            "state": row.state,
        }[row.factor]
        assert subject in row.message and row.direction in row.message


def test_extreme_inputs_yield_valid_probabilities(spark):
    feature_space = FeatureSpace((), (), means=(0.0, 0.0), scales=(1e-10, 1.0))
    loans_df = make_loans_df(
        spark, [make_loan(1, loan_amount=1e308), make_loan(2, loan_amount=-1e308)]
    )
    for slope, expected in [(1.0, [1.0, 0.0]), (0.0, [0.5, 0.5])]:
        scored_df = scoring.with_scores(
            loans_df, DefaultModel(0.0, {"loan_amount": slope}, feature_space)
        )
        assert [
            row.predicted_pd for row in scored_df.orderBy("loan_id").collect()
        ] == expected


def test_underwriting_quarantines_invalid_applications(spark, tmp_path):
    applications = [
        make_application(1),
        make_application(1),
        make_application(2, loan_amount=4999.0, state="ca"),
    ]
    applications_dir = write_portfolio(tmp_path / "requests", applications=applications)
    data_dir = write_portfolio(
        tmp_path, loan_book=[make_loan(1)], model_files=[make_model_file(1, model())]
    )
    out = Outputs(spark, str(tmp_path / "out"))
    underwriting_jobs.underwrite_applications(
        spark,
        data_dir,
        out.folder,
        applications=f"{applications_dir}/applications.parquet",
    )
    assert out.read("decisions").select("application_id", "decision").collect() == [
        (1, "Maintain")
    ]
    invalid_df = out.read("invalid_applications").select(
        "application_id", "failed_checks"
    )
    assert invalid_df.collect() == [(2, "amount,state")]


def test_assesses_single_application(spark, tmp_path):
    model_files = [make_model_file(1, model(0.0))]
    data_dir = write_portfolio(
        tmp_path, loan_book=[make_loan(1)], model_files=model_files
    )
    rows = underwriting_jobs.assess_application(
        spark, data_dir, 50_000, 84, "72", "CA"
    ).collect()
    assert [row[:3] for row in rows] == [
        ("TIGHTEN (DECLINE / ENHANCED VETTING)", 0.5, 25_000)
    ] * 2
    assert "Food Services" in rows[0].message and "$50,000.00" in rows[1].message
    with pytest.raises(JobError, match="term,state"):
        underwriting_jobs.assess_application(spark, data_dir, 50_000, 6, "72", "TX")


@pytest.mark.parametrize(
    "tables, complaint",
    [
        ({"model_files": [make_model_file(1, model())]}, "loan_book"),
        ({"loan_book": [make_loan(1)]}, "model_files"),
        ({"loan_book": [make_loan(1)], "model_files": []}, "no saved model"),
    ],
)
def test_underwriting_error_names_missing_input(spark, tmp_path, tables, complaint):
    data_dir = write_portfolio(tmp_path, applications=[make_application(1)], **tables)
    with pytest.raises(MissingInputError, match=complaint):
        underwriting_jobs.underwrite_applications(spark, data_dir)


def test_publish_scorecard_requires_pd_and_writes_expected_loss(spark, tmp_path):
    out = Outputs(spark, str(tmp_path))
    loans_df = out.store("book", make_df(spark, [make_loan(1)], schemas.LOANS))
    with pytest.raises(MissingColumnError, match="predicted_pd"):
        scorecard_jobs.publish_scorecard(spark, out.table("book"), out.folder)
    out.store("book", loans_df.withColumn("predicted_pd", lit(0.25)))
    scorecard_jobs.publish_scorecard(spark, out.table("book"), out.folder)
    assert out.read("scored_loans").first().expected_loss == 25_000
    summary = Path(out.csv("expected_loss_summary")).read_text()
    assert summary.splitlines()[1] == "72,1,100000.00,25000.00,25.00"


def test_summary_handles_policy_overrides_and_missing_industry_names(spark, tmp_path):
    data_dir = write_portfolio(
        tmp_path, loan_book=[make_loan(1)], model_files=[make_model_file(1, model())]
    )
    summary = reports.executive_summary(spark, data_dir).first()
    assert summary.grow_sectors == "Accommodation & Food Services"
    assert summary.tighten_sectors == "Accommodation & Food Services, Retail Trade"
    assert summary.default_rate is None

    (tmp_path / "policy.json").write_text(json.dumps({"few_segments_loss_limit": 1}))
    summary = reports.executive_summary(spark, data_dir).first()
    assert summary.grow_sectors == "Healthcare, Professional Services"
    assert summary.tighten_sectors == "Accommodation & Food Services"

    (tmp_path / "policy.json").write_text(json.dumps({"grow_bellow_pct": 1}))
    with pytest.raises(JobError, match="grow_bellow_pct"):
        reports.executive_summary(spark, data_dir)


def test_pivoted_loss_matrix_export_matches_long_format(spark, awkward_dir, tmp_path):
    cells = reports.expected_loss_matrix(spark, awkward_dir, str(tmp_path)).collect()
    export_path = tmp_path / "exports" / "expected_loss_matrix.csv"
    header, *rows = csv.reader(export_path.read_text(encoding="utf-8").splitlines())
    sectors = sorted({cell.naics_sector for cell in cells})
    assert {"state", "72 - Inns, Cafés", "AB - ", "ab -  (2)"} < set(header)
    exported = {
        (row[0], code): float(value)
        for row in rows
        for code, value in zip(sectors, row[1:])
    }
    assert exported == {cell[:2]: cell.total_expected_loss for cell in cells}


def test_filtering_scorecard_preserves_actions(spark, awkward_dir):
    full_df = reports.scorecard_report(spark, awkward_dir)
    filtered_df = reports.scorecard_report(
        spark, awkward_dir, state="CA", action="Tighten"
    )
    assert_same_rows(
        filtered_df, full_df.filter("state = 'CA' AND recommended_action = 'Tighten'")
    )


def test_sql_query_resolves_portfolio_tables(spark, awkward_dir):
    sql = "SELECT (SELECT count(*) FROM {loans}), sum(total_loans) FROM {scorecard}"
    assert reports.query_portfolio(spark, awkward_dir, sql).collect() == [(402, 402)]
