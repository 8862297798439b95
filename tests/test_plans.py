"""Tests for the query plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import length, lit, spark_partition_id, year

from lendwright.functions.dates import parse_any_date
from lendwright.modeling.evaluation import roc_auc
from lendwright.modeling.features import get_labelled_loans
from lendwright.modeling.survival import loan_lifetimes
from lendwright.operators import alerts, cleaning, joins, quality, underwriting, updates
from lendwright.operators.sampling import take_first_records
from lendwright.plans import exposure, reports, training
from lendwright.plans.portfolio import open_portfolio
from lendwright.sources.scratch import materialize
from lendwright.streaming.runner import query_settings

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8000


@pytest.fixture(scope="module")
def portfolio(spark, small_dir):
    return open_portfolio(spark, small_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_shuffles(plan):
    return re.findall(r"(?<!Broadcast)Exchange (\w+\(?\w*)", plan)


def test_cleaning_scoring_and_splitting_avoid_shuffles_and_python_udfs(
    portfolio, plan_of
):
    split_df = training.stratified_split(portfolio.spark, portfolio.folder)
    for df in (
        cleaning.clean_loans(portfolio.raw_loans()),
        portfolio.scored_loans(),
        split_df,
    ):
        assert not re.search("Exchange|Python|Join", plan_of(df))


def test_filtering_invalid_records_does_not_repeat_parsing(portfolio, plan_of):
    assert plan_of(cleaning.clean_loans(portfolio.raw_loans())).count("$3-$1-$2") == 1


@pytest.mark.parametrize(
    "operator",
    [
        cleaning.clean_loans,
        cleaning.rejected_records,
        quality.recovered_dates,
        loan_lifetimes,
        lambda raw_df: cleaning.clean_loans(raw_df, read_date=parse_any_date),
    ],
)
def test_parser_codegen_stays_under_jit_limit(portfolio, plan_of, operator):
    code = plan_of(operator(portfolio.raw_loans()), "codegen")
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", code))) < JIT_LIMIT


def test_reports_prune_unused_columns(portfolio, plan_of):
    plan = plan_of(
        reports.top_loss_states(portfolio.spark, portfolio.folder), "formatted"
    )
    expected_schema = (
        "struct<loan_amount:double,naics_sector:string,state:string,term_months:int>"
    )
    assert re.findall(r"ReadSchema: (.+)", plan) == [expected_schema]


def test_filters_are_pushed_down_to_scan(portfolio, plan_of):
    assert "In(status" in plan_of(
        get_labelled_loans(portfolio.scored_loans()), "formatted"
    )
    sample_df = take_first_records(portfolio.raw_loans(), 10)
    assert "LessThanOrEqual(loan_id" in plan_of(sample_df, "formatted")


def test_application_lookups_use_broadcast_joins(portfolio, plan_of):
    scorecard_df = materialize(portfolio.scorecard())
    accepted_df = underwriting.accepted_requests(portfolio.requests(), scorecard_df)
    plan = plan_of(
        underwriting.with_decisions(accepted_df, portfolio.model, scorecard_df)
    )
    assert re.findall(r"\w+Join ", plan) == ["BroadcastHashJoin "] * 3


def test_small_update_batch_does_not_shuffle_unchanged_loans(portfolio, plan_of):
    updates_df = materialize(updates.usable_updates(portfolio.loan_updates()))
    plan = plan_of(
        updates.apply_updates(
            updates.with_tracking_columns(portfolio.loans()), updates_df
        )
    )
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plan)


def test_large_update_batch_shuffles_loan_book_once(spark, portfolio, plan_of):
    updates_df = materialize(updates.usable_updates(portfolio.loan_updates()))
    tracked_df = materialize(updates.with_tracking_columns(portfolio.loans()))
    with query_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = updates.apply_updates(tracked_df, updates_df)
        merged_df.collect()
    final_plan, _ = plan_of(merged_df).split("== Initial Plan ==")
    assert len(re.findall(r"FileScan parquet \[[^]]*change_type", final_plan)) == 1


@pytest.mark.parametrize("job", [reports.filter_scorecard, reports.default_rate_matrix])
def test_filter_and_matrix_reports_avoid_cartesian_joins(portfolio, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(job(portfolio.spark, portfolio.folder))
    )


def test_top_loss_loans_apply_window_limit_before_shuffle(portfolio, plan_of):
    plan = plan_of(
        exposure.top_loss_loans_per_segment(portfolio.spark, portfolio.folder)
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_exact_roc_auc_shuffles_loans_only_by_range_partitioning(portfolio, plan_of):
    scored_df = get_labelled_loans(portfolio.scored_loans()).withColumn(
        "year", year("approval_date")
    )
    *totals_shuffles, loan_shuffle = find_shuffles(plan_of(roc_auc(scored_df, "year")))
    assert (totals_shuffles, loan_shuffle) == (
        ["hashpartitioning(year"] * 2,
        "rangepartitioning(year",
    )


def test_small_default_report_batch_avoids_full_loan_book_scan(spark):
    loans_df = spark.range(800_000).selectExpr(
        "hash(id) * 1L AS loan_id", "0.5D AS predicted_pd"
    )
    lookup_df = materialize(
        alerts.build_loan_lookup(loans_df.withColumn("status", lit("current")))
    )
    reports_df = materialize(loans_df.limit(3).select("loan_id"))
    with query_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        alerts_df = alerts.find_new_defaults(reports_df, lookup_df)
        assert [row.predicted_pd for row in alerts_df.collect()] == [0.5] * 3
    scans = alerts_df._jdf.queryExecution().executedPlan().collectLeaves()
    row_counts = [
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    ]
    assert sum(row_counts) < 80_000


def test_skewed_key_is_spread_across_partitions_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    skewed_df = spark.range(9000).selectExpr(
        "id", "array('hot', NULL, string(id))[id % 3] AS name"
    )
    lookup_df = materialize(
        skewed_df.select("name", length("name").alias("owner")).distinct()
    )
    with query_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.skew_safe_join(skewed_df, lookup_df, "name", "id", "left")
        correct_df = joined_df.withColumn("task", spark_partition_id()).filter(
            "owner <=> length(name)"
        )
        partition_sizes = [
            size for _, size in correct_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2000
