"""Streaming jobs that evaluate loan applications against a static portfolio."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import when
from pyspark.sql.streaming import StreamingQuery

from lendwright.operators import underwriting
from lendwright.operators.monitoring import daily_volume, sliding_volume
from lendwright.operators.scoring import with_scores
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio
from lendwright.sources.feeds import stream_applications
from lendwright.sources.scratch import materialize
from lendwright.streaming.runner import (
    start_append_stream,
    use_rocksdb_state_store,
    start_report_stream,
)

DECISION_LOG = "decision_log"
APPLICATION_WINDOWS = "application_windows"
INVALID = "Invalid"


def follow_applications(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Underwrite each incoming application exactly once, marking validation failures 'Invalid'."""
    portfolio = open_portfolio(spark, data_dir)
    scorecard_df = materialize(portfolio.scorecard())
    requests_df = underwriting.deduplicate_requests(
        stream_applications(spark, landing_dir)
    )
    checked_df = underwriting.with_checks(requests_df, scorecard_df, portfolio.policy)
    decisions_df = underwriting.with_decisions(
        checked_df, portfolio.model, scorecard_df, portfolio.policy
    )
    values_if_invalid = {
        "predicted_pd": None,
        "expected_loss": None,
        "decision": INVALID,
        "reasons": None,
    }
    outcome_columns = [
        when(decisions_df.accepted, decisions_df[name]).otherwise(fallback).alias(name)
        for name, fallback in values_if_invalid.items()
    ]
    decision_log_df = decisions_df.select("application_id", *outcome_columns)
    with use_rocksdb_state_store(spark):
        return start_append_stream(
            decision_log_df, Outputs(spark, output_dir), DECISION_LOG, interval
        )


def follow_application_volume(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate requested amount and expected loss per state over seven-day sliding windows.

    A late-arriving application updates the windows that it belongs to, however old they are.
    """
    portfolio = open_portfolio(spark, data_dir)
    requests_df = underwriting.deduplicate_requests(
        stream_applications(spark, landing_dir)
    )
    valid_df = underwriting.accepted_requests(
        requests_df, portfolio.known_segments(), portfolio.policy
    )
    daily_volume_df = daily_volume(with_scores(valid_df, portfolio.model))
    out = Outputs(spark, output_dir)
    with use_rocksdb_state_store(spark):
        return start_report_stream(
            daily_volume_df, sliding_volume, out, APPLICATION_WINDOWS, interval
        )
