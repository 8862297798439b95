"""Apply the loan update feed to the portfolio and its scorecard.

With ``free_form_dates``, updates with dates like '3rd of May 2022' are also treated as valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwright.actions import run_concurrently
from lendwright.operators import updates
from lendwright.operators.cleaning import get_date_parser, rejected_records
from lendwright.operators.scorecard import build_scorecard, compare_scorecards
from lendwright.operators.skew import repartition_if_needed
from lendwright.operators.totals import roll_up
from lendwright.plans import outputs
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import Portfolio, open_portfolio
from lendwright.schemas import LOAN_VALUE_COLUMNS, SEGMENT_KEYS
from lendwright.sources.merged_table import MergedTable
from lendwright.sources.scratch import materialize

UPDATED_LOANS = "updated_loans"


def _read_update_feed(portfolio: Portfolio) -> DataFrame:
    return repartition_if_needed(portfolio.loan_updates(), "update_id")


def _load_status_history(portfolio: Portfolio, free_form_dates: bool) -> DataFrame:
    valid_df = updates.usable_updates(_read_update_feed(portfolio), free_form_dates)
    return updates.build_status_history(portfolio.loans(), valid_df)


def updated_loans_table(out: Outputs) -> MergedTable:
    """Return the target loan table for batch and streaming upserts."""
    return MergedTable(out.spark, out.table(UPDATED_LOANS), updates.apply_updates)


def upsert_loan_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    free_form_dates: bool = False,
) -> DataFrame:
    """Upsert the update feed into a copy of the loan table, and quarantine invalid updates.

    The copy is created on the first run. Reapplying the same updates is idempotent.
    """
    portfolio = open_portfolio(spark, data_dir)
    out = Outputs(spark, output_dir)
    feed = _read_update_feed(portfolio)
    table = updated_loans_table(out)
    invalid_df = rejected_records(feed, get_date_parser(free_form_dates)).distinct()
    valid_df, *_ = run_concurrently(
        spark,
        lambda: materialize(updates.usable_updates(feed, free_form_dates)),
        lambda: table.create_if_absent(
            updates.with_tracking_columns(portfolio.loans())
        ),
        lambda: out.store(outputs.UNUSABLE_UPDATES, invalid_df),
    )
    return table.rewrite(valid_df).select(
        "loan_id", *LOAN_VALUE_COLUMNS, "last_update_id", "change_type"
    )


def refresh_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    free_form_dates: bool = False,
) -> DataFrame:
    """Overwrite the scorecard after loan updates, and report which segments changed action."""
    portfolio = open_portfolio(spark, data_dir)
    valid_df = updates.usable_updates(_read_update_feed(portfolio), free_form_dates)
    movements = materialize(
        updates.segment_movements(portfolio.loans(), valid_df, portfolio.model)
    )
    old_df, new_df = (
        build_scorecard(
            roll_up(movements.filter(snapshot), *SEGMENT_KEYS), portfolio.policy
        )
        for snapshot in ("before", "after")
    )
    return compare_scorecards(
        old_df, Outputs(spark, output_dir).store(outputs.SCORECARD, new_df)
    )


def loan_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    free_form_dates: bool = False,
) -> DataFrame:
    """Write each updated loan's status history as date intervals, which an upsert would discard."""
    history = _load_status_history(open_portfolio(spark, data_dir), free_form_dates)
    return Outputs(spark, output_dir).store("loan_status_history", history)


def status_transitions(
    spark: SparkSession, data_dir: str, free_form_dates: bool = False
) -> DataFrame:
    """Count each quarter's new defaults, pay-offs, cures and reopenings."""
    history = _load_status_history(open_portfolio(spark, data_dir), free_form_dates)
    return updates.status_transitions(history)


def quarter_end_portfolio(
    spark: SparkSession, data_dir: str, free_form_dates: bool = False
) -> DataFrame:
    """Restate quarter-end exposure and expected loss, including late-arriving updates."""
    portfolio = open_portfolio(spark, data_dir)
    loans = portfolio.loans()
    feed = _read_update_feed(portfolio)
    return updates.quarter_end_totals(loans, feed, portfolio.model, free_form_dates)
