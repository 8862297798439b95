"""Streaming jobs for loan updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendwright.operators import alerts
from lendwright.operators.updates import with_tracking_columns, usable_updates
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio
from lendwright.plans.updates import UPDATED_LOANS, updated_loans_table
from lendwright.schemas import LOAN_VALUE_COLUMNS
from lendwright.sources.feeds import stream_loan_updates
from lendwright.sources.merged_table import MergedTable
from lendwright.sources.scratch import materialized
from lendwright.sources.tables import list_complete_versions
from lendwright.streaming.runner import for_each_batch, use_rocksdb_state_store

DEFAULT_ALERTS = "default_alerts"
BOOK_LOOKUP = "booked_loan_scores"


def _alerts_table(out: Outputs) -> MergedTable:
    return MergedTable(out.spark, out.table(DEFAULT_ALERTS), alerts.latest_alerts)


def follow_loan_updates(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
    free_form_dates: bool = False,
) -> StreamingQuery:
    """Merge incoming updates into a copy of the loan book; late ones never overwrite newer ones.

    The stream is stateless: the table itself tracks the last update applied to each loan.
    """
    out = Outputs(spark, output_dir)
    loans_table = updated_loans_table(out)
    loans_table.create_if_absent(
        with_tracking_columns(open_portfolio(spark, data_dir).loans())
    )
    valid_updates_df = usable_updates(
        stream_loan_updates(spark, landing_dir), free_form_dates
    )
    return for_each_batch(
        valid_updates_df, "append", loans_table.merge, out, UPDATED_LOANS, interval
    )


def read_updated_loans(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the updated loan book, with the id and as-of date of each loan's last applied update."""
    loans_df = updated_loans_table(Outputs(spark, output_dir)).read()
    return loans_df.select(
        "loan_id", *LOAN_VALUE_COLUMNS, "last_update_id", "as_of_date"
    )


def follow_defaults(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
    free_form_dates: bool = False,
) -> StreamingQuery:
    """Maintain one alert per newly defaulted loan, with its predicted probability of default.

    The loan book is scored once, on the first run, into a narrow lookup table. Each micro-batch
    then reads only the parts of that table that could contain its loans.
    """
    out = Outputs(spark, output_dir)
    if not list_complete_versions(spark, out.table(BOOK_LOOKUP)):
        out.store(
            BOOK_LOOKUP,
            alerts.build_loan_lookup(open_portfolio(spark, data_dir).scored_loans()),
        )
    alerts_table = _alerts_table(out)
    loan_lookup_df = out.read(BOOK_LOOKUP)

    def update_alerts(batch_df: DataFrame) -> None:
        with materialized(batch_df) as changes_df:
            alerts_df = alerts.find_new_defaults(changes_df, loan_lookup_df)
            if not alerts_table.create_if_absent(alerts_df):
                alerts_table.merge(alerts_df)

    valid_updates_df = usable_updates(
        stream_loan_updates(spark, landing_dir), free_form_dates
    )
    default_reports_df = alerts.default_reports(valid_updates_df)
    with use_rocksdb_state_store(spark):
        return for_each_batch(
            default_reports_df, "update", update_alerts, out, DEFAULT_ALERTS, interval
        )


def read_default_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts raised so far. A cured loan keeps its row, with ``still_default`` false."""
    return _alerts_table(Outputs(spark, output_dir)).read().drop("updates_seen")
