"""Streaming jobs for raw loan files: the stream discovers files and the batch reader parses them.

This lets each file use its own header and line terminator, and splits large files across tasks.
Files must have a ``loan_id`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lendwright.errors import JobError
from lendwright.operators.cleaning import clean_loans, get_date_parser
from lendwright.operators.scorecard import build_scorecard, segment_totals
from lendwright.operators.scoring import with_scores
from lendwright.operators.totals import roll_up
from lendwright.plans import outputs
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio
from lendwright.schemas import SEGMENT_KEYS
from lendwright.sources.feeds import stream_file_names
from lendwright.sources.loan_file import read_landed_files
from lendwright.sources.tables import (
    RollingWriter,
    append_batch,
    list_complete_versions,
)
from lendwright.streaming.runner import for_each_batch_with_id

RUNNING_TOTALS = "running_segment_totals"


def _start_loan_file_stream(
    landing_dir: str,
    batch_handler: Callable[[DataFrame, int], object],
    out: Outputs,
    table_name: str,
    interval: str | None,
    free_form_dates: bool,
) -> StreamingQuery:
    """Start a stream that calls ``batch_handler`` with each micro-batch's cleaned loans and id."""

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        raw_df = read_landed_files(out.spark, [path for (path,) in paths_df.collect()])
        if raw_df is not None:
            batch_handler(
                clean_loans(raw_df, read_date=get_date_parser(free_form_dates)),
                batch_id,
            )

    paths_df = stream_file_names(out.spark, landing_dir)
    return for_each_batch_with_id(
        paths_df, "append", process_batch, out, table_name, interval
    )


def follow_loan_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    free_form_dates: bool = False,
) -> StreamingQuery:
    """Clean incoming loan CSVs and append them to the loan table exactly once."""
    out = Outputs(spark, output_dir)
    path = out.table(outputs.LOANS)
    if list_complete_versions(spark, path):
        raise JobError(f"a batch job owns {path}; stream to another output folder")

    def append_loans(loans_df: DataFrame, batch_id: int) -> None:
        append_batch(loans_df, path, batch_id)

    return _start_loan_file_stream(
        landing_dir, append_loans, out, outputs.LOANS, interval, free_form_dates
    )


def follow_scorecard(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
    free_form_dates: bool = False,
) -> StreamingQuery:
    """Maintain a scorecard of all ingested loan CSVs, scored with the portfolio's live model.

    The state is a table of running totals per segment, tagged with the last applied batch id. Every
    batch recomputes all actions, because the loss threshold changes even for segments that are not
    in the batch. Loans are scored only at ingestion, so use a new output folder when the live
    model changes.
    """
    portfolio = open_portfolio(spark, data_dir)
    out = Outputs(spark, output_dir)
    model, policy = portfolio.model, portfolio.policy
    state_writer, scorecard_writer = (
        RollingWriter(out.table(name)) for name in (RUNNING_TOTALS, outputs.SCORECARD)
    )

    def update_scorecard(loans_df: DataFrame, batch_id: int) -> None:
        totals_df = segment_totals(with_scores(loans_df, model))
        if list_complete_versions(spark, out.table(RUNNING_TOTALS)):
            previous_totals_df = out.read(RUNNING_TOTALS)
            is_new_batch = previous_totals_df.filter(col("batch") == batch_id).isEmpty()
            totals_df = previous_totals_df.drop("batch").unionByName(
                totals_df.filter(lit(is_new_batch))
            )
        running_totals_df = state_writer.write(
            roll_up(totals_df, *SEGMENT_KEYS).withColumn("batch", lit(batch_id))
        )
        scorecard_writer.write(build_scorecard(running_totals_df, policy))

    return _start_loan_file_stream(
        landing_dir, update_scorecard, out, outputs.SCORECARD, interval, free_form_dates
    )
