"""Jobs that ingest raw loan files and audit the results of data cleaning."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendwright.functions.dates import parse_date
from lendwright.functions.text import null_if_missing
from lendwright.operators import cleaning, quality
from lendwright.operators.sampling import take_first_records
from lendwright.operators.skew import repartition_if_needed
from lendwright.plans import outputs
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio
from lendwright.plans.progress import running
from lendwright.sources.loan_file import LINEAGE_COLUMNS, read_loan_records
from lendwright.sources.tables import write_table

log = logging.getLogger(__name__)

TRIAL_RECORDS = 100_000


class Load(NamedTuple):
    """A persisted loan table and the control totals of the load that wrote it."""

    loans: DataFrame
    rows_read: int
    rows_kept: int


def _store_loans(
    loans: DataFrame, rows_read: int, path: str, partition_by: tuple[str, ...] = ()
) -> Load:
    """Write the cleaned loans. Counting them after the write reads only the Parquet footers."""
    stored_loans = write_table(loans, path, partition_by)
    result = Load(stored_loans, rows_read, stored_loans.count())
    log.info(
        "read %d records and kept %d loans in %s",
        result.rows_read,
        result.rows_kept,
        path,
    )
    return result


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(open_portfolio(spark, data_dir).raw_loans())


def load_loan_file(
    spark: SparkSession,
    loan_file: str,
    output_dir: str,
    max_records: int | None = None,
    free_form_dates: bool = False,
    partition_by_state: bool = False,
    quarantine: bool = False,
) -> Load:
    """Clean a loan CSV, or all loan CSVs under a directory, and overwrite the loan table.

    ``max_records`` limits the load to the first N records. ``free_form_dates`` also accepts dates
    like '3rd of May 2022'. ``partition_by_state`` enables partition pruning on state. ``quarantine``
    also writes the rejected records, for ``replay_rejected_records``.
    """
    out = Outputs(spark, output_dir)
    date_parser = cleaning.get_date_parser(free_form_dates)
    records, rows_read = read_loan_records(spark, loan_file)
    if max_records is not None and max_records < rows_read:
        records = take_first_records(records, max_records)
        rows_read = records.count()
    with running(out, "ingest"):
        if quarantine:
            out.store(
                outputs.QUARANTINE, cleaning.rejected_records(records, date_parser)
            )
        loans = cleaning.clean_loans(records, read_date=date_parser)
        partition_by = ("state",) if partition_by_state else ()
        return _store_loans(loans, rows_read, out.table(outputs.LOANS), partition_by)


def load_lender_files(
    spark: SparkSession, input_dir: str, output_dir: str, free_form_dates: bool = False
) -> Load:
    """Recursively load loan CSVs with any column layout, adding stable IDs and lineage columns.

    The lineage columns ``source_file`` and ``record_number`` trace a suspect loan back to the
    lender's source record. The loan table is overwritten only if every file can be read.
    """
    out = Outputs(spark, output_dir)
    records, rows_read = read_loan_records(spark, input_dir, new_ids=True)
    loans = cleaning.clean_loans(
        records, LINEAGE_COLUMNS, cleaning.get_date_parser(free_form_dates)
    )
    with running(out, "ingest"):
        reordered = loans.select(
            *LINEAGE_COLUMNS, *loans.drop(*LINEAGE_COLUMNS).columns
        )
        return _store_loans(reordered, rows_read, out.table(outputs.LOANS))


def ingest_first_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_records: int = TRIAL_RECORDS,
) -> DataFrame:
    """Clean and write the first N records as a trial load. Rejected records count toward the limit."""
    records = take_first_records(
        open_portfolio(spark, data_dir).raw_loans(), max_records
    )
    path = Outputs(spark, output_dir).table("trial_loans")
    return _store_loans(
        cleaning.clean_loans(repartition_if_needed(records)), records.count(), path
    ).loans


def quarantine_rejected_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    free_form_dates: bool = False,
) -> DataFrame:
    """Quarantine rejected records with all columns and a rejection reason, so they can be fixed."""
    records = _read_raw_records(spark, data_dir)
    rejected = cleaning.rejected_records(
        records, cleaning.get_date_parser(free_form_dates)
    )
    quarantined = Outputs(spark, output_dir).store(outputs.QUARANTINE, rejected)
    checked_columns = {
        name: null_if_missing(name) for name in ("approvaldate", "grossapproval")
    }
    return quarantined.withColumns(checked_columns).select(
        "loan_id", "reason", *checked_columns
    )


def parse_amounts_and_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's amount and term as numbers, flagging where a fallback value was used."""
    return cleaning.audit_amounts_and_terms(open_portfolio(spark, data_dir).raw_loans())


def parse_approval_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's approval date, returning null if it matches no standard format."""
    approval_date = parse_date(col("approvaldate")).alias("approval_date")
    return open_portfolio(spark, data_dir).raw_loans().select("loan_id", approval_date)


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's approval date, including free-form dates, and report the parsing method.

    These are the dates that ``load_loan_file`` uses with ``free_form_dates``.
    """
    return quality.recovered_dates(open_portfolio(spark, data_dir).raw_loans())


def ingest_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a load's control totals: records read, rejected, retained and usable for training."""
    return quality.stage_counts(_read_raw_records(spark, data_dir))


def ingest_fallback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing or invalid values found in each column during cleaning."""
    return quality.fallback_counts(_read_raw_records(spark, data_dir))


def code_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw industry code, state and status with its cleaned value, to expose bad mappings."""
    return quality.code_mappings(open_portfolio(spark, data_dir).raw_loans())


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and late records per feed and month, to show how long figures stay provisional."""
    portfolio = open_portfolio(spark, data_dir)
    application_stats = quality.delivery_quality(
        portfolio.applications(), "application_id", "submitted_at"
    )
    update_stats = quality.delivery_quality(
        portfolio.loan_updates(), "update_id", "as_of_date"
    )
    return application_stats.selectExpr("'applications' AS feed", "*").union(
        update_stats.selectExpr("'loan_updates' AS feed", "*")
    )


def repeated_loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loans and the exposure they double-count."""
    return quality.find_duplicate_loans(
        cleaning.clean_loans(_read_raw_records(spark, data_dir))
    )
