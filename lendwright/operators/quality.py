"""Data quality audits for dropped, imputed, misparsed, late and duplicate input records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lendwright.functions.codes import parse_sector, parse_state, parse_status
from lendwright.functions.dates import (
    free_form_method,
    parse_date,
    parse_free_form_date,
)
from lendwright.functions.measures import is_defaulted, is_resolved
from lendwright.functions.numbers import parse_amount, parse_term
from lendwright.functions.text import null_if_missing
from lendwright.operators.cleaning import is_usable, standardize
from lendwright.operators.projection import with_columns_no_pushdown
from lendwright.operators.skew import with_group_totals, with_row_numbers
from lendwright.schemas import LOAN_VALUE_COLUMNS, RAW_VALUE_COLUMNS, UNKNOWN_CODE
from lendwright.sources.scratch import materialize


def stage_counts(records: DataFrame) -> DataFrame:
    """Return one row of control totals: records read, dropped, kept and usable for training."""
    counts = standardize(records).agg(
        count("*").alias("rows_read"),
        count_if(~is_usable()).alias("rows_dropped"),
        count_if(is_usable()).alias("rows_kept"),
        count_if(is_usable() & is_resolved()).alias("resolved_loans"),
        count_if(is_usable() & is_defaulted()).alias("defaulted_loans"),
    )
    rate = try_divide("defaulted_loans", "resolved_loans") * 100
    return counts.withColumn("default_rate_pct", rate)


def fallback_counts(records: DataFrame) -> DataFrame:
    """Count the missing, invalid and valid values in each raw loan column."""
    parsers = {
        "grossapproval": parse_amount,
        "naicscode": parse_sector,
        "borrstate": parse_state,
        "terminmonths": parse_term,
        "approvaldate": parse_date,
    }
    raw_df = records.select(
        *(null_if_missing(name).alias(name) for name in RAW_VALUE_COLUMNS)
    )
    parsed_cols = {f"{name}_value": parse(col(name)) for name, parse in parsers.items()}

    def count_values(name: str) -> Column:
        num_present = count(name)
        num_valid = count(f"{name}_value") if name in parsers else num_present
        return struct(
            lit(name), count("*") - num_present, num_present - num_valid, num_valid
        )

    counts = with_columns_no_pushdown(raw_df, **parsed_cols).agg(
        array(*map(count_values, RAW_VALUE_COLUMNS)).alias("all")
    )
    columns = ("column_name", "missing_values", "unusable_values", "usable_values")
    return counts.select(inline("all").alias(*columns))


def code_mappings(records: DataFrame) -> DataFrame:
    """Map every distinct raw industry code, state and status to its cleaned value.

    Values are aggregated first, so each distinct value is cleaned only once.
    """
    parsers = {
        "naicscode": parse_sector,
        "borrstate": parse_state,
        "loanstatus": parse_status,
    }
    unpivoted = records.unpivot([], list(parsers), "column_name", "text")
    raw_value = coalesce(null_if_missing("text"), lit("")).alias("raw_value")
    counts = unpivoted.groupBy("column_name", raw_value).agg(
        count("*").alias("records")
    )
    parse_exprs = [
        when(col("column_name") == name, parse(col("raw_value")))
        for name, parse in parsers.items()
    ]
    cleaned_value = coalesce(*parse_exprs, lit(UNKNOWN_CODE)).alias("cleaned_value")
    return counts.select("column_name", "raw_value", cleaned_value, "records")


def recovered_dates(records: DataFrame) -> DataFrame:
    """Parse each approval date, falling back to free-form parsing, and report the ``method``."""
    raw_date = col("approvaldate")
    method = when(isnotnull("standard"), "standard")
    return (
        records.withColumn("standard", parse_date(raw_date))
        .withColumn(
            "approval_date", coalesce("standard", parse_free_form_date(raw_date))
        )
        .withColumn(
            "method",
            method.when(isnotnull("approval_date"), free_form_method(raw_date)),
        )
        .select("loan_id", "approvaldate", "approval_date", "method")
    )


def delivery_quality(
    feed: DataFrame, message_id_col: str, event_time_col: str
) -> DataFrame:
    """Count a feed's duplicate deliveries and messages over a day late, per month of arrival."""
    deliveries = feed.selectExpr(
        message_id_col,
        "trunc(date(received_at), 'month') AS month",
        f"datediff(date(received_at), date({event_time_col})) AS days_late",
    )
    messages = deliveries.groupBy(*deliveries.columns).agg(
        count("*").alias("deliveries")
    )
    return messages.groupBy("month").agg(
        count("*").alias("messages"),
        expr("sum(deliveries - 1) AS repeated_deliveries"),
        expr("count_if(days_late > 1) AS late_messages"),
        F.max("days_late").alias("max_days_late"),
    )


def find_duplicate_loans(loans: DataFrame) -> DataFrame:
    """Return loans that duplicate all eight value columns of a loan with a smaller id.

    Groups are counted first, so row numbers are computed only for groups with duplicates.
    """
    # The values themselves are compared; leading with their hash only speeds up the sort.
    hashed = materialize(
        loans.withColumn("content_hash", xxhash64(*LOAN_VALUE_COLUMNS))
    )
    aggregates = {"first_loan_id": F.min("loan_id"), "copies": count("*")}
    counted = with_group_totals(
        hashed, ["content_hash", *LOAN_VALUE_COLUMNS], "loan_id", aggregates
    )
    duplicates = materialize(
        counted.filter("copies > 1").select("loan_id", "loan_amount", *aggregates)
    )
    numbered = with_row_numbers(duplicates, ["first_loan_id"], ["loan_id"])
    return numbered.filter("row_number > 1").selectExpr(
        "loan_id", "first_loan_id", "row_number AS copy_number", "copies", "loan_amount"
    )
