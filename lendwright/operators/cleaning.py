"""Clean raw loan records without a shuffle. Supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from lendwright.functions.codes import parse_sector, parse_state, parse_status
from lendwright.functions.dates import parse_any_date, parse_date
from lendwright.functions.numbers import parse_amount, parse_term, spells_nan
from lendwright.functions.text import null_if_missing
from lendwright.operators.projection import with_columns_no_pushdown
from lendwright.schemas import (
    FALLBACK_AMOUNT,
    FALLBACK_PROGRAM,
    FALLBACK_TERM,
    LOAN_VALUE_COLUMNS,
    UNKNOWN_BORROWER,
    UNKNOWN_CODE,
)

DateParser = Callable[[Column], Column]


def get_date_parser(free_form_dates: bool) -> DateParser:
    """The standard date forms, and on request also those like '3rd of May 2022'."""
    return parse_any_date if free_form_dates else parse_date


def _amount_or_fallback(parsed_amount: Column) -> Column:
    """Use the fallback for unparsed amounts, except NaN literals that are not null markers."""
    is_nan_literal = spells_nan(null_if_missing("grossapproval"))
    return coalesce(parsed_amount, when(~is_nan_literal, FALLBACK_AMOUNT))


def _with_amount_and_date(records: DataFrame, read_date: DateParser) -> DataFrame:
    return with_columns_no_pushdown(
        records,
        loan_amount=_amount_or_fallback(parse_amount(col("grossapproval"))),
        approval_date=read_date(col("approvaldate")),
    )


def is_usable() -> Column:
    """Check whether a standardized record has the date and amount required to store it."""
    return expr("approval_date IS NOT NULL AND loan_amount IS NOT NULL")


def standardize(records: DataFrame, read_date: DateParser = parse_date) -> DataFrame:
    """Add the eight cleaned loan columns to every record, with fallbacks for invalid input."""
    unknown = lit(UNKNOWN_CODE)
    return _with_amount_and_date(records, read_date).withColumns(
        {
            "borr_name": coalesce(null_if_missing("borrname"), lit(UNKNOWN_BORROWER)),
            "program": coalesce(null_if_missing("program"), lit(FALLBACK_PROGRAM)),
            "naics_sector": coalesce(
                parse_sector(null_if_missing("naicscode")), unknown
            ),
            "state": coalesce(parse_state(null_if_missing("borrstate")), unknown),
            "term_months": coalesce(
                parse_term(col("terminmonths")), lit(FALLBACK_TERM)
            ),
            "status": parse_status(col("loanstatus")),
        }
    )


def clean_loans(
    records: DataFrame, carry: Sequence[str] = (), read_date: DateParser = parse_date
) -> DataFrame:
    """Return valid records as cleaned loans, passing through the input columns in ``carry``."""
    valid_records = standardize(records, read_date).filter(is_usable())
    return valid_records.select("loan_id", *LOAN_VALUE_COLUMNS, *carry)


def rejection_reason() -> Column:
    """Return the first reason a standardized record is rejected, or null if it is valid."""
    return (
        when(null_if_missing("approvaldate").isNull(), "missing_date")
        .when(isnull("approval_date"), "bad_date")
        .when(isnull("loan_amount"), "nan_amount")
    )


def rejected_records(
    records: DataFrame, read_date: DateParser = parse_date
) -> DataFrame:
    """Return the raw records that ``clean_loans`` drops, with their rejection ``reason``."""
    rejected = _with_amount_and_date(records, read_date).filter(~is_usable())
    return rejected.select(*records.columns, rejection_reason().alias("reason"))


def audit_amounts_and_terms(records: DataFrame) -> DataFrame:
    """Return each record's cleaned amount and term, and whether each parsed successfully."""
    parsed = records.withColumns(
        {
            "amount": parse_amount(col("grossapproval")),
            "term": parse_term(col("terminmonths")),
        }
    )
    return parsed.select(
        "loan_id",
        _amount_or_fallback(col("amount")).alias("loan_amount"),
        isnotnull("amount").alias("amount_parsed"),
        coalesce("term", lit(FALLBACK_TERM)).alias("term_months"),
        isnotnull("term").alias("term_parsed"),
    )
