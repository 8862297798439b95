"""Parse industry, state and status codes from raw text, without reference data validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from lendwright.functions.text import PADDING_PATTERN, extract, upper_case
from lendwright.schemas import CURRENT, DEFAULTED, PAID

# Keywords match as substrings, so 'UNPAID' counts as paid. Default keywords take precedence.
DEFAULT_STATUS_KEYWORDS = ("CHGOFF", "DEFAULT")
PAID_STATUS_KEYWORDS = ("P I F", "PIF", "PAID")


def parse_sector(industry_code: Column) -> Column:
    """Extract the first two characters of an industry code such as ``'722511.0'``.

    Return null if the code starts with 0 or has fewer than two characters before a decimal point.
    """
    return extract(industry_code, rf"(?!.{PADDING_PATTERN}\z)([^0.][^.]).*")


def parse_state(text: Column) -> Column:
    """Return the trimmed, uppercased state code, or null if it is not two characters long."""
    return extract(upper_case(text), r"(.\P{IsWhite_Space})")


def parse_status(text: Column) -> Column:
    """'default', 'paid-in-full' or 'current', from a lender's free-text status."""
    upper_text = upper_case(text)
    return (
        when(upper_text.rlike("|".join(DEFAULT_STATUS_KEYWORDS)), DEFAULTED)
        .when(upper_text.rlike("|".join(PAID_STATUS_KEYWORDS)), PAID)
        .otherwise(CURRENT)
    )
