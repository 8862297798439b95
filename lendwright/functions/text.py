"""Helpers for whitespace, case and missing values in raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    lit,
    nullif,
    regexp_extract,
    replace,
    rlike,
    upper,
)

# All characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Matches zero or more Unicode whitespace characters.
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

# Null markers from spreadsheets and statistics tools. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def upper_case(text: Column) -> Column:
    """Uppercase Unicode text. Spark's ``upper`` alone maps i to a dotted I in a Turkish locale."""
    return upper(replace(text, lit("i"), lit("I")))


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches a regex."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def extract(text: Column, pattern: str) -> Column:
    """Extract capture group 1 of a full match, ignoring outer whitespace; null if no match."""
    extracted = regexp_extract(
        text, rf"(?s)\A{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z", 1
    )
    return nullif(extracted, lit(""))


def null_if_missing(col_name: str) -> Column:
    """Replace missing-value markers in a column with null, leaving other values unchanged."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"CASE WHEN {col_name} NOT IN ({markers}) THEN {col_name} END")
