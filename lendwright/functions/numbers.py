"""Parse amounts and loan terms from raw text."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, replace, when

from lendwright.functions.text import PADDING_PATTERN, extract, matches

# Matches a decimal number. Spark's cast alone would also accept '12d', '0x1p3' and 'Infinity'.
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _strip_currency_formatting(text: Column) -> Column:
    return replace(replace(text, lit("$")), lit(","))


def parse_amount(text: Column) -> Column:
    """Parse an amount such as ``' $1,250.50'``. Return null if it is not a finite number."""
    number = extract(_strip_currency_formatting(text), f"({_NUMBER_PATTERN})").try_cast(
        "double"
    )
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def spells_nan(text: Column) -> Column:
    """Return whether an amount is a NaN literal, such as ``'$nan'``. The result is never null."""
    is_nan = matches(
        _strip_currency_formatting(text),
        f"{PADDING_PATTERN}[+-]?(?i:nan){PADDING_PATTERN}",
    )
    return coalesce(is_nan, lit(False))


def parse_term(text: Column) -> Column:
    """Parse a term in months, truncating toward zero; null if non-numeric or out of int range."""
    return (
        when(matches(text, rf"\s*+{_NUMBER_PATTERN}\s*+"), text)
        .try_cast("double")
        .try_cast("int")
    )
