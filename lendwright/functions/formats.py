"""Rounding and locale-independent formatting of currency amounts and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    expr,
    format_number,
    lit,
    replace,
    rint,
)


def round_half_even(value: Column) -> Column:
    """Round half to even at two decimal places. Adding 0.0 normalizes negative zero."""
    return rint(value * 100) / 100 + 0.0


def format_grouped_number(value: Column | str, decimals: int) -> Column:
    """Format as ``'1,234.50'``, rounding half to even. Zero never has a minus sign."""
    return format_number(bround(value, decimals), decimals)


def format_plain_number(value: Column | str, decimals: int) -> Column:
    """Format as ``'1234.50'``, without thousands separators or scientific notation."""
    return replace(format_grouped_number(value, decimals), lit(","))


def dollars(value: Column | str) -> Column:
    """Format an amount in dollars, such as ``'$1,234.50'`` or ``'$-5,000.00'``."""
    return concat(lit("$"), format_grouped_number(value, 2))


def format_thousands(value: Column, decimals: int) -> Column:
    """Format an amount in thousands of dollars, such as ``'$456.7K'``."""
    return concat(lit("$"), format_plain_number(value / 1e3, decimals), lit("K"))


def format_millions(value: Column, decimals: int) -> Column:
    """Format an amount in millions of dollars, such as ``'$1234.5M'``."""
    return concat(lit("$"), format_plain_number(value / 1e6, decimals), lit("M"))


def percent(value: Column | str) -> Column:
    """Format as ``'7.50%'``. The value must already be a percentage."""
    return concat(format_plain_number(value, 2), lit("%"))


def sector_label() -> Column:
    """Build a label such as ``'62 - Healthcare'``, or ``'11 - '`` if ``industry_name`` is null."""
    return expr("concat(naics_sector, ' - ', coalesce(industry_name, ''))")


def sector_title() -> Column:
    """Return the sector's ``industry_name``, falling back to its code."""
    return coalesce("industry_name", "naics_sector")
