"""Parse calendar dates from raw text.

Supported formats are combined into one regex that rewrites the text to year-month-day. Unlike a
chain of ``try_to_date`` calls, this avoids an exception per unmatched format, is independent of the
session time zone and parser policy, and keeps the generated code small enough for the JIT.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_join,
    coalesce,
    get,
    last_day,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    trunc,
    when,
)

from lendwright.functions.text import PADDING_PATTERN, matches

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_MONTH_NUMBERS = {name[:3]: str(number) for number, name in enumerate(MONTHS, start=1)}
_MONTH_ABBREVIATION_PATTERN = "|".join(_MONTH_NUMBERS)
_MONTH_SUFFIX_PATTERN = "|".join(f"(?<={name[:3]}){name[3:]}" for name in MONTHS)

# Valid years are 1678 to 2261. Others, such as 9999, are treated as sentinel values.
_VALID_YEAR_PATTERN = r"167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01]"
# Two-digit year pivot: 69 to 99 map to 19xx and the rest to 20xx.
_CENTURIES = {r"69|[7-9]\d": "19", r"\d\d": "20"}

# Maps each format placeholder to its date part and regex.
_FIELDS = {
    "yyyy": ("year", r"(\d{4})"),
    "yy_or_yyyy": ("year", r"(\d{4}|\d\d)"),
    "m": ("month", r"(1[0-2]|0?[1-9])"),
    "mm": ("month", r"(\d\d)"),
    "mon": ("month", f"((?i:{_MONTH_ABBREVIATION_PATTERN}))"),
    "month": (
        "month",
        f"((?i:{_MONTH_ABBREVIATION_PATTERN}))(?i:{_MONTH_SUFFIX_PATTERN})?",
    ),
    "d": ("day", r"(\d\d?)"),
    "dd": ("day", r"(\d\d)"),
}

STANDARD_FORMATS = (
    "{yyyy}-{m}-{d}",
    "{m}/{d}/{yy_or_yyyy}",
    "{d}-{mon}-{yy_or_yyyy}",
    r"{yyyy}-{mm}-{dd}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "{yyyy}/{m}/{d}",
    "{yyyy}{mm}{dd}",
    "{month} {d}, {yyyy}",
)

# Formats for normalized free-form text, grouped by parsing method in priority order.
FREE_FORM_FORMATS = {
    "free_form": (
        "{yyyy} {m} {d}",
        "{yyyy} {month} {d}",
        "{yyyy}{mm}{dd}",
        "{d} {month} {yy_or_yyyy}",
        "{month} {d} {yy_or_yyyy}",
        "{m} {d} {yy_or_yyyy}",
    ),
    "day_first": ("{d} {m} {yy_or_yyyy}",),
    "month_only": ("{month} {yyyy}", "{yyyy} {month}", "{yyyy} {m}", "{m} {yyyy}"),
}

# Removed from free-form text: times, ordinal suffixes, weekdays, filler words, the 't' in 'sept'.
_NOISE_PATTERNS = (
    r"t?(?<!\d)\d\d?:\d\d(?::\d\d(?:\.\d+)?)?(?: ?[ap]\.?m\.?)?(?: ?(?:z|utc|gmt|[+-]\d\d:?\d\d))?",
    r"(?<=\d)(?:st|nd|rd|th)\b",
    r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b",
    r"\b(?:about|approx|approximately|around|at|ca|circa|est|of|on|the)\b",
    r"(?<=sep)t\b",
)


def _build_formats_pattern(formats: Sequence[str]) -> str:
    """Build a regex that matches any of ``formats``, allowing surrounding whitespace."""
    patterns = {field: pattern for field, (_, pattern) in _FIELDS.items()}
    alternatives = "|".join(fmt.format(**patterns) for fmt in formats)
    return f"{PADDING_PATTERN}(?:{alternatives}){PADDING_PATTERN}"


def _parse_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date using the first matching format. A missing day defaults to 1."""
    group_parts = [
        _FIELDS[field][0] for field in re.findall(r"\{(\w+)\}", "".join(formats))
    ]
    # Only the matching format captures text, so concatenating a date part's groups gives its value.
    replacement = "-".join(
        "".join(
            f"${i}"
            for i, group_part in enumerate(group_parts, start=1)
            if group_part == part
        )
        for part in ("year", "month", "day")
    )
    iso = lower(
        regexp_replace(
            text, rf"(?s)\A(?:{_build_formats_pattern(formats)}\z|.*)", replacement
        )
    )
    for year_pattern, century in _CENTURIES.items():
        iso = regexp_replace(iso, rf"\A(?=(?:{year_pattern})-)", century)
    for name, number in _MONTH_NUMBERS.items():
        iso = replace(iso, lit(name), lit(number))
    # Unlike regexp_substr, this evaluates its argument once even inside a conditional branch.
    extracted = regexp_extract_all(
        iso, lit(rf"\A(?:{_VALID_YEAR_PATTERN})(?:-\d+)+"), 0
    )
    return get(extracted, 0).try_cast("date")


def parse_date(text: Column) -> Column:
    """Parse a date using ``STANDARD_FORMATS``. Return null for unmatched text or invalid dates."""
    # Fast path for the two most common formats.
    iso_text = when(matches(text, r"20\d\d-\d\d-\d\d"), text)
    us_text = when(matches(text, r"\d\d?/\d\d?/20\d\d"), text)
    fast_path = coalesce(
        iso_text, regexp_replace(us_text, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    )
    return coalesce(
        fast_path.try_cast("date"), _parse_with_formats(text, STANDARD_FORMATS)
    )


def _normalize_date_text(text: Column) -> Column:
    """Lowercase the text, remove noise and join the remaining tokens with single spaces."""
    cleaned = regexp_replace(lower(text), "|".join(_NOISE_PATTERNS), " ")
    return array_join(regexp_extract_all(cleaned, lit(r"\d+|\p{L}+"), 0), " ")


def parse_free_form_date(text: Column) -> Column:
    """The date in text such as '3rd of May 2022', '31/12/2021' or 'March 2021'.

    Two leading numbers are month and day wherever they can be, as in the standard forms. Text with
    words of unknown meaning, such as 'not before May 2022', gives null rather than a guess.
    """
    return _parse_with_formats(
        _normalize_date_text(text),
        [fmt for formats in FREE_FORM_FORMATS.values() for fmt in formats],
    )


def free_form_method(text: Column) -> Column:
    """Return the name of the first method in ``FREE_FORM_FORMATS`` that matches the text."""
    normalized = _normalize_date_text(text)
    candidates = [
        when(matches(normalized, _build_formats_pattern(formats)), method)
        for method, formats in FREE_FORM_FORMATS.items()
    ]
    return coalesce(*candidates)


def parse_any_date(text: Column) -> Column:
    """Parse a date using the standard formats, falling back to free-form parsing."""
    return coalesce(parse_date(text), parse_free_form_date(text))


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp, as stored, to the first day of its calendar month."""
    return trunc(date_col.cast("date"), "month")


def quarter_end(date_col: Column | str) -> Column:
    """Return the last day of a date's calendar quarter."""
    return last_day(add_months(trunc(date_col, "quarter"), 2))
