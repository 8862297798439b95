"""Borrower name normalization, from basic cleanup to match keys for entity resolution."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

from lendwright.functions.text import matches, strip, upper_case
from lendwright.schemas import UNKNOWN_BORROWER

# Legal entity suffixes, as they appear after punctuation is removed.
LEGAL_FORMS = (
    "CO",
    "COMPANY",
    "CORP",
    "CORPORATION",
    "INC",
    "INCORPORATED",
    "L L C",
    "LIMITED",
    "LIMITED LIABILITY COMPANY",
    "LLC",
    "LLP",
    "LP",
    "LTD",
    "PC",
    "PLLC",
)
# Placeholders for an unknown borrower, as they appear after punctuation is removed.
PLACEHOLDER_NAMES = (
    "",
    "N A",
    "NA",
    "NAN",
    "NONE",
    "NULL",
    "UNKNOWN",
    UNKNOWN_BORROWER.upper(),
)

_LEGAL_FORM_PATTERN = f"(?:{'|'.join(LEGAL_FORMS)})"
_LEGAL_SUFFIX_PATTERN = (
    rf" (?:AND )?{_LEGAL_FORM_PATTERN}(?: {_LEGAL_FORM_PATTERN}){{0,2}}\z"
)
_TRADING_AS_PATTERN = " (?:DBA|D B A|DOING BUSINESS AS|TRADING AS|AKA|A K A|FKA|F K A) "
_OTHER_PARTIES_PATTERN = r"(?:;\s*ALSO|\sC[/\\]O|\sATTN)\b.*"
# Apostrophes and combining accents, which are not word separators.
_IGNORED_MARKS_PATTERN = r"['\x{2019}\x{300}-\x{36f}]"
_NORMALIZED_NAME_PATTERN = "[A-Z0-9]++(?: [A-Z0-9]++)*+"


def _build_accent_map() -> dict[str, str]:
    """Map accented uppercase Latin letters to their ASCII base letters."""
    letters = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    return {letter: base for letter, base in bases.items() if "A" <= base <= "Z"}


_ACCENT_MAP = _build_accent_map()


def normalize_borrower_name(name: Column | str) -> Column:
    """Trim and uppercase a name, preserving inner whitespace, punctuation and accents."""
    return upper_case(strip(name))


def is_known_borrower(borrower: Column) -> Column:
    """Return whether a name from ``normalize_borrower_name`` is neither empty nor unknown."""
    return ~borrower.isin("", UNKNOWN_BORROWER.upper())


def extract_firm_names(name: Column) -> Column:
    """Return an array of normalized uppercase names: the borrower's name, then any trade names.

    Co-borrowers and addressees following '; also', 'c/o' or 'attn' are excluded as other parties.
    """
    text = replace(replace(upper_case(name), lit(".")), lit(", "), lit(" "))
    # Fast path: most names are already normalized and skip the expensive steps.
    normalized = when(matches(text, _NORMALIZED_NAME_PATTERN), text).otherwise(
        _normalize_words(text)
    )
    return split(normalized, _TRADING_AS_PATTERN)


def _normalize_words(text: Column) -> Column:
    cleaned = regexp_replace(
        text, f"(?sU){_OTHER_PARTIES_PATTERN}|{_IGNORED_MARKS_PATTERN}", ""
    )
    unaccented = translate(cleaned, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values()))
    expanded = replace(unaccented, lit("&"), lit(" AND "))
    return trim(regexp_replace(expanded, r"[^\p{L}\p{M}\p{N}]+", " "))


def extract_core_name(firm_name: Column) -> Column:
    """Strip the leading 'THE' and legal suffix from a name returned by ``extract_firm_names``."""
    return regexp_replace(
        regexp_replace(firm_name, r"\ATHE ", ""), _LEGAL_SUFFIX_PATTERN, ""
    )
