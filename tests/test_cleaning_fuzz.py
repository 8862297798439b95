"""Fuzz tests comparing the cleaning rules with a pure-Python reference on randomly corrupted text.

All test data is synthetic.
"""

import datetime as dt
import math
import random
import re

import pytest

from lendwright import schemas
from lendwright.functions.text import MISSING_MARKERS, WHITE_SPACE
from lendwright.operators.cleaning import standardize
from lendwright.sources.loan_file import read_loan_file
from tests.builders import make_corrupted_records, make_df, write_loan_csv

DATE_FORMATS = {
    r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
    r"\d{4}/\d\d?/\d\d?": "%Y/%m/%d",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d?/\d\d?/\d\d": "%m/%d/%y",
    r"\d\d?-[A-Za-z]+-\d{4}": "%d-%b-%Y",
    r"\d\d?-[A-Za-z]+-\d\d": "%d-%b-%y",
    r"\d{8}": "%Y%m%d",
    r"[A-Za-z]{3} \d\d?, \d{4}": "%b %d, %Y",
    r"[A-Za-z]{4,} \d\d?, \d{4}": "%B %d, %Y",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d": "%Y-%m-%dT%H:%M:%S",
}


def parse_number(text):
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def date(text):
    for pattern, date_format in DATE_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                parsed_date = dt.datetime.strptime(text, date_format).date()
            except ValueError:
                return None
            return parsed_date if 1678 <= parsed_date.year <= 2261 else None
    return None


def clean_record(record):
    fields = {
        name: "" if value in MISSING_MARKERS else value
        for name, value in record.items()
    }
    amount = re.sub("[$,]", "", fields["grossapproval"]).strip(WHITE_SPACE)
    naics_code = fields["naicscode"].strip(WHITE_SPACE).partition(".")[0]
    state = fields["borrstate"].strip(WHITE_SPACE).upper()
    term = parse_number(fields["terminmonths"].strip(" \t\n\r\f\v"))
    status_map = {
        "CHGOFF|DEFAULT": "default",
        "P I F|PIF|PAID": "paid-in-full",
        "": "current",
    }
    return (
        fields["borrname"] or "Unknown Borrower",
        fields["program"] or "7A",
        (
            None
            if amount.lower() in ("nan", "+nan", "-nan")
            else parse_number(amount) or 0.0
        ),
        naics_code[:2] if naics_code[1:] and naics_code[0] != "0" else "Unknown",
        state if len(state) == 2 else "Unknown",
        int(term) if term is not None and -(2**31) <= int(term) < 2**31 else 60,
        date(fields["approvaldate"].strip(WHITE_SPACE)),
        next(
            status_map[pattern]
            for pattern in status_map
            if re.search(pattern, fields["loanstatus"].upper())
        ),
    )


@pytest.fixture(scope="module")
def records():
    return make_corrupted_records(20_000, random.Random(0))


def test_standardize_matches_reference_on_corrupted_values(spark, records):
    cleaned_df = standardize(make_df(spark, records, schemas.RAW_LOANS).repartition(2))
    for loan_id, *values in cleaned_df.select(
        "loan_id", *schemas.LOAN_VALUE_COLUMNS
    ).collect():
        assert tuple(values) == clean_record(records[loan_id]), records[loan_id]


def test_corrupted_values_round_trip_through_loan_csv(spark, records, tmp_path):
    rows = read_loan_file(
        spark, write_loan_csv(tmp_path / "loans.csv", records)
    ).collect()
    for row, record in zip(rows, records, strict=True):
        assert list(row) == [
            None if text in MISSING_MARKERS else text for text in record.values()
        ]
