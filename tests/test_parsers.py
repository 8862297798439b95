"""Edge-case tests for the column parsers. Malformed values are synthetic."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lendwright.functions import codes, dates, formats, numbers, text
from tests.builders import make_df


def assert_column_outputs(spark, column_fn, cases, data_type="string"):
    input_df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == cases


def test_null_markers_require_exact_match(spark):
    unchanged = {value: value for value in (" N/A", "none", "  ", "NAN", "0")}
    missing = dict.fromkeys([None, "", "NA", "#N/A N/A", "-1.#QNAN", "<NA>"])
    assert_column_outputs(
        spark, lambda _: text.null_if_missing("value"), unchanged | missing
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {"\t\xa0 a\xa0b \n\N{IDEOGRAPHIC SPACE}": "a\xa0b", "à": "à", "\x85": ""}
    assert_column_outputs(spark, text.strip, cases)


def test_parse_amount(spark):
    valid = {
        " $1,250.50 ": 1250.5,
        "-$5": -5.0,
        "1e3": 1000.0,
        "5.": 5.0,
        ".5": 0.5,
        "$ 7\xa0": 7.0,
    }
    invalid = [
        "(500)",
        "12d",
        "9f",
        "0x1F",
        "inf",
        "1e999",
        "-1e999",
        "75 000",
        "1_000",
        "٣",
    ]
    invalid += [".", "$", "1.2.3", "nan", None]
    assert_column_outputs(spark, numbers.parse_amount, valid | dict.fromkeys(invalid))


def test_detects_only_nan_literals(spark):
    cases = {
        "$nan": True,
        "+NaN": True,
        " -NAN ": True,
        "nano": False,
        "5": False,
        None: False,
    }
    assert_column_outputs(spark, numbers.spells_nan, cases)


def test_parse_term(spark):
    valid = {
        "84": 84,
        "84.9": 84,
        "-12.7": -12,
        "0": 0,
        "\t1.2e2 ": 120,
        "2147483647.9": 2**31 - 1,
    }
    invalid = ["84\xa0", "$84", "1,200", "12d", "2147483648", "1e999", "open", "", None]
    assert_column_outputs(spark, numbers.parse_term, valid | dict.fromkeys(invalid))


def test_parse_sector(spark):
    valid = {
        "722511": "72",
        " 722511.0": "72",
        "ab12": "ab",
        " N/A": "N/",
        "7 1": "7 ",
        "𝟟𝟚𝟚": "𝟟𝟚",
    }
    invalid = ["7", "7 ", "7\xa0 ", "  ", "7.25", ".72", "0", "012345", None]
    assert_column_outputs(spark, codes.parse_sector, valid | dict.fromkeys(invalid))


def test_parse_state(spark):
    valid = {" ca ": "CA", "\tca\xa0": "CA", "zz": "ZZ", "--": "--", "ß": "SS"}
    invalid = ["Texas", "C", "C ", " C", "  ", "C A", "aß", None]
    assert_column_outputs(spark, codes.parse_state, valid | dict.fromkeys(invalid))


def test_parse_status(spark):
    cases = (
        dict.fromkeys(["chgoff", " In default", "PAID AFTER DEFAULT"], "default")
        | dict.fromkeys(["P I F", "pif", "UNPAID", "prepaid"], "paid-in-full")
        | dict.fromkeys(["EXEMPT", "CHARGED OFF", "P  I  F", "", None], "current")
    )
    assert_column_outputs(spark, codes.parse_status, cases)


def test_parse_date_handles_two_digit_years_and_year_bounds(spark):
    cases = {
        "05-Jan-68": dt.date(2068, 1, 5),
        "1/5/69": dt.date(1969, 1, 5),
        "2/29/00": dt.date(2000, 2, 29),
        "1678-01-01": dt.date(1678, 1, 1),
        "12/31/2261": dt.date(2261, 12, 31),
        "1677-12-31": None,
        "2262-01-01": None,
        "0021-03-05": None,
    }
    assert_column_outputs(spark, dates.parse_date, cases)


def test_parse_date_returns_null_for_invalid_or_nonstandard_input(spark):
    bad_dates = [
        "2021-02-30",
        "2/29/2023",
        "31/12/2021",
        "00/00/0000",
        "20211301",
        "0-Mar-21",
    ]
    bad_times = ["2021-03-05 24:00:00", "2021-3-5 10:00:00", "2021-03-05t10:00:00"]
    bad_times += ["2021-03-05 1:00", "2021-03-05\nx"]
    bad_formats = [
        "12345",
        "2021-03",
        "21-03-05",
        "5-March-21",
        "Sept 5, 2021",
        "",
        None,
    ]
    assert_column_outputs(
        spark, dates.parse_date, dict.fromkeys(bad_dates + bad_times + bad_formats)
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dates(dt.date(1969, 1, 1), dt.date(2068, 12, 31)), min_size=30, max_size=30
    )
)
def test_standard_date_formats_round_trip(spark, days):
    date_formats = [
        "{0.year}-{0.month}-{0.day}",
        "{0:%Y-%m-%d}",
        "\xa0{0:%Y-%m-%d}T23:59:59\t",
        "{0.month}/{0.day}/{0.year}",
        "{0:%m/%d/%y}",
        "{0.day}-{0:%b-%y}",
        "{0:%d-%b-%Y}",
        "{0.year}/{0.month}/{0.day}",
        "{0:%Y%m%d}",
        "{0:%b} {0.day}, {0.year}",
        "{0:%B %d, %Y}",
    ]
    cases = {fmt.format(day): day for day in days for fmt in date_formats}
    assert_column_outputs(
        spark,
        dates.parse_date,
        cases | {text.upper(): day for text, day in cases.items()},
    )


@pytest.fixture
def samoan_time(spark):
    """Set the session time zone to Pacific/Apia, which skipped 30 December 2011."""
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_date_ignores_session_time_zone(spark, samoan_time):
    inputs = ["12/30/2011", "2011-12-30 23:30:00", "30-Dec-11"]
    assert_column_outputs(
        spark, dates.parse_date, dict.fromkeys(inputs, dt.date(2011, 12, 30))
    )


def test_parses_free_form_dates(spark):
    third_of_may = [
        "3rd of May 2022",
        "Tuesday, the 3rd of May, 2022",
        "May 3rd 2022 at 4:30 p.m.",
        "03MAY2022",
        "2022.05.03",
        "2022 May 3",
        "2022-05-03T23:10:00.5-07:00",
        "2022-05-03 approx",
        "5-3-22",
    ]
    cases = dict.fromkeys(third_of_may, dt.date(2022, 5, 3)) | {
        "31/12/2021": dt.date(2021, 12, 31),
        "Sept. 5, 2021": dt.date(2021, 9, 5),
        "August 2021": dt.date(2021, 8, 1),
    }
    invalid = ["2021-02-30", "2023-13-01", "9999-12-31", "12345", "not before May 2022"]
    invalid += ["pending", "1.#IND", None]
    assert_column_outputs(spark, dates.parse_any_date, cases | dict.fromkeys(invalid))


def test_reports_free_form_parse_method(spark):
    cases = {
        "3 May 2022": "free_form",
        "31/12/2021": "day_first",
        "May 2022": "month_only",
    }
    assert_column_outputs(spark, dates.free_form_method, cases | {"x": None})


def test_rounding_and_formatting(spark):
    assert_column_outputs(
        spark, formats.round_half_even, {3.125: 3.12, 3.375: 3.38, None: None}, "double"
    )
    dollar_cases = {
        1234.5: "$1,234.50",
        -5000.0: "$-5,000.00",
        -0.001: "$0.00",
        None: None,
    }
    assert_column_outputs(spark, formats.dollars, dollar_cases, "double")
    assert_column_outputs(
        spark,
        formats.percent,
        {6.0: "6.00%", 1234.125: "1234.12%", None: None},
        "double",
    )
    millions_cases = {1_234_450_000.0: "$1234.4M", -250_000.0: "$-0.2M"}
    assert_column_outputs(
        spark, lambda value: formats.format_millions(value, 1), millions_cases, "double"
    )
