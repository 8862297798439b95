"""Builders for small test tables. All firms, figures and corrupted text are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import json
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendwright import schemas
from lendwright.modeling.model import DefaultModel, FeatureSpace

SCHEMAS = {
    "loan_book": schemas.LOANS,
    "raw_loans": schemas.RAW_LOANS,
    "loan_updates": schemas.LOAN_UPDATES,
    "applications": schemas.APPLICATIONS,
    "model_files": schemas.MODEL_FILES,
    "industry_names": schemas.INDUSTRY_NAMES,
    "scorecard_filters": schemas.SCORECARD_FILTERS,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_loan(loan_id: int, **values) -> dict:
    defaults = {
        "borr_name": "Firm",
        "program": "7A",
        "loan_amount": 100_000.0,
        "naics_sector": "72",
        "state": "CA",
        "term_months": 120,
        "approval_date": dt.date(2020, 1, 5),
        "status": "current",
    }
    return {"loan_id": loan_id, **defaults, **values}


def record(loan_id: int, **values) -> dict:
    """Build a raw record that equals ``make_loan(loan_id)`` after cleaning."""
    defaults = ("Firm", "7A", "100000", "722511", "CA", "120", "2020-01-05", "EXEMPT")
    return {
        "loan_id": loan_id,
        **dict(zip(schemas.RAW_VALUE_COLUMNS, defaults)),
        **values,
    }


def update(update_id: int, loan_id: int, as_of: str, **values) -> dict:
    time_fields = {
        "as_of_date": dt.date.fromisoformat(as_of),
        "received_at": dt.datetime(2026, 1, 1),
    }
    return {"update_id": update_id, **time_fields, **record(loan_id), **values}


def make_application(application_id: int, **values) -> dict:
    defaults = {
        "submitted_at": dt.datetime(2026, 3, 1, 12),
        "received_at": dt.datetime(2026, 3, 1, 13),
        "loan_amount": 250_000.0,
        "term_months": 120,
        "naics_sector": "72",
        "state": "CA",
    }
    return {"application_id": application_id, **defaults, **values}


def model(intercept: float = -2.0, **coefficients: float) -> DefaultModel:
    feature_space = FeatureSpace(
        (), (), means=(100_000.0, 120.0), scales=(500_000.0, 80.0)
    )
    return DefaultModel(intercept, coefficients, feature_space)


def make_model_file(version: int, fitted_model: DefaultModel) -> dict:
    return {
        "model_version": version,
        "document": json.dumps(fitted_model.to_document(), indent=4),
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema((n, _ARROW_TYPES[dtype]) for n, dtype in fields)
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_loans_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.LOANS)


def write_portfolio(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_loan_csv(
    path: Path,
    records: Iterable[dict],
    header: Sequence[str] = (
        "loan_id",
        *schemas.RAW_VALUE_COLUMNS,
        *schemas.RAW_EXTRA_COLUMNS,
    ),
    line_ending: str = "\n",
    encoding: str = "utf-8",
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator=line_ending)
        writer.writerow(header)
        writer.writerows([row.get(name.lower()) for name in header] for row in records)
    return str(path)


def make_corrupted_records(count: int, rng: random.Random) -> list[dict]:
    """Build raw records with up to two random insertions, substitutions or deletions per value."""
    dates = "2021-03-05;12/31/2020;5-Mar-69;29-feb-2024;2261/3/5;3/5/21;16780305;June 5, 2021"
    base_values = {
        "borrname": ["Ash", '"', '""', "a,b", "N/A", ""],
        "program": ["7A", "NULL"],
        "grossapproval": ["$1,250.50", "-5", "1e3", ".5", "nan", "$NaN", "1e308"],
        "naicscode": ["722511", "72.0", "7", "012", "NA"],
        "borrstate": ["CA", "tx", "C", "NA"],
        "terminmonths": ["84", "-1.9", "2147483647", "1e2"],
        "approvaldate": [*dates.split(";"), "Sep 30, 1999", "2021-03-05T23:59:59"],
        "loanstatus": ["chgoff", "chgo", "P I F", "paid", "default"],
    }
    noise = [
        *"0123456789" * 2,
        *" \t\n\r\v\0\x1f\x85\xa0\\\"',.$+-/:#eEdTßﬀıé٣𝟟",
        "",
        "",
        "\r\n",
    ]

    def corrupt(text: str) -> str:
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text) + 1)
            text = text[:index] + rng.choice(noise) + text[index + rng.randrange(2) :]
        return text

    return [
        {"loan_id": loan_id}
        | {name: corrupt(rng.choice(base_values[name])) for name in base_values}
        for loan_id in range(count)
    ]


def write_edge_case_portfolio(data_dir: Path, seed: int = 1) -> str:
    """Write a small, low-cardinality portfolio with many ties, duplicates and boundary values."""
    choice = random.Random(seed).choice
    sectors = ["72", "72", "72", "62", "AB", "ab", "N/", "7 ", "é.", "Unknown"]
    states = ["CA", "CA", "CA", "TX", "NA", '",', "Unknown"]
    amounts = [
        -5000.0,
        0.0,
        5000.0,
        99_999.0,
        100_000.0,
        500_000.0,
        1e6,
        1_000_001.0,
        5e6,
    ]
    terms = [-12, 0, 12, 60, 61, 239, 240, 360, 361]
    approval_dates = [
        "1969-12-31",
        "2019-02-01",
        "2020-01-31",
        "2020-02-29",
        "2021-01-01",
        "2068-01-05",
    ]
    names = ["Ash Co", " ASH CO\t", "ash co\xa0", "Café, LLC", "Line\nBreak", " "]
    names += ["Unknown Borrower"]
    raw_values = {
        "borrname": ["Ash Co", "Ash Co", "Ash Co", 'Say "Hi", Inc', "N/A", None],
        "program": ["7A", "7A", None],
        "grossapproval": [
            "$5,000.00",
            "5000",
            "5e3",
            "-0",
            "tbd",
            "$nan",
            "-1200",
            None,
        ],
        "naicscode": ["722511", "72.0", "722511", "ab12", "012345", "N/A", " N/A"],
        "borrstate": ["CA", " ca\xa0", "CA", "na", "NA", "Texas"],
        "terminmonths": ["60", "60.9", "open", "240", "3e9"],
        "approvaldate": [
            "2020-02-29",
            "2/29/20",
            "29-FEB-2020",
            "Jan 5, 1969",
            "2021-02-29",
            None,
        ],
        "loanstatus": [
            "CHGOFF",
            "PAID AFTER DEFAULT",
            "UNPAID",
            "P I F",
            "CHARGED OFF",
            None,
        ],
        "statusdate": [
            "2020-02-29",
            "2020-03-29",
            "2020-03-30",
            "6/30/2026",
            "1968-01-01",
            "?",
        ],
        "chargeoffamount": ["0", "2,500", "-1", "9e9", "n/a", "some"],
        "bankname": ["Elm Bank", " ELM BANK", "Oak Trust", "NULL"],
    }

    def sample_raw_fields() -> dict:
        return {name: choice(options) for name, options in raw_values.items()}

    def sample_features() -> dict:
        return {
            "loan_amount": choice(amounts),
            "term_months": choice(terms),
            "naics_sector": choice(sectors),
            "state": choice(states),
        }

    loans = [
        make_loan(
            i * 3 - 50,
            borr_name=choice(names),
            approval_date=dt.date.fromisoformat(choice(approval_dates)),
            status=choice(["default"] + 8 * ["paid-in-full"] + 5 * ["current"]),
            **sample_features(),
        )
        for i in range(400)
    ]
    loans += [
        make_loan(2**62, state="ZZ", loan_amount=0.0),
        make_loan(2**62 + 1, loan_amount=1e11),
    ]
    as_of_dates = ["2025-03-31", "2025-04-01", "2025-04-01", "2025-12-31"]
    loan_ids = [-50] * 12 + list(range(-50, 0))
    updates = [
        update(i, choice(loan_ids), choice(as_of_dates), **sample_raw_fields())
        for i in range(200)
    ]
    updates += [update(900, 2**62 + 1, "2025-01-01", grossapproval="1e11")]
    updates += [update(901, 1, "2026-06-30", approvaldate="never")]
    timestamps = [dt.datetime(2026, 1, 31, 23, 59, 59, 999999), dt.datetime(2026, 2, 1)]
    overrides = [{}] * 8 + [
        {"loan_amount": None},
        {"term_months": None},
        {"state": None},
    ]
    overrides += [
        {"state": "ca"},
        {"naics_sector": None},
        {"naics_sector": ""},
        {"state": "ZZ"},
    ]
    applications = [
        make_application(
            i,
            submitted_at=choice(timestamps),
            **(sample_features() | choice(overrides)),
        )
        for i in range(300)
    ]
    latest_model = model(
        loan_amount=-0.25,
        term_months=-1.0,
        naics_sector_72=0.3,
        naics_sector_AB=0.71,
        naics_sector_ab=-0.53,
        state_CA=-0.15,
        state_TX=0.17,
        state_NA=-0.43,
    )
    return write_portfolio(
        data_dir,
        loan_book=loans,
        raw_loans=[record(i * 7, **sample_raw_fields()) for i in range(600)],
        loan_updates=updates + updates[::9],
        applications=applications + applications[::7],
        model_files=[
            make_model_file(2**40, latest_model),
            make_model_file(-1, model(0.0)),
        ],
        industry_names=[("72", "Inns, Cafés"), ("62", "Inns, Cafés"), ("99", "Unused")],
        scorecard_filters=[
            (1, "All", "All", "All"),
            (2, "CA", "All", "Tighten"),
            (3, "CA", "All", "Tighten"),
            (4, "All", "ab", "All"),
            (5, "all", "All", "All"),
        ],
    )
