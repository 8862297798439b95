"""Tests for reading and ingesting loan CSV files. Edge-case names and values are synthetic."""

import datetime as dt
import gzip
import random
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from lendwright.errors import JobError, MissingColumnError, MissingInputError
from lendwright.plans import ingest
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio
from lendwright.plans.sql import build_statement
from lendwright.schemas import RAW_EXTRA_COLUMNS, RAW_VALUE_COLUMNS
from lendwright.sources import csv_records
from lendwright.sources.exports import CSV_DIALECT
from lendwright.sources.loan_file import read_loan_file, read_loan_records
from lendwright.streaming.runner import query_settings
from tests.builders import (
    make_loan,
    record,
    read_table_rows,
    write_loan_csv,
    write_portfolio,
)
from tests.comparison import assert_same_rows, run_sql

EDGE_CASE_NAMES = [
    " padded\t",
    'a "b", c',
    "one\ntwo",
    "one\r\ntwo",
    "back\\slash\\",
    '\\"',
    '"',
    "#1",
    "食堂",
]


@pytest.mark.parametrize("line_ending", ["\n", "\r\n", "\r"])
def test_text_round_trips_unchanged(spark, tmp_path, line_ending):
    names = [*EDGE_CASE_NAMES, "007", "x" * 100_000]
    records = [record(loan_id, borrname=name) for loan_id, name in enumerate(names)]
    path = write_loan_csv(tmp_path / "my loans.csv", records, line_ending=line_ending)
    raw_df = read_loan_file(spark, path).select("loan_id", "borrname")
    assert dict(raw_df.collect()) == dict(enumerate(names))


def test_resolves_columns_by_name_ignoring_order_and_case(spark, tmp_path):
    header = [
        "Notes",
        *(name.title() for name in reversed(RAW_VALUE_COLUMNS)),
        "Bank.Name",
        "LOAN_ID",
    ]
    path = write_loan_csv(
        tmp_path / "loans.csv", [record(7)], header, encoding="utf-8-sig"
    )
    assert [row.asDict() for row in read_loan_file(spark, path).collect()] == [
        record(7)
    ]


def test_allows_blank_or_duplicate_names_for_ignored_columns(spark, tmp_path):
    path = write_loan_csv(
        tmp_path / "loans.csv", [record(7)], ["", "loan_id", *RAW_VALUE_COLUMNS, "", ""]
    )
    assert [row.asDict() for row in read_loan_file(spark, path).collect()] == [
        record(7)
    ]


def test_assigns_ids_in_record_order_when_file_has_none(spark, tmp_path):
    records = [record(0, borrname=f"Firm {number}") for number in range(9)]
    path = write_loan_csv(tmp_path / "loans.csv", records, RAW_VALUE_COLUMNS)
    result = ingest.load_loan_file(spark, path, str(tmp_path / "out"), max_records=3)
    names_df = result.loans.orderBy("loan_id").select("borr_name")
    assert [name for (name,) in names_df.collect()] == ["Firm 0", "Firm 1", "Firm 2"]


def test_reads_directory_with_compressed_empty_and_hidden_files(spark, tmp_path):
    first_path = Path(write_loan_csv(tmp_path / "first.csv", [record(1)]))
    write_loan_csv(tmp_path / "in" / "c.csv", [record(2)])
    (tmp_path / "in" / "b.csv.gz").write_bytes(gzip.compress(first_path.read_bytes()))
    (tmp_path / "in" / "a.csv").touch()
    (tmp_path / "in" / "_notes.txt").write_text("not a loan file")
    for path in (tmp_path / "in", tmp_path / "in" / "*"):
        raw_df = read_loan_file(spark, str(path))
        assert sorted(row.loan_id for row in raw_df.collect()) == [1, 2]


def test_error_names_missing_file_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere.csv"):
        read_loan_file(spark, str(tmp_path / "nowhere.csv"))
    path = write_loan_csv(tmp_path / "loans.csv", [record(1)], RAW_VALUE_COLUMNS[:-1])
    with pytest.raises(MissingColumnError, match="loanstatus"):
        read_loan_file(spark, path)


def test_reads_nested_files_with_different_layouts(spark, tmp_path):
    header = ["loan_id", *RAW_VALUE_COLUMNS]
    records = [record(loan_id, borrname="Two\r\nLines\n") for loan_id in range(5)]
    write_loan_csv(tmp_path / "a.csv", records[:1], [*header, "", ""])
    write_loan_csv(
        tmp_path / "2024" / "b [1]%20+.csv", records[1:2], [*header[::-1], "", ""]
    )
    write_loan_csv(
        tmp_path / "2024" / "x=1" / "c.csv", records[2:3], line_ending="\r\n"
    )
    write_loan_csv(
        tmp_path / "d.csv", records[3:4], ["A\nNote", *header], line_ending="\r"
    )
    write_loan_csv(tmp_path / "e.csv", records[4:], header, encoding="utf-8-sig")
    raw_df = read_loan_file(spark, str(tmp_path)).orderBy("loan_id")
    assert [row.asDict() for row in raw_df.collect()] == records


def test_invalid_file_leaves_stored_table_unchanged(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_loan_csv(input_dir / "2023" / "a.csv", [record(1)])
    assert ingest.load_lender_files(spark, str(input_dir), output_dir).rows_kept == 1
    write_loan_csv(input_dir / "2024" / "b.csv", [record(2)], RAW_VALUE_COLUMNS[1:])
    with pytest.raises(MissingColumnError, match="b.csv lacks the column.s. borrname"):
        ingest.load_lender_files(spark, str(input_dir), output_dir)
    assert open_portfolio(spark, output_dir).loans().count() == 1


def use_small_splits(spark, split_bytes):
    """Configure Spark to split files every ``split_bytes`` bytes and use small Arrow batches."""
    return query_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.maxPartitionNum": "12",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        },
    )


@pytest.mark.parametrize("split_bytes", [17, 300])
def test_parallel_read_matches_single_task_read(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    fields = [
        "a",
        "",
        '""',
        '"a,b"',
        '"\n"',
        '"a\n\n""b"",\r\n"',
        '",""\n""\n,"',
        '"a""b"',
    ]
    fields += ['6" pipe', 'a"', '"a"b', '"a"b"c', ' "a', '"' + "long,\n" * 80 + '"']
    lines = [
        ",".join([str(n), *rng.choices(fields, k=8)]) + "\n" * (n % 2)
        for n in range(60)
    ]
    header = ("loan_id", *RAW_VALUE_COLUMNS)
    path = tmp_path / "loans.csv"
    path.write_text(
        "\n".join(["", ",".join(header), *lines, "60,short", '61,"left\nopen'])
    )
    schema = ", ".join(f"{name} string" for name in header)
    unsplit_df = spark.read.options(**CSV_DIALECT).csv(
        str(path), schema, multiLine=True, lineSep="\n"
    )
    expected = [
        (int(row[0]), *(value or None for value in row[1:]))
        for row in unsplit_df.collect()
    ]
    with use_small_splits(spark, split_bytes):
        raw_df, count = read_loan_records(spark, str(path))
        assert raw_df.rdd.getNumPartitions() >= 8 and count == len(expected) == 62
        assert sorted(raw_df.select(*header).collect()) == expected
    assert raw_df.filter("record_number = loan_id + 1").count() == count


def test_unclosed_quote_raises_when_record_exceeds_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "a.csv").write_text(
        ",".join(RAW_VALUE_COLUMNS) + '\n"open\n' + "more,text\n" * 400
    )
    with use_small_splits(spark, 500), pytest.raises(
        JobError, match="never to be closed"
    ):
        read_loan_file(spark, str(tmp_path))


@pytest.mark.parametrize("line_ending", ["\n", "\r\n", "\r"])
def test_reads_many_records_spanning_split_boundaries(
    spark, tmp_path, monkeypatch, line_ending
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 1000)
    names = [f"firm {number}{line_ending}" * 25 for number in range(100)]
    lines = [
        ",".join(RAW_VALUE_COLUMNS),
        *(f'"{name}",,,,,,,open' for name in names),
        "",
    ]
    (tmp_path / "a.csv").write_bytes(line_ending.join(lines).encode())
    with use_small_splits(spark, 500):
        raw_df = read_loan_file(spark, str(tmp_path)).select(
            "loan_id", "borrname", "loanstatus"
        )
        assert sorted(raw_df.collect()) == [
            (n, name, "open") for n, name in enumerate(names, 1)
        ]


def test_assigned_ids_depend_only_on_input_files(spark, tmp_path):
    def write_and_load(subdir, **options):
        for name, size in (("b/large.csv", 90), ("a.csv", 2)):
            records = [
                record(0, borrname=f"{name}\n{number}") for number in range(1, size + 1)
            ]
            write_loan_csv(tmp_path / subdir / name, records, RAW_VALUE_COLUMNS)
        job = ingest.load_loan_file if options else ingest.load_lender_files
        loans_df = job(
            spark, str(tmp_path / subdir), str(tmp_path / "out"), **options
        ).loans
        return loans_df.orderBy("loan_id").collect()

    loans = write_and_load("here")
    lineage = [(row.source_file, row.record_number) for row in loans]
    assert lineage == sorted(lineage) and len(set(lineage)) == 92
    assert [row.borr_name for row in loans] == [
        f"{name}\n{number}" for name, number in lineage
    ]
    with use_small_splits(spark, 200):
        assert write_and_load("moved/elsewhere") == loans
        assert write_and_load("here", max_records=3) == [row[2:] for row in loans[:3]]


def test_mllib_works_in_same_session_after_load(spark, tmp_path):
    path = write_loan_csv(
        tmp_path / "in.csv", [record(0), record(1), record(2, approvaldate="")]
    )
    loans_df, *counts = ingest.load_loan_file(spark, path, str(tmp_path))
    train_df = loans_df.select(
        "loan_id", array_to_vector(array("loan_id")).alias("features")
    )
    model = LogisticRegression(labelCol="loan_id", maxIter=2).fit(train_df)
    assert (counts, len(model.transform(train_df).collect())) == ([3, 2], 2)


@pytest.mark.parametrize("portfolio", ["small_dir", "awkward_dir"])
def test_load_stores_clean_loans_and_is_idempotent(spark, request, tmp_path, portfolio):
    data_dir = request.getfixturevalue(portfolio)
    records = read_table_rows(data_dir, "raw_loans")
    expected = run_sql(build_statement("clean_loans"), data_dir)
    path = write_loan_csv(tmp_path / "loans.csv", records)
    outputs = Outputs(spark, str(tmp_path))
    partitioned_result = ingest.load_loan_file(
        spark, path, outputs.folder, partition_by_state=True
    )
    assert_same_rows(partitioned_result.loans, expected)
    result = ingest.load_loan_file(spark, path, outputs.folder)
    assert (result.rows_read, result.rows_kept) == (len(records), expected.num_rows)
    assert_same_rows(outputs.read("loans"), expected)


def test_header_only_file_loads_no_loans(spark, tmp_path):
    result = ingest.load_loan_file(
        spark, write_loan_csv(tmp_path / "loans.csv", []), str(tmp_path)
    )
    assert (result.loans.count(), result.rows_read, result.rows_kept) == (0, 0, 0)


def test_free_form_date_parsing_recovers_rejected_loans(spark, tmp_path):
    records = [
        record(1, approvaldate="5th of January 2020"),
        record(2, approvaldate="soon"),
    ]
    path = write_loan_csv(tmp_path / "loans.csv", records)
    assert ingest.load_loan_file(spark, path, str(tmp_path)).rows_kept == 0
    result = ingest.load_loan_file(spark, path, str(tmp_path), free_form_dates=True)
    assert [row.asDict() for row in result.loans.collect()] == [make_loan(1)]

    data_dir = write_portfolio(tmp_path / "data", raw_loans=[*records, record(3)])
    parsed_df = ingest.parse_free_form_dates(spark, data_dir).drop("approvaldate")
    day = dt.date(2020, 1, 5)
    assert sorted(parsed_df.collect()) == [
        (1, day, "free_form"),
        (2, None, None),
        (3, day, "standard"),
    ]


def test_quarantine_preserves_full_raw_records(spark, tmp_path):
    rejected = record(2, grossapproval="$nan", program="N/A", bankname="Elm Bank")
    data_dir = write_portfolio(tmp_path / "data", raw_loans=[record(1), rejected])
    ingest.quarantine_rejected_loans(spark, data_dir, str(tmp_path))
    (stored,) = Outputs(spark, str(tmp_path)).read("quarantined_loans").collect()
    assert stored.asDict() == {
        **dict.fromkeys(RAW_EXTRA_COLUMNS),
        **rejected,
        "reason": "nan_amount",
    }


def test_rejected_records_count_toward_row_limit(spark, tmp_path):
    records = [record(90), record(-4, approvaldate=None), record(30), record(31)]
    sample_df = ingest.ingest_first_rows(
        spark, write_portfolio(tmp_path, raw_loans=records), None, 2
    )
    assert [row.loan_id for row in sample_df.collect()] == [30]
