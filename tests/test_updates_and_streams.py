"""Tests that upserts and streaming jobs handle late, duplicate and replayed records correctly."""

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from lendwright import schemas
from lendwright.errors import JobError
from lendwright.operators.cleaning import clean_loans
from lendwright.operators.scorecard import build_scorecard, segment_totals
from lendwright.operators.scoring import with_scores
from lendwright.plans import ingest, recovery, scorecard, updates
from lendwright.plans.outputs import Outputs
from lendwright.plans.portfolio import open_portfolio
from lendwright.plans.sql import build_statement
from lendwright.streaming import applications, loan_files, loan_updates
from tests import builders
from tests.builders import (
    make_application,
    make_loan,
    record,
    read_table_rows,
    update,
    write_portfolio,
)
from tests.comparison import assert_same_rows, run_sql

MODELS = [builders.make_model_file(1, builders.model(0.0))]


class FileStreamHarness:
    """Writes one landing file at a time and restarts the streaming query to process it."""

    def __init__(self, spark, base_dir, job, schema=None, **job_kwargs):
        self.out = Outputs(spark, str(base_dir / "out"))
        self._folder, self._schema = base_dir, schema
        self._landing = base_dir / "landing"
        self._landing.mkdir()
        self._start = lambda: job(
            spark, str(self._landing), output_dir=self.out.folder, **job_kwargs
        )

    def deliver(self, rows):
        path = self._landing / f"part-{len(list(self._landing.iterdir()))}"
        if self._schema:
            pq.write_table(builders.make_arrow_table(rows, self._schema), path)
        else:
            builders.write_loan_csv(path, rows)
        self._start().awaitTermination()

    def deliver_shuffled(self, rows):
        """Deliver shuffled rows in two files, simulating a crash between each batch's write and commit."""
        rows = random.Random(0).sample(rows, len(rows))
        for batch_id, batch_rows in enumerate([rows[::2], rows[1::2]]):
            self.deliver(batch_rows)
            for commit_file in self._folder.glob(
                f"out/checkpoints/*/commits/*{batch_id}*"
            ):
                commit_file.unlink()
        self._start().awaitTermination()


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    expected = run_sql(build_statement("upsert_loan_updates"), awkward_dir)
    for _ in range(2):
        assert_same_rows(
            updates.upsert_loan_updates(spark, awkward_dir, str(tmp_path)), expected
        )
    valid_ids = set(
        run_sql(build_statement("usable_updates"), awkward_dir)["update_id"].to_pylist()
    )
    all_ids = {row["update_id"] for row in read_table_rows(awkward_dir, "loan_updates")}
    quarantined_rows = Outputs(spark, str(tmp_path)).read("unusable_updates").collect()
    assert sorted(row.update_id for row in quarantined_rows) == sorted(
        all_ids - valid_ids
    )


def test_change_type_is_relative_to_original_loan_book_across_upserts(spark, tmp_path):
    def upsert(*update_rows):
        batch_dir = tmp_path / str(update_rows[0]["update_id"])
        data_dir = write_portfolio(
            batch_dir, loan_book=loan_book, loan_updates=update_rows
        )
        merged_df = updates.upsert_loan_updates(spark, data_dir, str(tmp_path / "out"))
        return sorted(
            merged_df.select(
                "loan_id", "state", "last_update_id", "change_type"
            ).collect()
        )

    loan_book = [make_loan(1)]
    first_result = upsert(
        update(10, 1, "2025-02-01", borrstate="TX"), update(11, 2, "2025-02-01")
    )
    assert first_result == [(1, "TX", 10, "updated"), (2, "CA", 11, "inserted")]
    assert upsert(update(20, 1, "2025-01-31", borrstate="NY")) == first_result
    third_result = upsert(
        update(30, 1, "2025-02-01"), update(31, 2, "2025-03-01", borrstate="NY")
    )
    assert third_result == [(1, "CA", 30, "unchanged"), (2, "NY", 31, "inserted")]


def test_scorecard_refresh_drops_empty_segments_and_is_idempotent(spark, tmp_path):
    update_rows = [update(1, 1, "2025-01-01", borrstate="TX")]
    data_dir = write_portfolio(
        tmp_path, loan_book=[make_loan(1)], loan_updates=update_rows, model_files=MODELS
    )
    out = Outputs(spark, str(tmp_path / "out"))
    assert (
        scorecard.segment_scorecard(spark, data_dir, out.folder).first().state == "CA"
    )
    for _ in range(2):
        updates.refresh_scorecard(spark, data_dir, out.folder)
        assert out.read("segment_scorecard").select(
            "state", "total_loans"
        ).collect() == [("TX", 1)]


def test_landed_loan_files_are_loaded_exactly_once(spark, awkward_dir, tmp_path):
    stream = FileStreamHarness(spark, tmp_path, loan_files.follow_loan_files)
    stream.deliver_shuffled(read_table_rows(awkward_dir, "raw_loans"))
    assert_same_rows(
        stream.out.read("loans"), run_sql(build_statement("clean_loans"), awkward_dir)
    )


def test_stream_handles_mixed_csv_layouts_and_date_formats(spark, tmp_path):
    stream = FileStreamHarness(
        spark, tmp_path, loan_files.follow_loan_files, free_form_dates=True
    )
    free_form_record = record(1, approvaldate="5th of January 2020")
    path = tmp_path / "landing" / "from windows.csv"
    header = [*free_form_record][::-1]
    builders.write_loan_csv(path, [free_form_record], header, line_ending="\r\n")
    stream.deliver([record(2, borrname="Two\r\nLines")])
    loans = [
        row.asDict() for row in stream.out.read("loans").orderBy("loan_id").collect()
    ]
    assert loans == [make_loan(1), make_loan(2, borr_name="Two\r\nLines")]


def test_replay_matches_direct_load_with_free_form_dates(spark, tmp_path):
    date_override = {"approvaldate": "3rd of May 2022"}
    records = [record(1), record(2, **date_override), record(3, approvaldate="?")]
    records += [record(4, grossapproval="$nan", **date_override)]
    update_rows = [
        update(n, loan_id, "2025-02-01", **date_override)
        for n, loan_id in enumerate([7, 8, 9, 9], 10)
    ]
    update_rows += [
        update_rows[0],
        update(14, 8, "2025-03-01"),
        update(15, 7, "2025-09-01", approvaldate="N/A"),
    ]
    data_dir = write_portfolio(
        tmp_path / "data",
        loan_book=[make_loan(7), make_loan(8)],
        loan_updates=update_rows,
    )
    path = builders.write_loan_csv(tmp_path / "loans.csv", records)

    def load_and_upsert(name, free_form_dates):
        out = Outputs(spark, str(tmp_path / name))
        ingest.load_loan_file(
            spark, path, out.folder, None, free_form_dates, quarantine=True
        )
        updates.upsert_loan_updates(spark, data_dir, out.folder, free_form_dates)
        return out

    replayed = load_and_upsert("replayed", False)
    direct = load_and_upsert("direct", True)
    report_df = recovery.replay_rejected_records(spark, replayed.folder).orderBy(
        "record_id"
    )
    may = dt.date(2022, 5, 3)
    january = dt.date(2020, 1, 5)
    assert report_df.select(
        "record_id", "outcome", "stored_approval_date"
    ).collect() == [
        (2, "inserted", may),
        (3, "bad_date", None),
        (4, "nan_amount", None),
        (10, "replaced", may),
        (11, "superseded", january),
        (12, "superseded", may),
        (13, "inserted", may),
        (15, "missing_date", may),
    ]
    for name in ("loans", "quarantined_loans", "updated_loans", "unusable_updates"):
        assert sorted(replayed.read(name).collect()) == sorted(
            direct.read(name).collect()
        )

    versions_before = sorted(tmp_path.glob("replayed/tables/*/v*"))
    assert recovery.replay_rejected_records(spark, replayed.folder).count() == 3
    assert sorted(tmp_path.glob("replayed/tables/*/v*")) == versions_before

    job = loan_updates.follow_loan_updates
    options = {"data_dir": data_dir, "free_form_dates": True}
    stream = FileStreamHarness(spark, tmp_path, job, schemas.LOAN_UPDATES, **options)
    stream.deliver(update_rows)
    updated_dfs = (
        loan_updates.read_updated_loans(spark, out.folder)
        for out in (stream.out, replayed)
    )
    assert_same_rows(*updated_dfs)


def test_stream_rejects_table_managed_by_batch_load(spark, tmp_path):
    stream = FileStreamHarness(spark, tmp_path, loan_files.follow_loan_files)
    stream.out.store("loans", builders.make_loans_df(spark, [make_loan(1)]))
    with pytest.raises(JobError, match="another output folder"):
        stream.deliver([record(2)])


def test_streamed_scorecard_matches_full_rebuild(spark, small_dir, tmp_path):
    stream = FileStreamHarness(
        spark, tmp_path, loan_files.follow_scorecard, data_dir=small_dir
    )
    stream.deliver_shuffled(read_table_rows(small_dir, "raw_loans"))
    portfolio = open_portfolio(spark, small_dir)
    scored_df = with_scores(clean_loans(portfolio.raw_loans()), portfolio.model)
    assert_same_rows(
        stream.out.read("segment_scorecard"), build_scorecard(segment_totals(scored_df))
    )


def test_streamed_applications_are_decided_exactly_once(spark, awkward_dir, tmp_path):
    job = applications.follow_applications
    stream = FileStreamHarness(
        spark, tmp_path, job, schemas.APPLICATIONS, data_dir=awkward_dir
    )
    stream.deliver_shuffled(read_table_rows(awkward_dir, "applications"))
    decisions_df = stream.out.read(applications.DECISION_LOG)
    expected = run_sql(build_statement("underwrite_applications"), awkward_dir).select(
        decisions_df.columns
    )
    assert_same_rows(decisions_df.filter("decision != 'Invalid'"), expected)
    invalid_rows = (
        decisions_df.filter("decision = 'Invalid'").drop("application_id").collect()
    )
    assert invalid_rows == [(None, None, "Invalid", None)] * (300 - expected.num_rows)


def test_late_application_updates_its_seven_sliding_windows(spark, tmp_path):
    data_dir = write_portfolio(
        tmp_path / "data", loan_book=[make_loan(1)], model_files=MODELS
    )
    job = applications.follow_application_volume
    stream = FileStreamHarness(
        spark, tmp_path, job, schemas.APPLICATIONS, data_dir=data_dir
    )
    early_application = make_application(
        1, submitted_at=dt.datetime(2020, 1, 10, 23, 59)
    )
    stream.deliver(
        [early_application, make_application(2), make_application(3, state="ZZ")]
    )
    stream.deliver(
        [early_application, make_application(4, submitted_at=dt.datetime(2020, 1, 16))]
    )

    windows_df = stream.out.read(applications.APPLICATION_WINDOWS)
    assert windows_df.count() == 13 + 7
    january_totals = {
        row[0].day: row[2:]
        for row in windows_df.filter("year(window_start) = 2020").collect()
    }
    assert january_totals == dict.fromkeys(range(4, 17), (1, 250e3, 125e3)) | {
        10: (2, 500e3, 250e3)
    }


def test_out_of_order_streamed_updates_match_batch_upsert(spark, awkward_dir, tmp_path):
    job = loan_updates.follow_loan_updates
    stream = FileStreamHarness(
        spark, tmp_path, job, schemas.LOAN_UPDATES, data_dir=awkward_dir
    )
    stream.deliver_shuffled(read_table_rows(awkward_dir, "loan_updates"))
    merged_df = loan_updates.read_updated_loans(spark, stream.out.folder)
    assert_same_rows(merged_df, run_sql(build_statement("updated_loans"), awkward_dir))


def test_default_alerts_handle_late_updates_duplicates_and_cures(spark, tmp_path):
    loan_book = [make_loan(1), make_loan(2, status="default"), make_loan(3)]
    data_dir = write_portfolio(
        tmp_path / "data", loan_book=loan_book, model_files=MODELS
    )
    job = loan_updates.follow_defaults
    stream = FileStreamHarness(
        spark, tmp_path, job, schemas.LOAN_UPDATES, data_dir=data_dir
    )

    def deliver_and_read_alerts(*rows):
        stream.deliver(rows)
        return sorted(
            loan_updates.read_default_alerts(spark, stream.out.folder).collect()
        )

    def make_charge_off(update_id, loan_id, as_of, **overrides):
        return update(update_id, loan_id, as_of, loanstatus="CHGOFF", **overrides)

    march = dt.date(2025, 3, 1)
    may = dt.date(2025, 5, 1)
    assert (
        deliver_and_read_alerts(
            make_charge_off(1, 2, "2025-05-01"), update(2, 9, "2025-06-01")
        )
        == []
    )
    invalid = make_charge_off(5, 3, "2025-05-01", approvaldate=None)
    alerts = deliver_and_read_alerts(
        make_charge_off(3, 1, "2025-05-01"),
        make_charge_off(4, 9, "2025-05-01"),
        invalid,
    )
    assert alerts == [(1, may, 1, True, 0.5), (9, may, 1, False, None)]
    cure = update(7, 1, "2025-05-01")
    alerts = deliver_and_read_alerts(
        make_charge_off(3, 1, "2025-05-01"), make_charge_off(6, 1, "2025-03-01"), cure
    )
    assert alerts == [(1, march, 2, False, 0.5), (9, may, 1, False, None)]
