"""End-to-end tests for running and resuming the pipeline and using the CLI on its outputs."""

import json
import os
import shutil
from pathlib import Path

import pandas as pd
import pytest

from lendwright import cli
from lendwright.errors import MissingInputError, TrainingError
from lendwright.plans import full_run, rankings, reports, scorecard, training
from lendwright.plans.outputs import Outputs
from lendwright.plans.sql import build_statement
from lendwright.schemas import RAW_VALUE_COLUMNS
from lendwright.streaming.runner import query_settings
from tests.builders import record, read_table_rows, write_loan_csv, write_portfolio
from tests.comparison import assert_same_rows, run_sql

FIRST_TWO_STAGE_TABLES = {"loans", "industry_risk_ranking", "state_risk_ranking"}


@pytest.fixture(scope="module")
def loan_file(small_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("input") / "loans.csv"
    return write_loan_csv(path, read_table_rows(small_dir, "raw_loans"))


@pytest.fixture(scope="module")
def finished(spark, loan_file, tmp_path_factory):
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("run")))
    assert cli.main(["run_risk_analysis", loan_file, outputs.folder]) == 0
    return outputs


def get_attempts_by_table(spark, output_dir):
    return dict(
        full_run.run_inventory(spark, str(output_dir)).drop("row_count").collect()
    )


def test_scorecard_is_reproducible_from_loaded_loans_and_exported_model(
    finished, small_dir, tmp_path
):
    model_json = Path(finished.json("model_params")).read_text()
    loans = run_sql(build_statement("clean_loans"), small_dir).to_pylist()
    empty_tables = {"raw_loans": [], "loan_updates": [], "applications": []}
    data_dir = write_portfolio(
        tmp_path, loan_book=loans, model_files=[(1, model_json)], **empty_tables
    )
    expected = run_sql(build_statement("segment_scorecard"), data_dir)
    assert_same_rows(finished.read("segment_scorecard"), expected)


def test_exports_match_loan_count_and_are_sorted(finished):
    sort_keys_by_export = {
        "industry_risk_ranking": ["risk_rank"],
        "state_risk_ranking": ["risk_rank"],
        "segment_scorecard": ["naics_sector", "state"],
        "expected_loss_summary": ["naics_sector"],
    }
    for name, sort_keys in sort_keys_by_export.items():
        export = pd.read_csv(finished.csv(name), keep_default_na=False)
        assert export.total_loans.sum() == finished.read("loans").count()
        assert export.set_index(sort_keys).index.is_monotonic_increasing


def test_reports_run_on_output_directory(finished, tmp_path, capsys):
    assert (
        cli.main(["executive_summary", finished.folder, "--save", str(tmp_path)]) == 0
    )
    assert f"|{finished.read('loans').count():,} " in capsys.readouterr().out
    assert (tmp_path / "v000001" / "_SUCCESS").exists()


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert (
        cli.main(["run_risk_analysis", str(tmp_path / "absent.csv"), str(tmp_path)])
        == 1
    )
    assert "there is no loan file" in capsys.readouterr().err


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_resume_reruns_only_incomplete_stages(
    spark, loan_file, finished, tmp_path, monkeypatch
):
    def simulate_cluster_failure(*_):
        raise OSError("lost on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(training, "export_json", simulate_cluster_failure)
        full_run.run_risk_analysis(spark, loan_file, str(tmp_path))
    assert set(get_attempts_by_table(spark, tmp_path)) == FIRST_TWO_STAGE_TABLES
    with pytest.raises(MissingInputError, match="model stage has not finished"):
        reports.executive_summary(spark, str(tmp_path))

    full_run.run_risk_analysis(spark, loan_file, str(tmp_path), resume=True)
    attempts = get_attempts_by_table(spark, tmp_path)
    assert attempts == {
        name: 1 if name in FIRST_TWO_STAGE_TABLES else 2 for name in attempts
    }
    assert [path.name for path in (tmp_path / "tables" / "loans").glob("v*")] == [
        "v000001"
    ]
    inventories = (
        full_run.run_inventory(spark, str(run)) for run in (tmp_path, finished.folder)
    )
    assert_same_rows(*(inventory.drop("attempt") for inventory in inventories))


def test_resume_reruns_stage_with_missing_output_or_changed_input(spark, tmp_path):
    source = tmp_path / "loans.csv"

    def resume_run(**options):
        full_run.run_risk_analysis(
            spark, str(source), str(tmp_path), True, "rankings", **options
        )
        stages = json.loads((tmp_path / "run.json").read_text())["finished"]
        return *stages.values(), Outputs(spark, str(tmp_path)).read("loans").count()

    write_loan_csv(source, map(record, range(2)))
    assert resume_run() == (1, 1, 2)
    source.unlink()
    (tmp_path / "exports" / "state_risk_ranking.csv").unlink()
    assert resume_run() == (1, 2, 2)
    write_loan_csv(source, map(record, range(3)))
    assert resume_run() == (1, 1, 3)
    assert resume_run(max_records=1) == (1, 1, 1)


def test_resume_reloads_modified_file_of_same_size(spark, tmp_path):
    for mtime, state in enumerate(["CA", "TX"]):
        path = write_loan_csv(tmp_path / "loans.csv", [record(1, borrstate=state)])
        os.utime(path, (mtime, mtime))
        full_run.run_risk_analysis(
            spark, path, str(tmp_path), resume=True, stop_after="ingest"
        )
        assert Outputs(spark, str(tmp_path)).read("loans").first().state == state


def test_reports_reject_stale_outputs_after_failed_rerun(spark, finished, tmp_path):
    output_dir = shutil.copytree(finished.folder, str(tmp_path / "run"))
    path = write_loan_csv(tmp_path / "loans.csv", [record(1), record(2)])
    with pytest.raises(TrainingError):
        full_run.run_risk_analysis(spark, path, output_dir)
    assert rankings.yearly_trends(spark, output_dir).first().total_loans == 2
    for job in (
        reports.executive_summary,
        reports.scorecard_report,
        training.feature_importance,
    ):
        with pytest.raises(MissingInputError, match="out of date"):
            job(spark, output_dir)
    (expired,) = full_run.expired_tables(spark, output_dir, keep_versions=1).collect()
    assert expired.folder.endswith("loans/v000001") and expired.bytes > 0


def test_split_and_model_are_deterministic_for_files_without_ids(
    spark, small_dir, tmp_path
):
    records = read_table_rows(small_dir, "raw_loans")

    def write_and_train(subdir):
        input_dir = tmp_path / subdir / "in"
        write_loan_csv(input_dir / "a.csv", records[:200], RAW_VALUE_COLUMNS)
        write_loan_csv(
            input_dir / "b" / "c.csv", records[200:], RAW_VALUE_COLUMNS[::-1]
        )
        return full_run.train_on_lender_files(
            spark, str(input_dir), str(input_dir.parent)
        )

    first_run_df = write_and_train("one")
    with query_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert_same_rows(write_and_train("two"), first_run_df)
    assert (
        first_run_df.where("split = 'test'").select("source_file").distinct().count()
        == 2
    )


def test_run_stops_at_first_failed_stage(spark, tmp_path):
    path = write_loan_csv(tmp_path / "loans.csv", [record(1), record(2)])
    with pytest.raises(TrainingError):
        full_run.run_risk_analysis(spark, path, str(tmp_path))
    assert set(get_attempts_by_table(spark, tmp_path)) == FIRST_TWO_STAGE_TABLES
    with pytest.raises(MissingInputError, match="scored_loans"):
        reports.executive_summary(spark, str(tmp_path))


@pytest.mark.parametrize(
    "stage",
    [rankings.publish_rankings, training.publish_model, scorecard.publish_scorecard],
)
def test_stage_raises_on_missing_input(spark, tmp_path, stage):
    with pytest.raises(MissingInputError, match="no finished table"):
        stage(spark, str(tmp_path / "absent"), str(tmp_path))
