"""Tests for table storage, CSV exports, model persistence and scratch tables."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from lendwright.errors import JobError, MissingInputError
from lendwright.modeling.model import DefaultModel, FeatureSpace
from lendwright.sources import model_store, scratch, tables
from lendwright.sources.exports import export_csv
from lendwright.sources.merged_table import MergedTable
from tests.builders import make_df


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(4).filter(
        assert_true(col("id") < 2, "broken on purpose").isNull()
    )


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    original_df = tables.write_table(spark.range(3), str(tmp_path))
    tables.write_table(original_df.filter("id > 0"), str(tmp_path))
    assert ids(tables.read_table(spark, str(tmp_path))) == [1, 2]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(Exception, match="broken on purpose"):
        tables.write_table(make_failing_df(spark), path)
    with pytest.raises(MissingInputError):
        tables.read_table(spark, path)

    tables.write_table(spark.range(1), path)
    with pytest.raises(Exception, match="broken on purpose"):
        tables.write_table(make_failing_df(spark), path)
    assert ids(tables.read_table(spark, path)) == [0]


def test_current_and_expired_versions_are_discoverable(spark, tmp_path):
    for size in (1, 2, 3):
        tables.write_table(spark.range(size), str(tmp_path))
    current_path = tmp_path / (tmp_path / tables.POINTER_FILE).read_text()
    assert ids(spark.read.parquet(str(current_path))) == [0, 1, 2]
    assert tables.list_expired_versions(spark, str(tmp_path), 2) == [
        f"file:{tmp_path}/v000001"
    ]
    with pytest.raises(JobError, match="at least 1"):
        tables.list_expired_versions(spark, str(tmp_path), 0)


def test_append_batch_is_idempotent_across_retries(spark, tmp_path):
    tables.append_batch(spark.range(5, 6), str(tmp_path), 0)
    with pytest.raises(Exception, match="broken on purpose"):
        tables.append_batch(make_failing_df(spark), str(tmp_path), 1)
    for _ in range(2):
        tables.append_batch(spark.range(2), str(tmp_path), 1)
    assert ids(tables.read_table(spark, str(tmp_path))) == [0, 1, 5]


def test_rolling_writer_removes_only_its_own_versions(spark, tmp_path):
    tables.write_table(spark.range(1), str(tmp_path))
    writer = tables.RollingWriter(str(tmp_path), keep=1)
    for size in (2, 3, 4):
        writer.write(spark.range(size))
    assert sorted(path.name for path in tmp_path.glob("v*")) == ["v000001", "v000004"]


def test_merge_defers_compaction_until_changes_are_large(spark, tmp_path):
    table = MergedTable(
        spark,
        str(tmp_path),
        lambda base_df, changes_df: base_df.union(changes_df).distinct(),
    )
    assert table.create_if_absent(spark.range(5000))
    assert not table.create_if_absent(spark.range(1))
    for _ in range(2):
        table.merge(spark.range(5000, 5001, 1, 1))
    assert len(tables.list_complete_versions(spark, str(tmp_path))) == 1
    assert ids(table.read()) == list(range(5001))

    table.merge(spark.range(5001, 9000))
    assert (
        ids(tables.read_table(spark, str(tmp_path)))
        == ids(table.read())
        == list(range(9000))
    )


def test_export_overwrites_with_single_sorted_file(spark, tmp_path):
    path = tmp_path / "report.csv"
    export_csv(spark.range(50), str(path), ["id"])
    rows = [(" z", 1938605300.0), ('a,"b"', None), ("a", -0.5)]
    report_df = make_df(spark, rows, "code string, amount double").toDF(
        "code", "`Total` $."
    )
    export_csv(report_df.repartition(3), str(path), ["code"], places=2)
    assert list(csv.reader(path.read_text().splitlines())) == [
        ["code", "`Total` $."],
        [" z", "1938605300.00"],
        ["a", "-0.50"],
        ['a,"b"', ""],
    ]
    assert [entry.name for entry in tmp_path.iterdir() if entry.suffix != ".crc"] == [
        "report.csv"
    ]


def test_empty_export_includes_header(spark, tmp_path):
    export_csv(spark.range(0), str(tmp_path / "report.csv"), ["id"])
    assert (tmp_path / "report.csv").read_text() == "id\n"


def test_model_round_trip_is_lossless(spark, tmp_path):
    space = FeatureSpace(
        ("AB", "ab"), ('"é',), means=(0.1 + 0.2, 1e-300), scales=(1 / 3, 1.0)
    )
    model = DefaultModel(
        -1 / 7, dict(zip(space.names, (1e22, -5e-324, 2 / 3, 0.0, 0.3))), space
    )
    model_store.save_model(spark, model, str(tmp_path / "model.json"))
    assert model_store.load_model(spark, str(tmp_path / "model.json")) == model


def test_loading_missing_or_incomplete_model_raises(spark, tmp_path):
    path = tmp_path / "model.json"
    with pytest.raises(MissingInputError, match="no model"):
        model_store.load_model(spark, str(path))
    path.write_text('{"intercept": 1.0}')
    with pytest.raises(JobError, match="coef_dict"):
        model_store.load_model(spark, str(path))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    with scratch.materialized(spark.range(3)) as df:
        assert ids(df) == [0, 1, 2]
        scratch_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert scratch_dir.parent == Path(checkpoint_dir)
    assert not scratch_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
