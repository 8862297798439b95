"""Tests for skew-handling operators and exact-size sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, spark_partition_id

from lendwright.errors import TrainingError
from lendwright.modeling import splitting
from lendwright.operators import lookups, sampling, skew
from lendwright.plans import exposure, training
from lendwright.plans.portfolio import open_portfolio
from tests.builders import make_df, read_table_rows
from tests.comparison import assert_same_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with half its rows on one key and only five distinct values."""
    key_expr = "if(id % 2 = 0, -1, id % 301) AS key"
    return spark.range(3000).selectExpr("id", key_expr, "id % 5 AS value")


@pytest.mark.parametrize("groups", [["key"], []])
def test_row_numbers_match_window_function(lopsided, groups):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*groups)
    expected_df = lopsided.withColumns(
        {
            "row_number": row_number().over(window.orderBy(*order_by)).cast("bigint"),
            "group_size": F.count("*").over(window),
        }
    )
    assert_same_rows(skew.with_row_numbers(lopsided, groups, order_by), expected_df)


@pytest.mark.parametrize("hot_rows", [1, 500, 10**9])
def test_group_totals_are_independent_of_hot_key_threshold(lopsided, hot_rows):
    agg_exprs = {"first": F.min("id"), "sum": F.sum("value")}
    window = Window.partitionBy("key")
    expected_df = lopsided.withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    )
    assert_same_rows(
        skew.with_group_totals(lopsided, ["key"], "id", agg_exprs, hot_rows),
        expected_df,
    )


def test_hot_key_stays_distributed_across_partitions(lopsided):
    totals_df = skew.with_group_totals(
        lopsided, ["key"], "id", {"size": F.count("*")}, hot_rows=500
    )
    rows = totals_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


@pytest.mark.parametrize("codes", [0, 3, lookups.MAX_INLINED_CODES + 1])
def test_lookup_handles_empty_small_and_large_mappings(spark, codes):
    mapping = {f"é{i}": i + 0.5 for i in range(codes)}
    keys = ["é0", "é2", "É0", "", None]
    df = make_df(spark, [(key,) for key in keys], "code string")
    result_df = lookups.with_lookup(df, "code", mapping, "value")
    assert dict(result_df.collect()) == {key: mapping.get(key, 0.0) for key in keys}


@pytest.mark.parametrize("count", [0, 1, 40, 5000, 6000])
def test_take_first_records_returns_lowest_ids(spark, count):
    records_df = spark.range(5000).selectExpr("xxhash64(id) div 4096 AS loan_id")
    result_df = sampling.take_first_records(records_df, count, max_sorted=100)
    assert sorted(result_df.collect()) == sorted(records_df.collect())[:count]


@pytest.mark.parametrize(
    "paid, defaults, tested",
    [
        (0, 0, (0, 0)),
        (0, 1, (0, 1)),
        (1, 1, (0, 1)),
        (9, 1, (2, 0)),
        (15, 5, (3, 1)),
        (90, 11, (19, 2)),
    ],
)
def test_holdout_sizes(spark, paid, defaults, tested):
    loans_df = spark.range(paid + defaults).selectExpr(
        "id AS loan_id", f"int(id >= {paid}) AS target"
    )
    holdout = splitting.plan_holdout(loans_df)
    test_counts = Counter(
        row.target for row in loans_df.where(holdout.side() == "test").collect()
    )
    assert (test_counts[0], test_counts[1]) == holdout.test_sizes == tested


def test_stratified_split_is_balanced_unbiased_and_deterministic(
    spark, medium_dir, tmp_path
):
    split_df = training.stratified_split(spark, medium_dir)
    rows = split_df.toPandas()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert len(test) == math.ceil(len(rows) / 5)
    weights = train.groupby("target").class_weight.sum()
    assert weights.tolist() == pytest.approx([len(train) / 2] * 2)
    assert (test.loan_id < rows.loan_id.median()).mean() == pytest.approx(0.5, abs=0.03)

    repartitioned_df = (
        open_portfolio(spark, medium_dir).loans().repartition(5, "borr_name")
    )
    repartitioned_df.write.parquet(str(tmp_path / "loan_book.parquet"))
    assert_same_rows(training.stratified_split(spark, str(tmp_path)), split_df)


def test_folds_are_stratified_by_class(spark):
    loans_df = spark.range(108).selectExpr("id AS loan_id", "int(id < 5) AS target")
    fold_sizes = Counter(
        loans_df.select("target", splitting.plan_folds(loans_df, 5)).collect()
    )
    assert [fold_sizes[1, fold] for fold in range(5)] == [1] * 5
    assert sorted(fold_sizes[0, fold] for fold in range(5)) == [20, 20, 21, 21, 21]
    with pytest.raises(TrainingError, match="6 folds"):
        splitting.plan_folds(loans_df, 6)


@pytest.mark.parametrize("portfolio", ["medium_dir", "awkward_dir"])
def test_stratified_sample_takes_ten_percent_per_segment(spark, request, portfolio):
    data_dir = request.getfixturevalue(portfolio)
    loans_by_id = {
        row["loan_id"]: row for row in read_table_rows(data_dir, "loan_book")
    }
    sample = exposure.representative_loan_sample(spark, data_dir).collect()
    segment_sizes = Counter(
        (row["naics_sector"], row["state"]) for row in loans_by_id.values()
    )
    sample_sizes = Counter((row.naics_sector, row.state) for row in sample)
    assert sample_sizes == {
        segment: math.ceil(size / 10) for segment, size in segment_sizes.items()
    }
    assert len({row.loan_id for row in sample}) == len(sample)
    for row in sample:
        segment = row.naics_sector, row.state
        weight = segment_sizes[segment] / sample_sizes[segment]
        assert row.asDict() == {**loans_by_id[row.loan_id], "sample_weight": weight}

    median_id = sorted(loans_by_id)[len(loans_by_id) // 2]
    lower_half_share = sum(
        row.sample_weight for row in sample if row.loan_id < median_id
    ) / len(loans_by_id)
    assert lower_half_share == pytest.approx(0.5, abs=2.5 / math.sqrt(len(sample)))
