"""Tests for norm-bucketed top-k search against brute-force inner products."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lendwright.llm.top_k import (
    TopKSearch,
    quantize,
    build_search_tiles,
    top_inner_products,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        negated_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(negated_scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return results


def run_top_k_search(vectors, k=5):
    ids = np.random.default_rng(2).permutation(len(vectors))
    search = TopKSearch(vectors[:25], ids[:25], k, exclude_own_id=True)
    search.scan(vectors, ids)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [(row[0], *row[2:]) for row in brute_force_top_k(rows[:25], rows, k)]
    assert list(zip(*search.results().values())) == expected
    return search.verified


def test_prunes_by_norm_when_norms_vary():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 16)) * rng.lognormal(3, 1.2, size=(6000, 1))
    assert 0 < run_top_k_search(vectors.astype(np.int64))["length"] < 0.1 * 25 * 6000


def test_prunes_by_coordinate_when_neighbours_are_close():
    vectors = np.random.default_rng(1).normal(size=(8000, 3))
    vectors *= 4000 / np.linalg.norm(vectors, axis=1, keepdims=True)
    verified_counts = run_top_k_search(vectors.astype(np.int64))
    assert (
        verified_counts["coordinate"] > 0
        and sum(verified_counts.values()) < 0.2 * 25 * 8000
    )


@pytest.mark.parametrize("low, high", [(-1, 2), (0, 1), (-3, 4), (2**30 - 3, 2**30)])
def test_search_is_exact_with_ties_zeros_and_large_products(low, high):
    run_top_k_search(np.random.default_rng(1).integers(low, high, size=(2500, 3)))


def test_handles_all_negative_scores():
    vectors = np.random.default_rng(1).integers(1, 500, size=(1500, 2))
    vectors[0] *= -1
    run_top_k_search(vectors, k=40)


@pytest.mark.parametrize("block_rows", [25, 10_000])
def test_matches_brute_force_across_block_sizes_and_edge_case_rows(spark, block_rows):
    vectors = (
        np.random.default_rng(1).integers(-4, 5, size=(200, 4)).tolist()
        + [[4] * 4] * 100
    )
    rows = (
        list(enumerate(vectors + [[], [9], [0, 0, 0, 0, 9]], -10)) + [(1, [5] * 4)] * 2
    )
    invalid_rows = [(None, [9] * 4), (500, None), (505, [9, None, 9, 9])]
    df = spark.createDataFrame(rows + invalid_rows, VECTORS_SCHEMA).withColumn(
        "score", lit("clash")
    )
    result_df = top_inner_products(df.filter("vec_id % 5 = 0"), df, 3, True, block_rows)
    queries = [row for row in rows if row[0] % 5 == 0]
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, rows, 3
    )


def test_handles_single_row_and_empty_inputs(spark):
    single_row_df, empty_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in ([(1, [2])], [])
    )
    assert top_inner_products(single_row_df, single_row_df, 5).collect() == [
        (1, 1, 1, 4)
    ]
    for queries_df, candidates_df in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert (
            top_inner_products(
                queries_df, candidates_df, 5, exclude_own_id=True
            ).collect()
            == []
        )


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001, 0.999], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    quantized = [row[0] for row in df.select(quantize(col("vector"))).collect()]
    assert quantized == [[128, -1, 255], [], None, None, None, None]


def test_duplicate_ids_vectors_and_rows_do_not_skew_tiles(spark):
    same_id_rows = [(1, [0, n]) for n in range(900)]
    same_vector_rows = [(n, [-3, 0]) for n in range(10, 910)]
    candidates_df = spark.createDataFrame(
        [*same_id_rows, *same_vector_rows, *[(2, [7, 0])] * 900], VECTORS_SCHEMA
    )
    queries_df = spark.createDataFrame(
        [(-1, [0, 1]), (-2, [-1, 0]), (-3, [1, 0])], VECTORS_SCHEMA
    )
    tile_counts_df = (
        build_search_tiles(queries_df, candidates_df, k=3, block_rows=100)
        .groupBy("block", "shard")
        .count()
    )
    assert max(tile["count"] for tile in tile_counts_df.collect()) < 150

    result_df = top_inner_products(
        queries_df, candidates_df, 3, block_rows=100
    ).orderBy("query_id", "rank")
    assert [(row.vec_id, row.score) for row in result_df.collect()] == [
        *[(2, 7)] * 3,
        *[(10, 3), (11, 3), (12, 3)],
        *[(1, 899), (1, 898), (1, 897)],
    ]
