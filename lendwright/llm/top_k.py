"""Exact top-k inner-product search over norm buckets, based on LEMP (Teflioudi et al.).

An inner product equals |q| |p| cos(q, p). Candidates are scanned in buckets of decreasing norm
while each query tracks its k-th best score t. In a bucket with maximum norm l, only candidates
with cos(q, p) >= t / (|q| l) can enter the top k. This *local threshold* selects the strategy:

- above 1, the query terminates early;
- if it is high, *coordinate pruning* bounds candidates on the query's largest coordinates;
- otherwise *length pruning* keeps the candidates with |p| >= t / |q|.

The remaining candidates are verified by computing their exact inner products.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from lendwright.llm.arrays import concat_ranges
from lendwright.workers import Columns, ship_library

BUCKET_ROWS = 1024
# End a bucket early once norms drop below this fraction of its maximum, subject to a minimum size.
_LENGTH_RATIO, _MIN_BUCKET_ROWS = 0.9, 32
_QUERY_BATCH_SIZE = 1024
# Coordinate pruning settings: the minimum cosine threshold, the number of coordinates checked, and
# the approximate cost of one candidate pair relative to one entry of a matrix product.
_HIGH_COSINE = 0.7
_FOCUS_COORDINATES = 4
_PAIR_COST = 8
# Widen bounds by this tolerance so that rounding errors never prune a tie.
_TOLERANCE = 1e-7
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null or non-finite."""

    def is_finite(component: Column) -> Column:
        return (F.abs(component) < float("inf")).eqNullSafe(True)

    quantized = transform(
        vector, lambda component: floor(component.cast("double") * scale)
    )
    return when(forall(vector, is_finite), quantized)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are
    ignored. Ties are broken by ascending ``vec_id``. Rows with a null id, vector or component are
    dropped, and shorter vectors are zero-padded. Duplicate candidates are ranked separately, and
    queries with the same id share one ranking. The result is empty if either input is empty.
    Inner products must fit in 64 bits.

    Each tile from ``build_search_tiles`` is searched by one task, with no broadcast or collect.
    """
    ship_library(queries.sparkSession)

    def search_tile(tile: pa.Table) -> pa.Table:
        vectors = _to_matrix(tile["vector"].combine_chunks())
        ids = tile["vec_id"].to_numpy()
        is_query = tile["is_query"].to_numpy()
        search = TopKSearch(vectors[is_query], ids[is_query], k, exclude_own_id)
        search.scan(vectors[~is_query], ids[~is_query])
        return pa.table(search.results())

    tiles = build_search_tiles(queries, candidates, k, block_rows).groupBy(
        "block", "shard"
    )
    scores_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return scores_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        col("rank") <= k
    )


def build_search_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Pair every query ``block`` with every candidate ``shard``, each of about ``block_rows`` rows.

    Rows are hash partitioned on both id and vector, so a frequent id or vector does not cause skew.
    Exact duplicates are first capped at ``k`` rows. This does not affect the result, because they
    tie on every sort key and a ranking holds at most ``k`` rows.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = queries.count() // block_rows + 1
    n_candidates = candidates.count()
    n_shards = (
        max(
            n_candidates // block_rows,
            min(parallelism // n_blocks, n_candidates // BUCKET_ROWS) - 1,
        )
        + 1
    )

    def assign_tiles(
        df: DataFrame,
        hash_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        valid_df = df.filter(isnotnull("vec_id") & forall("vector", isnotnull))
        typed_df = valid_df.select(
            col("vec_id").cast("long"), col("vector").cast("array<long>")
        )
        duplicate_index = explode(sequence(lit(1), least("count", lit(k))))
        capped_df = (
            typed_df.groupBy("vec_id", "vector")
            .count()
            .withColumn("repeat", duplicate_index)
        )
        return capped_df.select(
            "vec_id",
            "vector",
            pmod(xxhash64("vec_id", "vector"), lit(n_partitions))
            .cast("int")
            .alias(hash_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
            lit(hash_col == "block").alias("is_query"),
        )

    return assign_tiles(queries, "block", n_blocks, "shard", n_shards).unionByName(
        assign_tiles(candidates, "shard", n_shards, "block", n_blocks)
    )


class Bucket:
    """Candidate vectors with similar norms, sorted by descending norm."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, norms: np.ndarray) -> None:
        self.vectors = vectors
        self.ids = ids
        self.lengths = norms

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unit vectors, their sorted coordinate values, and the row index of each value.

        Coordinate c is offset by 4c so that all coordinates share one sorted array.
        """
        unit_vectors = self.vectors / np.maximum(self.lengths, 1)[:, None]
        shifted = (unit_vectors + 4 * np.arange(unit_vectors.shape[1])).T.ravel()
        order = np.argsort(shifted)
        return unit_vectors, shifted[order], order % len(unit_vectors)

    def within_angle(
        self, unit_queries: np.ndarray, min_cosines: np.ndarray, max_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply coordinate pruning to the queries that need to scan at most ``max_rows`` rows.

        Return a mask of those queries, and the query and row indices of the remaining pairs.
        """
        unit_vectors, sorted_values, sorted_rows = self._index
        focus_dims = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
        axis_angles = np.arccos(
            np.take_along_axis(unit_queries, focus_dims, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(min_cosines)[:, None]
        lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
        upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE
        starts, ends = np.searchsorted(
            sorted_values, 4 * focus_dims[:, 0] + [lower[:, 0], upper[:, 0]]
        )
        is_eligible = ends - starts <= max_rows
        counts = (ends - starts) * is_eligible
        query_idx = np.repeat(np.arange(len(counts)), counts)
        row_idx = sorted_rows[concat_ranges(starts, counts)]
        focus_values = unit_vectors[row_idx[:, None], focus_dims[query_idx]]
        in_bounds = (
            (lower[query_idx] <= focus_values) & (focus_values <= upper[query_idx])
        ).all(axis=1)
        return is_eligible, query_idx[in_bounds], row_idx[in_bounds]


class TopKSearch:
    """Tracks the running top ``k`` candidates for each query in a block."""

    def __init__(
        self, vectors: np.ndarray, ids: np.ndarray, k: int, exclude_own_id: bool
    ) -> None:
        self._vectors = vectors
        self._ids = ids
        self._exclude_own_id = exclude_own_id
        self._lengths = np.linalg.norm(vectors, axis=1)
        self._scores = np.full((len(ids), k), _NO_SCORE)
        self._found = np.zeros((len(ids), k), np.int64)
        # Number of exact inner products computed under each pruning strategy.
        self.verified = {"coordinate": 0, "length": 0}

    def scan(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Scan a batch of candidates and update each query's top k."""
        norms = np.linalg.norm(vectors, axis=1)
        score_bound = (
            self._lengths.max(initial=0) * norms.max(initial=0) * (1 + _TOLERANCE)
        )
        if score_bound >= 2**63:
            raise ValueError(
                "the vectors are too long for their products to fit 64 bits"
            )
        # float64 multiplication is fastest, and is exact as long as no sum can exceed 2**53.
        exact_dtype = np.float64 if score_bound < 2**53 else np.int64
        order = np.lexsort((ids, -norms))
        active_queries = np.arange(len(self._ids))
        while len(order) and len(active_queries):
            has_similar_norm = (
                norms[order[:BUCKET_ROWS]] >= _LENGTH_RATIO * norms[order[0]]
            )
            row_idx, order = np.split(
                order, [max(has_similar_norm.sum(), _MIN_BUCKET_ROWS)]
            )
            bucket = Bucket(
                vectors[row_idx].astype(exact_dtype), ids[row_idx], norms[row_idx]
            )
            active_queries = active_queries[
                self._needed_length(active_queries) <= bucket.lengths[0]
            ]
            for start in range(0, len(active_queries), _QUERY_BATCH_SIZE):
                self._visit(bucket, active_queries[start : start + _QUERY_BATCH_SIZE])

    def results(self) -> Columns:
        """Return one row per query and top-k candidate, by descending score within each query."""
        has_score = self._scores != _NO_SCORE
        query_ids = np.repeat(self._ids, has_score.sum(axis=1))
        return {
            "query_id": query_ids,
            "vec_id": self._found[has_score],
            "score": self._scores[has_score],
        }

    def _needed_length(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the minimum candidate norm needed to reach each query's k-th best score."""
        threshold = np.maximum(self._scores[query_idx, -1], 0)
        return threshold / np.maximum(self._lengths[query_idx], 1) * (1 - _TOLERANCE)

    def _visit(self, bucket: Bucket, query_idx: np.ndarray) -> None:
        min_norms = self._needed_length(query_idx)
        prefix_sizes = np.searchsorted(-bucket.lengths, -min_norms, side="right")
        min_cosines = min_norms / max(bucket.lengths[0], 1)
        use_length_pruning = min_cosines < _HIGH_COSINE
        if (is_selective := ~use_length_pruning).any():
            selective_idx = query_idx[is_selective]
            unit_queries = (
                self._vectors[selective_idx] / self._lengths[selective_idx, None]
            )
            max_rows = prefix_sizes[is_selective] / _PAIR_COST
            is_eligible, local_idx, row_idx = bucket.within_angle(
                unit_queries, min_cosines[is_selective], max_rows
            )
            self._verify_pairs(bucket, selective_idx[local_idx], row_idx)
            use_length_pruning[is_selective] = ~is_eligible
        if use_length_pruning.any():
            self._verify_prefix(
                bucket,
                query_idx[use_length_pruning],
                prefix_sizes[use_length_pruning].max(),
            )

    def _verify_pairs(
        self, bucket: Bucket, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> None:
        self.verified["coordinate"] += len(row_idx)
        scores = np.einsum(
            "ij,ij->i", self._vectors[query_idx], bucket.vectors[row_idx]
        )
        self._offer(query_idx, bucket.ids[row_idx], scores.astype(np.int64))

    def _verify_prefix(
        self, bucket: Bucket, query_idx: np.ndarray, prefix_size: int
    ) -> None:
        self.verified["length"] += len(query_idx) * prefix_size
        scores = self._vectors[query_idx] @ bucket.vectors[:prefix_size].T
        thresholds = self._scores[query_idx, -1]
        k = self._scores.shape[1]
        # Queries with fewer than k results use the bucket's (k+1)-th score, allowing for a self-match.
        if prefix_size > k and (is_unset := thresholds == _NO_SCORE).any():
            thresholds[is_unset] = np.partition(scores[is_unset], -k - 1, axis=1)[
                :, -k - 1
            ]
        local_idx, row_idx = np.nonzero(scores >= thresholds[:, None])
        self._offer(
            query_idx[local_idx],
            bucket.ids[row_idx],
            scores[local_idx, row_idx].astype(np.int64),
        )

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge verified query-candidate pairs into the top-k results."""
        kth_score = self._scores[query_idx, -1]
        kth_id = self._found[query_idx, -1]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        if self._exclude_own_id:
            is_better &= ids != self._ids[query_idx]
        updated_queries = np.unique(query_idx[is_better])
        k = self._scores.shape[1]
        query_idx = np.concatenate(
            [np.repeat(updated_queries, k), query_idx[is_better]]
        )
        ids = np.concatenate([self._found[updated_queries].ravel(), ids[is_better]])
        scores = np.concatenate(
            [self._scores[updated_queries].ravel(), scores[is_better]]
        )
        order = np.lexsort((ids, ~scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
        ]
        self._found[updated_queries], self._scores[updated_queries] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix
