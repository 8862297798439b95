"""Compute a confidence interval for ROC AUC using the Poisson bootstrap.

Each resample gives every loan a Poisson(1) weight, which requires no coordination between tasks.
Loans are sorted by score once, and all resamples are evaluated in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, spark_partition_id, when

from lendwright.modeling.evaluation import auc_from_slices, partition_by_score
from lendwright.operators.sampling import SEED, sampling_hash

_SLICE_SCHEMA = "resample bigint, slice bigint, marks bigint, paid bigint, wins double"
# Sized so that a chunk's weights for all resamples fit in the CPU cache.
_CHUNK_ROWS = 2048

Batches = Iterator[pa.RecordBatch]


def auc_interval(
    scored: DataFrame, resamples: int = 200, confidence: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Return one row with the exact ``roc_auc`` and its bootstrap percentile interval."""
    sorted_df = partition_by_score(scored).select(
        spark_partition_id(), "target", sampling_hash(seed)
    )
    auc_df = auc_from_slices(
        sorted_df.mapInArrow(_make_slice_aggregator(resamples), _SLICE_SCHEMA),
        "resample",
    )

    is_original = col("resample") == 0
    resampled_auc = when(~is_original, col("roc_auc"))
    tail_probability = (1 - confidence) / 2
    interval_df = auc_df.agg(
        *(
            F.max(when(is_original, col(name))).alias(name)
            for name in auc_df.columns[1:]
        ),
        percentile(resampled_auc, tail_probability).alias("lower_auc"),
        percentile(resampled_auc, 1 - tail_probability).alias("upper_auc"),
    )
    return interval_df.fillna(0, ["defaulted_loans", "paid_loans"])


def _make_slice_aggregator(resamples: int) -> Callable[[Batches], Batches]:
    """Build the per-partition aggregator for ``auc_from_slices``; resample 0 is the original data.

    Spark serializes the closure by value, so executors need only NumPy and Arrow.
    """
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )
    inverse_cdf = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.int8)

    def draw_weights(hashes: np.ndarray) -> np.ndarray:
        """Draw weights with SplitMix64, seeded by loan hash to be stable across tasks and retries."""
        steps = np.arange(1, resamples // 4 + 2, dtype=np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        bits = hashes.view(np.uint64)[:, None] + steps
        bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
        weights = inverse_cdf[(bits ^ (bits >> 31)).view(np.uint16)[:, : resamples + 1]]
        weights[:, 0] = 1
        return weights

    def aggregate_partition(batches: Batches) -> Batches:
        pos_counts, neg_counts = np.zeros((2, resamples + 1), np.int64)
        u_stats = np.zeros(resamples + 1)
        slice_id = None
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK_ROWS):
                chunk = batch.slice(start, _CHUNK_ROWS).columns
                slice_ids, targets, hashes = (column.to_numpy() for column in chunk)
                slice_id, is_pos = slice_ids[0], targets == 1
                pos_weights = draw_weights(hashes[is_pos])
                cumulative_neg = np.vstack(
                    [neg_counts, draw_weights(hashes[~is_pos])]
                ).cumsum(axis=0)
                u_stats += (
                    pos_weights * cumulative_neg[np.cumsum(~is_pos)[is_pos]]
                ).sum(axis=0)
                pos_counts = pos_counts + pos_weights.sum(axis=0)
                neg_counts = cumulative_neg[-1]
        if slice_id is not None:
            keys = {
                "resample": np.arange(resamples + 1),
                "slice": np.full_like(neg_counts, slice_id),
            }
            yield pa.record_batch(
                {**keys, "marks": pos_counts, "paid": neg_counts, "wins": u_stats}
            )

    return aggregate_partition
