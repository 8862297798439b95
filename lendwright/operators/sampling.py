"""Exact, deterministic loan sampling without a global sort.

Each loan gets a seeded hash of its id. Sampling k loans from a stratum selects the k lowest hashes,
which only requires finding the k-th lowest and filtering on it. The sample depends only on the
data, not on row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    xxhash64,
)
from pyspark.sql.window import Window

from lendwright.operators.skew import coalesce_for_sketches, get_shuffle_partitions
from lendwright.schemas import SEGMENT_KEYS
from lendwright.sources.scratch import materialize

SEED = 42
# Sampling needs a different seed from splitting, or samples would consist of holdout loans.
SAMPLE_SEED = 43

_MAX_IDS_IN_ONE_TASK = 5_000_000
_ID_SKETCH_ACCURACY = 1000


def sampling_hash(seed: int) -> Column:
    """Return a seeded hash of ``loan_id``. XXH64 is one-to-one on longs, so ids never collide."""
    return xxhash64(lit(seed), "loan_id")


def compute_hash_cutoffs(
    loans: DataFrame, strata: Sequence[str], ranks: Column, seed: int
) -> DataFrame:
    """Find the k-th lowest hash (``cutoff``) per stratum for each requested rank k (``place``).

    ``ranks`` is an array expression that may reference the strata and ``stratum_size``. A histogram
    of the hashes' leading bits locates the bucket containing each rank, and only that bucket is
    sorted. With several buckets per shuffle partition, it stays small even in a skewed stratum.
    """
    bucket_bits = get_shuffle_partitions(loans).bit_length() + 1
    hashes = loans.select(*strata, sampling_hash(seed).alias("cutoff"))
    hashes = hashes.withColumn("bucket", shiftright("cutoff", 64 - bucket_bits))

    stratum_window = Window.partitionBy(*strata)
    histogram = hashes.groupBy(*strata, "bucket").agg(F.count("*").alias("held"))
    target_buckets = (
        histogram.withColumn("stratum_size", F.sum("held").over(stratum_window))
        .withColumn(
            "ahead", F.sum("held").over(stratum_window.orderBy("bucket")) - col("held")
        )
        .withColumn("place", explode(ranks))
        .filter("place - ahead BETWEEN 1 AND held")
    )

    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata, "place").orderBy("cutoff")
    )
    return (
        hashes.join(materialize(target_buckets), [*strata, "bucket"])
        .withColumn("in_bucket", rank_in_bucket)
        .filter("ahead + in_bucket = place")
        .select(*strata, "stratum_size", "place", "cutoff")
    )


def sample_by_segment(
    loans: DataFrame, one_in: int = 10, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each segment's n loans and add ``sample_weight``."""
    sample_sizes = expr(f"array((stratum_size + {one_in - 1}) div {one_in})")
    cutoffs = materialize(compute_hash_cutoffs(loans, SEGMENT_KEYS, sample_sizes, seed))
    sample = loans.join(cutoffs, list(SEGMENT_KEYS)).filter(
        sampling_hash(seed) <= col("cutoff")
    )
    return sample.select(*loans.columns, expr("stratum_size / place AS sample_weight"))


def take_first_records(
    records: DataFrame, count: int, max_sorted: int = _MAX_IDS_IN_ONE_TASK
) -> DataFrame:
    """Return the ``count`` records with the smallest ``loan_id``, using predicate pushdown.

    A top-k collects up to k ids from every input split into one task. For large tables, a quantile
    sketch first reduces the candidates to ``max_sorted``, using a conservative upper bound.
    """
    row_count = records.count()
    previous_count = math.inf
    while max(4 * count, max_sorted) < row_count < previous_count:
        fraction = (count + 1) / row_count + 3 / _ID_SKETCH_ACCURACY
        quantile = percentile_approx("loan_id", fraction, _ID_SKETCH_ACCURACY)
        (upper_bound,) = coalesce_for_sketches(records).agg(quantile).first()
        records = records.filter(col("loan_id") <= upper_bound)
        row_count, previous_count = records.count(), row_count
    if row_count <= count:
        return records
    (last_id,) = records.orderBy("loan_id").limit(count).agg(F.max("loan_id")).first()
    return records.filter(col("loan_id") <= last_id)
