"""Join helpers for size-checked broadcasts and salting of skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from lendwright.operators.skew import get_shuffle_partitions

MAX_BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 32
_SALTS_PER_TASK = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate whether a flat, materialized table fits in ``MAX_BROADCAST_BYTES`` of memory."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(name))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it fits, to avoid shuffling the other side of a join."""
    return broadcast(df) if fits_broadcast(df) else df


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a materialized table with one row per join key.

    If ``lookup`` is too large to broadcast, ``rows`` is salted with a hash of ``salt_by``, and
    each lookup row is replicated once for every salt that occurs with its key.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    num_salts = lit(_SALTS_PER_TASK * get_shuffle_partitions(rows))
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), num_salts))
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
