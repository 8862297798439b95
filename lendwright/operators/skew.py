"""Partitioning helpers for mitigating data skew.

A window function processes each group in a single task, or all rows if it is unpartitioned. These
helpers compute exact row numbers and group totals while distributing hot keys across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import Window

from lendwright.sources.scratch import materialize

# Approximate row count at which a group becomes too large for a single task.
HOT_GROUP_ROWS = 200_000
# Expected number of rows sampled from a group of that size during hot key detection.
_HOT_GROUP_SAMPLE_HITS = 200
# Maximum number of groups to broadcast. Any other has too small a share of the rows to cause skew.
_MAX_HOT_GROUPS = 20_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_needed(df: DataFrame, key: str = "loan_id") -> DataFrame:
    """Repartition across all cores before expensive work if the input has too few partitions.

    Large inputs already have enough splits and are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() < cores else df


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce input partitions, without a shuffle, to limit the number of partial sketches.

    A single task merges all of a group's partial sketches. Coalescing bounds their number by the
    cluster size instead of letting it grow with the data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(cores, get_shuffle_partitions(df)))


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``row_number`` within each group, and ``group_size``.

    Rows are range-partitioned evenly regardless of group size, then numbered within each partition.
    Only one count per partition and group goes through a window, to compute the partition offsets.
    ``order_by`` must have no ties and ``group_cols`` must contain no nulls.
    """
    sort_keys = [*group_cols, *order_by]
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so materialize the rows before relying on their ids.
    id_cols = {"_slice": spark_partition_id(), "_slot": monotonically_increasing_id()}
    partitioned = materialize(ordered.withColumns(id_cols))

    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        count("*").alias("rows"), F.max("_slot").alias("last_slot")
    )
    window = Window.partitionBy(*group_cols)
    offsets = partition_stats.select(
        *group_cols,
        "_slice",
        (F.sum("rows").over(window.orderBy("_slice")) - col("last_slot")).alias(
            "_shift"
        ),
        F.sum("rows").over(window).alias("group_size"),
    )
    joined = partitioned.join(materialize(offsets), [*group_cols, "_slice"])
    return joined.select(
        *df.columns, expr("_slot + _shift AS row_number"), "group_size"
    )


def with_tiles(
    df: DataFrame, order_by: Sequence[Column | str], num_tiles: int
) -> DataFrame:
    """Add ``tile``, computed as ``1 + floor(num_tiles * i / n)`` for 0-based row i of n."""
    tile = expr(f"int({num_tiles} * (row_number - 1) div group_size) + 1 AS tile")
    return with_row_numbers(df, [], order_by).select(*df.columns, tile)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    aggregates: Mapping[str, Column],
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add group-level ``aggregates`` to every row. ``keys`` must contain no nulls.

    Hot keys use partial aggregation and are joined back. All other keys use a window, in which hot
    keys are salted with ``row_id_col``. Hot keys are detected by sampling, which only selects the
    strategy: both give exact totals. The input is read three times, so it should be materialized.
    """
    keys = list(keys)
    fraction = min(_HOT_GROUP_SAMPLE_HITS / hot_rows, 1.0)
    sample_counts = df.select(keys).sample(fraction, seed=0).groupBy(keys).count()
    candidates = sample_counts.filter(col("count") >= hot_rows * fraction)
    hot_keys = materialize(
        candidates.orderBy(desc("count")).limit(_MAX_HOT_GROUPS).select(keys)
    )
    if hot_keys.isEmpty():
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    totals_struct = struct(
        *(agg.alias(name) for name, agg in aggregates.items())
    ).alias("_hot")
    hot_totals = df.join(broadcast(hot_keys), keys).groupBy(keys).agg(totals_struct)
    joined = df.join(broadcast(materialize(hot_totals)), keys, "left")
    window = Window.partitionBy(*keys, when(isnotnull("_hot"), col(row_id_col)))
    exprs = {
        name: coalesce(f"_hot.{name}", agg.over(window))
        for name, agg in aggregates.items()
    }
    return joined.withColumns(exprs).select(*df.columns, *aggregates)
