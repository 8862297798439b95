"""Find connected members within each group without enumerating all pairs.

A task flood-fills one *tile* of a group and returns a spanning forest with at most one edge per
member. A group that fits in a block is a single tile. Larger groups are solved exactly in two steps:

1. Split the group into small shards and flood-fill each with a few *anchors* sampled from the whole
   group. Members connected to the anchor with the most edges are *settled* and need not be compared
   with each other. For a near-duplicate cluster this covers almost all members at linear cost.
2. Pair every block of unsettled members with every other block and flood-fill each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lendwright.llm.arrays import from_binary
from lendwright.operators.joins import skew_safe_join
from lendwright.operators.skew import get_shuffle_partitions
from lendwright.sources.scratch import materialize
from lendwright.workers import Columns, map_partitions

# Takes a member's index in a tile and candidate indices; returns a mask of the linked candidates.
LinkTest = Callable[[int, np.ndarray], np.ndarray]
# Builds a LinkTest from the members' payloads, given as flat 64-bit words and offsets.
LinkRule = Callable[[np.ndarray, np.ndarray], LinkTest]

_NUM_ANCHORS = 12
# Step 1 replicates only the anchors, so its tiles can be smaller than blocks to balance the load.
_SHARES_PER_BLOCK = 4


def link_within_groups(
    members: DataFrame, rule: LinkRule, block_weight: int
) -> DataFrame:
    """Return ``(child, parent)`` edges that span the connected components within each group.

    ``members`` is a materialized table of ``group``, ``id``, ``weight`` and binary ``payload``.
    A block has a total weight of about ``block_weight``, and a tile holds at most two blocks.
    """
    group_stats = members.groupBy("group").agg(
        F.sum("weight").alias("load"), count("*").alias("size")
    )
    large_groups = materialize(group_stats.filter(col("load") > block_weight))
    with_stats = skew_safe_join(members, large_groups, "group", "id", "left")

    n_shards = coalesce(ceil(col("load") / block_weight * _SHARES_PER_BLOCK), lit(1))
    is_anchor = pmod(xxhash64("group", "id"), col("size")) < _NUM_ANCHORS
    tile_ids = when(is_anchor, sequence(lit(0), n_shards - 1)).otherwise(
        array(_block_id(n_shards))
    )
    anchor_tiles = with_stats.withColumns(
        {"tile": explode(tile_ids), "leads": is_anchor.eqNullSafe(True)}
    )
    edges = _link_tiles(anchor_tiles, rule)
    if not large_groups.isEmpty():
        remaining = _remaining_tiles(
            with_stats.filter(isnotnull("load")), edges, block_weight
        )
        edges = edges.union(_link_tiles(remaining, rule))
    return edges.select("child", "parent")


def flood_fill(size: int, is_linked: LinkTest) -> np.ndarray:
    """Label each member of a tile with the smallest index in its connected component."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            linked = is_linked(frontier.pop(), unvisited)
            roots[unvisited[linked]] = root
            frontier.extend(unvisited[linked].tolist())
            unvisited = unvisited[~linked]
    return roots


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("id"), n_blocks)


def _remaining_tiles(
    members: DataFrame, edges: DataFrame, block_weight: int
) -> DataFrame:
    """Assign members to the tiles of step 2. Unsettled blocks are numbered before settled ones."""
    edge_counts = edges.groupBy("group", "parent").count()
    hubs = edge_counts.groupBy("group").agg(
        max_by("parent", struct("count", "parent")).alias("hub")
    )
    hub_edges = skew_safe_join(edges, materialize(hubs), "group", "child").filter(
        "parent = hub"
    )
    settled = hub_edges.select(
        "group", explode(array("child", "hub")).alias("id")
    ).distinct()
    settled_flags = materialize(settled.withColumn("settled", lit(True)))
    flagged = members.join(settled_flags, ["group", "id"], "left").withColumn(
        "leads", isnull("settled")
    )

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_weight)

    is_unsettled = col("leads")
    n_open = col("n_open")
    n_settled = col("n_settled")
    block_counts = flagged.groupBy("group").agg(
        count_blocks(is_unsettled).alias("n_open"),
        count_blocks(~is_unsettled).alias("n_settled"),
    )
    with_counts = skew_safe_join(
        flagged, materialize(block_counts.filter(n_open > 0)), "group", "id"
    )
    block_id = when(is_unsettled, _block_id(n_open)).otherwise(
        n_open + _block_id(n_settled)
    )
    other_block_ids = sequence(
        lit(0), when(is_unsettled, n_open + n_settled).otherwise(n_open) - 1
    )
    paired = with_counts.withColumn("other", explode(other_block_ids))
    return paired.withColumn(
        "tile",
        least(block_id, "other") * (n_open + n_settled) + greatest(block_id, "other"),
    )


def _link_tiles(tiles: DataFrame, rule: LinkRule) -> DataFrame:
    """Build a spanning forest per ``group`` and ``tile``, preferring ``leads`` rows as roots."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, tile_offsets in _rebatch_by_tile(batches):
            words, offsets = from_binary(batch["payload"], np.uint64)
            roots = np.arange(batch.num_rows)
            for start, end in pairwise(tile_offsets):
                payload_offsets = offsets[start : end + 1]
                is_linked = rule(
                    words[payload_offsets[0] : payload_offsets[-1]],
                    payload_offsets - payload_offsets[0],
                )
                roots[start:end] = start + flood_fill(end - start, is_linked)
            ids = batch["id"].to_numpy()
            groups = batch["group"].to_numpy()
            is_child = ids != ids[roots]
            yield {
                "group": groups[is_child],
                "child": ids[is_child],
                "parent": ids[roots[is_child]],
            }

    sorted_tiles = (
        tiles.select("group", "tile", "leads", "id", "payload")
        .repartition(get_shuffle_partitions(tiles), "group", "tile")
        .sortWithinPartitions("group", "tile", desc("leads"), "id")
    )
    return materialize(
        map_partitions(
            sorted_tiles, link_partition, "group long, child long, parent long"
        )
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile is split, yielding each batch with its tile offsets."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = np.stack([rows["group"].to_numpy(), rows["tile"].to_numpy()])
        offsets = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist()]
        pending = rows[offsets[-1] :]
        yield rows[: offsets[-1]], offsets
    if pending is not None:
        yield pending, [0, pending.num_rows]
