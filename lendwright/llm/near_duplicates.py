"""Group near-duplicate documents with b-bit MinHash.

1. Sketch every text in one pass and deduplicate texts with identical shingle sets.
2. Treat sketches that share an LSH band as candidates and estimate their similarity from signature
   bit counts. Pairs that may meet the threshold connect documents into *candidate components*.
3. Recompute full shingle sets only for documents in a candidate component, and verify the links
   exactly within each component.

No step enumerates a group's pairs or loads an entire large group into one task; see ``linking``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    explode,
    length,
    min_by,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.window import Window

from lendwright.llm import tasks
from lendwright.llm.arrays import to_binary
from lendwright.llm.components import connected_components
from lendwright.llm.linking import link_within_groups
from lendwright.llm.minhash import SKETCH_SCHEMA, MinHash
from lendwright.llm.shingles import shingle_sets
from lendwright.operators.joins import broadcast_if_small, skew_safe_join
from lendwright.sources.scratch import materialize
from lendwright.workers import Columns

DOCUMENTS_PER_BLOCK = 256
# Fixed per-document weight, in shingles, added to the set size when sizing blocks of full sets.
_ROW_OVERHEAD_SHINGLES = 512


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` per integer id.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    The threshold is inclusive and texts are never truncated. Null, empty or blank texts have no
    shingles or links. The ``n_rows`` rows that share an id are treated as one document, with the
    links of all its texts and the maximum shingle count. Rows with a null id are never linked and
    are reported as a single kept row. Other columns are ignored; empty input gives empty output.

    ``block_documents`` limits the work per task and does not affect the result.
    """
    texts = documents.select(col(id_col).cast("long"), text_col).toDF("id", "text")
    with_sketches = tasks.with_text_metrics(
        texts, "text", minhash.sketch, SKETCH_SCHEMA
    )
    sketches = materialize(with_sketches.drop("text"))

    deduplicated, duplicate_edges = _split_exact_duplicates(
        sketches.filter("id IS NOT NULL AND n_shingles > 0")
    )
    candidates = _bucket_members(deduplicated, minhash.spare_bands)
    candidate_edges = link_within_groups(
        candidates, minhash.likely_links, block_documents
    )
    candidate_sets = _candidate_shingle_sets(
        texts, connected_components(candidate_edges), minhash
    )
    block_weight = block_documents * _ROW_OVERHEAD_SHINGLES
    verified_edges = link_within_groups(
        candidate_sets, minhash.exact_links, block_weight
    )
    components = connected_components(verified_edges.union(duplicate_edges)).toDF(
        "id", "smallest"
    )

    doc_stats = sketches.groupBy("id").agg(F.max("n_shingles"), count("*"))
    return (
        doc_stats.toDF("id", "n_shingles", "n_rows")
        .join(components, "id", "left")
        .selectExpr(
            "id AS doc_id",
            "n_shingles",
            "coalesce(smallest, id) AS component_id",
            "smallest IS NULL AS kept",
            "n_rows",
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    If several rows share the kept id, one whose text sorts first is retained. All rows with a
    null id are retained.
    """
    groups = near_duplicate_groups(documents, minhash, id_col, text_col)
    duplicate_ids = materialize(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    rows = documents.select(id_col, text_col, struct("*")).toDF("doc_id", "text", "row")
    deduplicated = rows.join(
        broadcast_if_small(duplicate_ids), "doc_id", "anti"
    ).select("row")
    if not (multi_row_ids := duplicate_ids.filter("kept")).isEmpty():
        rows_by_id = rows.join(broadcast_if_small(multi_row_ids), "doc_id").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.union(
            rows_by_id.agg(min_by("row", tasks.sanitize_text("text"))).drop("doc_id")
        )
    return deduplicated.select("row.*")


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sketch with the smallest id per fingerprint, and edges to it from its duplicates."""
    id_ranges = sketches.groupBy("fingerprint").agg(F.min("id"), F.max("id"))
    duplicate_fingerprints = (
        id_ranges.toDF("fingerprint", "first", "last")
        .filter("first < last")
        .drop("last")
    )
    with_first_id = skew_safe_join(
        sketches, materialize(duplicate_fingerprints), "fingerprint", "id", "left"
    )
    duplicate_edges = with_first_id.filter("id > first").selectExpr(
        "id AS child", "first AS parent"
    )
    return with_first_id.filter("first IS NULL OR id = first"), materialize(
        duplicate_edges
    )


def _bucket_members(sketches: DataFrame, spare_bands: int) -> DataFrame:
    """Return the signatures in each LSH bucket that contains multiple documents.

    Near duplicates collide in most bands, so buckets with identical members are deduplicated.
    Each document also skips its ``spare_bands`` largest buckets, where boilerplate makes unrelated
    texts collide. A linked pair is still compared in its smallest shared bucket.
    """
    entries = sketches.select(explode("bands").alias("group"), "id", "signature")
    id_hash = xxhash64("id")
    member_checksum = struct(
        F.min("id"), bit_xor(id_hash), F.sum(shiftright(id_hash, 40))
    )
    buckets = entries.groupBy("group").agg(
        count("*").alias("size"), member_checksum.alias("roster")
    )
    by_members = buckets.filter("size > 1").groupBy("size", "roster")
    distinct_buckets = by_members.agg(
        F.min("group").alias("group"), count("*").alias("bands")
    ).drop("roster")
    cumulative_bands = F.sum("bands").over(
        Window.partitionBy("id").orderBy(desc("size"), "group")
    )
    return materialize(
        skew_safe_join(entries, materialize(distinct_buckets), "group", "id")
        .withColumn("joins", cumulative_bands > spare_bands)
        .filter("joins")
        .selectExpr("group", "id", "1L AS weight", "signature AS payload")
    )


def _candidate_shingle_sets(
    texts: DataFrame, components: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute shingle sets for the documents in each candidate component."""
    endpoints = explode(array("child", "parent")).alias("id")
    members = materialize(
        components.select(col("parent").alias("group"), endpoints).distinct()
    )
    candidate_texts = texts.join(broadcast_if_small(members), "id")
    compute_shingles = partial(_shingle_set_columns, minhash.shingle_words)
    with_shingles = tasks.with_text_metrics(
        candidate_texts, "text", compute_shingles, "weight long, payload binary"
    )
    return materialize(with_shingles.filter(length("payload") > 0).drop("text"))


def _shingle_set_columns(shingle_words: int, texts: pa.Array) -> Columns:
    hashes, offsets = shingle_sets(texts, shingle_words)
    return {
        "weight": np.diff(offsets) + _ROW_OVERHEAD_SHINGLES,
        "payload": to_binary(hashes, offsets),
    }
