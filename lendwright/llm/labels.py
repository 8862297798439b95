"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from lendwright.llm.tasks import sanitize_text
from lendwright.sources.scratch import materialize

NUM_FOLDS = 5
_HASH_RANGE = 1 << 62


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the fold held out for evaluation."""
    return crc32(col(id_col).cast("string")) % NUM_FOLDS == 0


def training_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled documents outside the holdout.

    Sampling uses a hash of ``doc_id``, so it is independent of partitioning and row order.
    Labels other than 0 and 1 and labels with a null id are ignored. If an id has multiple labels,
    the maximum is used.
    """
    eligible = labels.filter(col(label_col).isin(0, 1) & ~is_held_out())
    sample_hash = pmod(xxhash64("doc_id"), lit(_HASH_RANGE))
    # Downsample first so the single task that applies the limit receives on the order of max_rows.
    fraction = min((2 * max_rows + 100) / max(eligible.count(), 1), 1)
    grouped = eligible.filter(sample_hash < int(fraction * _HASH_RANGE)).groupBy(
        "doc_id"
    )
    sampled = (
        grouped.agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(sample_hash)
        .limit(max_rows)
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    return texts.join(broadcast(materialize(sampled)), "doc_id").drop("doc_id")
