"""Pipeline from raw documents to packed training sequences: classify, filter, deduplicate, pack.

Each stage takes the session, the previous stage's output and the corpus table directory. Filter
stages preserve their input columns, regardless of name or content. Every stage processes texts
without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwright.llm.near_duplicates import drop_near_duplicates
from lendwright.llm.queries import packing_index
from lendwright.llm.repetition import drop_repetitive
from lendwright.llm.rule_ensemble import drop_low_quality, fit_rule_ensemble
from lendwright.operators.skew import repartition_if_needed
from lendwright.sources.scratch import materialize
from lendwright.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a rule ensemble trained on the labels in ``sf_dir``.

    Rows are classified independently, so duplicates get the same result. Null text counts as empty.
    """
    training_dfs = (
        read_table(spark, f"{sf_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return drop_low_quality(
        repartition_if_needed(docs, "doc_id"), fit_rule_ensemble(*training_dfs)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is repetitive or too short, including null and empty text."""
    return drop_repetitive(repartition_if_needed(docs, "doc_id"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster with at least 80% five-word shingle similarity.

    One row is kept per id. Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(repartition_if_needed(docs, "doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. Null or empty text yields only an end token."""
    return packing_index(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
