"""Jobs that run each corpus operator on a directory of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id,
embedding). Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lendwright.errors import MissingInputError
from lendwright.llm.chat import render_perspectives
from lendwright.llm.labels import is_held_out
from lendwright.llm.lexicon_learning import fit_lexicon
from lendwright.llm.minhash import MinHash
from lendwright.llm.near_duplicates import near_duplicate_groups
from lendwright.llm.packing import pack_documents
from lendwright.llm.repetition import with_repetition_verdicts
from lendwright.llm.rule_ensemble import fit_rule_ensemble, with_quality
from lendwright.llm.segmentation import sample_segmentations
from lendwright.llm.token_store import read_token_store, write_token_store
from lendwright.llm.top_k import quantize, top_inner_products
from lendwright.llm.toxicity import with_toxicity
from lendwright.llm.warc_reader import read_warc
from lendwright.llm.warc_writer import extract_page_id, write_warc
from lendwright.operators.skew import repartition_if_needed
from lendwright.sources import files
from lendwright.sources.scratch import make_scratch_path
from lendwright.sources.tables import read_table


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record metadata."""
    warc_dir = output_dir or _make_temp_path(spark, "warc")
    write_warc(_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a masked training example from each participant's perspective."""
    return render_perspectives(_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the training split and score every document."""
    documents = _table(spark, data_dir, "documents")
    lexicon = fit_lexicon(documents, _table(spark, data_dir, "labels"))
    scored_df = with_toxicity(repartition_if_needed(documents, "doc_id"), lexicon)
    held_out = is_held_out().alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted", "n_matches")


def token_store_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back their offsets, lengths and checksums."""
    store_dir = output_dir or _make_temp_path(spark, "tokens")
    documents = _table(spark, data_dir, "documents")
    write_token_store(
        documents, store_dir, tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    tokens_df = read_token_store(spark, store_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    metrics_df = with_repetition_verdicts(
        repartition_if_needed(_table(spark, data_dir, "documents"), "doc_id")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    repeat_cols = ("covered_fraction", "longest_repeat", "n_maximal_repeats")
    return metrics_df.select("doc_id", *count_cols, "base_failed", "kept", *repeat_cols)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per piece."""
    return packing_index(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector id, return the top five other vectors by quantized inner product."""
    embeddings = _table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, 5, exclude_own_id=True
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (three-word shingles, similarity >= 0.85)."""
    documents = repartition_if_needed(_table(spark, data_dir, "documents"), "doc_id")
    return near_duplicate_groups(
        documents, MinHash(shingle_words=3, threshold=0.85)
    ).drop("n_rows")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality rule ensemble on the training split and score every document."""
    documents = _table(spark, data_dir, "documents")
    model = fit_rule_ensemble(documents, _table(spark, data_dir, "labels"))
    scored_df = with_quality(repartition_if_needed(documents, "doc_id"), model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with inclusion scores."""
    documents = repartition_if_needed(_table(spark, data_dir, "documents"), "doc_id")
    return sample_segmentations(documents, tokenizer_path("piece_bpe_32k.model"))


def packing_index(documents: DataFrame) -> DataFrame:
    """Pack the documents and return each piece's metadata and a checksum of its token ids."""
    pieces = pack_documents(documents, tokenizer_path("word_bpe_49k.json"), end_id=2)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def _make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a new shared scratch path whose parent directory is deleted on application exit."""
    parent_dir = make_scratch_path(spark, label)
    files.make_folder(spark, parent_dir)
    files.delete_folder_at_exit(spark, parent_dir)
    return f"{parent_dir}/{label}"
