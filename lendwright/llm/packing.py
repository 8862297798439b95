"""Pack tokenized documents into training windows with sum-of-squares bin packing (Csirik et al.).

The packer counts the open windows at each fill level and assigns each document to the level that
minimizes the sum of the squared counts. This keeps a few windows open at every level, so most are
closed by an exact fit and the padding per document decreases as more documents are packed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from lendwright.llm import tasks
from lendwright.llm.arrays import lengths_to_offsets, offsets_to_row_indices, to_binary
from lendwright.llm.tokenization import ID_TYPE, encoder_for
from lendwright.operators.skew import get_shuffle_partitions
from lendwright.workers import Columns, map_partitions

WINDOW = 4096
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)
_NO_WINDOW = 1 << 30


class SumOfSquaresPacker:
    """Online bin packer for windows of ``capacity`` tokens. Pieces are never reassigned."""

    def __init__(self, capacity: int, first_window: int = 0) -> None:
        self._capacity = capacity
        self._next_window = first_window
        self._open: defaultdict[int, list[int]] = defaultdict(list)
        # Change in the sum of squares when a window leaves or enters each fill level. Empty and
        # full windows are excluded. Both are indexed from full to empty, so ties go to the fullest.
        self._leaving = np.full(capacity + 1, _NO_WINDOW, np.int32)
        self._arriving = np.ones(capacity + 1, np.int32)
        self._leaving[capacity] = self._arriving[0] = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place a piece of 1 to ``capacity`` tokens and return its window id and offset."""
        deltas = self._leaving[size:] + self._arriving[: self._capacity + 1 - size]
        level = self._capacity - size - int(deltas.argmin())
        if level:
            window_id = self._open[level].pop()
            self._recount(level)
        else:
            window_id, self._next_window = self._next_window, self._next_window + 1
        if level + size < self._capacity:
            self._open[level + size].append(window_id)
            self._recount(level + size)
        return window_id, level

    def _recount(self, level: int) -> None:
        n_open = len(self._open[level])
        self._leaving[self._capacity - level] = 1 - 2 * n_open if n_open else _NO_WINDOW
        self._arriving[self._capacity - level] = 1 + 2 * n_open


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    stream_documents: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents without truncation. Return one ``PIECE_SCHEMA`` row per piece.

    ``end_id`` is appended to each document, so null or empty text produces one token. Only
    documents longer than ``window`` are split, into full windows and a remainder. A piece holds
    ``length`` token ids from position ``start`` of its document, as little-endian unsigned 32-bit
    integers, and begins at ``offset`` in its sequence. Sequences have no gaps.

    Documents are hash-partitioned into streams of about ``stream_documents``, each packed by one
    task in a fixed order. This mixes sources, avoids skew from a hot source, and makes the result
    independent of input partitioning and task retries. Longer streams need less padding. The
    input is counted first, so it should be a materialized table.

    Duplicate rows and rows with a null id are packed like any other. Other columns are ignored,
    and empty input produces empty output.
    """
    tokenizer_file = tasks.broadcast_model_file(documents.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        @lru_cache(maxsize=1)
        def get_packer(stream: int) -> SumOfSquaresPacker:
            return SumOfSquaresPacker(window, first_window=stream << 32)

        for batch in tasks.slice_batches(batches):
            ids, bounds = encoder_for(tokenizer_file.value).encode(
                batch["text"], end_id
            )
            token_counts = np.diff(bounds)
            piece_bounds = lengths_to_offsets(-(-token_counts // window))
            doc_indices = offsets_to_row_indices(piece_bounds)
            starts = (np.arange(len(doc_indices)) - piece_bounds[doc_indices]) * window
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            pieces = zip(
                batch["stream"].take(doc_indices).to_pylist(), lengths.tolist()
            )
            sequence_ids, offsets = np.array(
                [get_packer(stream).place(size) for stream, size in pieces]
            ).T
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "sequence_id": sequence_ids,
                "offset": offsets,
                "ids": to_binary(ids, lengths_to_offsets(lengths)),
            }

    n_streams = max(-(-documents.count() // stream_documents), 1)
    doc_hash = when(isnull("doc_id"), xxhash64("text")).otherwise(xxhash64("doc_id"))
    partitioned_df = (
        documents.select(col(id_col).cast("long"), tasks.sanitize_text(text_col))
        .toDF("doc_id", "text")
        .withColumn("stream", pmod(doc_hash, lit(n_streams)).cast("int"))
        .repartitionById(min(n_streams, get_shuffle_partitions(documents)), "stream")
        .sortWithinPartitions("stream", doc_hash, "doc_id", "text")
    )
    return map_partitions(partitioned_df, pack_partition, PIECE_SCHEMA)


def padded_length(length: Column, window: int = WINDOW) -> Column:
    """Return the padded sequence length: ``length`` if it is a power of two, else ``window``."""
    return when(bit_count(length) == 1, length).otherwise(window)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate the pieces of each sequence into one training row.

    ``input_ids`` is right-padded after ``n_tokens`` ids. ``doc_ids`` and ``offsets`` give each
    piece's document and start offset, so attention and positions can be reset between documents.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    n_pad_tokens = (padded_length(col("n_tokens"), window) - col("n_tokens")).cast(
        "int"
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), n_pad_tokens)
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(token_ids, padding).alias("input_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
