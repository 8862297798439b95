"""Store a tokenized corpus as one token id array with Elias-Fano encoded document boundaries.

The array is split across shard files in ascending document id order. Each shard contains:

    token ids     little-endian, 2 bytes each if the vocabulary fits, otherwise 4
    boundaries    Elias-Fano: each document's start offset in the shard, plus the final end offset
    document ids  Elias-Fano
    footer        byte lengths of the three sections, token id width, index CRC-32, magic bytes

A Parquet manifest in the same folder records each shard's global offsets. It is written last, so
a store without a manifest is incomplete. Boundaries take about 13 bits per document instead of 64.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, isnotnull, lit, sequence
from pyspark.sql.window import Window

from lendwright.errors import JobError, MissingInputError
from lendwright.llm import tasks
from lendwright.llm.arrays import lengths_to_offsets, to_binary
from lendwright.llm.elias_fano import BLOCK_SIZE, EliasFano
from lendwright.llm.tokenization import ID_TYPE, encoder_for
from lendwright.operators.skew import get_shuffle_partitions
from lendwright.sources import files
from lendwright.workers import Columns, map_partitions

DOCUMENT_SCHEMA = "doc_id long, position long, start long, n_tokens long, ids binary"
_SHARD_SCHEMA = "shard int, n_documents long, n_tokens long, boundary_bytes long"
_FOOTER = struct.Struct("<QIIBI4s")
_MAGIC = b"EFT1"
# Bin size, in documents, for the equi-join that maps positions to shards.
_LOOKUP_RANGE = 1 << 14


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, write a token store to a new folder and return its manifest.

    ``end_id`` is appended to every document, so null or empty text is stored as that id alone.
    Rows with duplicate integer ids are all kept, ordered by text. Rows with a null id cannot be
    ordered and are dropped. Other columns are ignored. Empty input produces a store with no shards.

    Documents are range partitioned and sorted once, and each non-empty partition becomes a shard.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = tasks.broadcast_model_file(spark, tokenizer_path)
    max_token_id = max(encoder_for(tokenizer_broadcast.value).largest_id(), end_id)
    storage_dtype = np.dtype("<u2") if max_token_id < 1 << 16 else ID_TYPE
    folder = tasks.create_output_folder(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        doc_ids = []
        lengths = []
        with tasks.published_file(_shard_path(folder, shard_id)) as stream:
            for batch in tasks.slice_batches(chain([first_batch], batches)):
                token_ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                    batch["text"], end_id
                )
                stream.write(token_ids.astype(storage_dtype))
                doc_ids.append(batch["doc_id"].to_numpy().copy())
                lengths.append(np.diff(offsets))
            offsets = lengths_to_offsets(np.concatenate(lengths))
            boundary_bytes = _write_index(
                stream, offsets, np.concatenate(doc_ids), storage_dtype
            )
        yield {
            "shard": [shard_id],
            "n_documents": [len(offsets) - 1],
            "n_tokens": offsets[-1:],
            "boundary_bytes": [boundary_bytes],
        }

    sorted_df = (
        documents.select(col(id_col).cast("long"), tasks.sanitize_text(text_col))
        .toDF("doc_id", "text")
        .filter(isnotnull("doc_id"))
        .repartitionByRange(get_shuffle_partitions(documents), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    cumulative_window = Window.orderBy("shard")
    offset_cols = {
        "first_position": F.sum("n_documents").over(cumulative_window)
        - col("n_documents"),
        "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
    }
    shards_df = map_partitions(sorted_df, write_shard, _SHARD_SCHEMA)
    shards_df.withColumns(offset_cols).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its sizes and its global document and token offsets."""
    if not files.glob(spark, f"{folder}/manifest/*.parquet"):
        raise MissingInputError(f"there is no finished token store at {folder}")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a token store into a DataFrame with ``DOCUMENT_SCHEMA``.

    ``position`` is the zero-based document index and ``start`` is its global token offset. ``ids``
    holds its token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    manifest_df = read_manifest(spark, folder)
    ranges_df = manifest_df.withColumns({"begin": lit(0), "end": col("n_documents")})
    return _read_ranges(
        ranges_df.repartitionById(max(manifest_df.count(), 1), "shard"), folder
    )


def read_documents_at(positions_df: DataFrame, folder: str) -> DataFrame:
    """Read the documents listed in the ``position`` column, in the ``read_token_store`` format.

    Only the requested documents' token ids are read, which suits shuffled or sampled epochs.
    Duplicate positions produce duplicate rows; null and out-of-range positions are ignored.
    """
    manifest_df = read_manifest(positions_df.sparkSession, folder)
    first = col("first_position")
    last = expr("first_position + n_documents - 1")
    shard_bins = sequence(floor(first / _LOOKUP_RANGE), floor(last / _LOOKUP_RANGE))
    ranges_df = (
        positions_df.select(
            "position", floor(col("position") / _LOOKUP_RANGE).alias("range")
        )
        .join(manifest_df.withColumn("range", explode(shard_bins)), "range")
        .filter(col("position").between(first, last))
        .withColumns(
            {"begin": col("position") - first, "end": col("position") - first + 1}
        )
    )
    return _read_ranges(ranges_df.sortWithinPartitions("position"), folder)


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06d}.tokens"


def _write_index(
    stream: pa.NativeFile,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    storage_dtype: np.dtype,
) -> int:
    """Append the index and footer to a shard and return the byte size of its boundaries."""
    encoded_offsets, encoded_doc_ids = (
        EliasFano.encode(values).to_bytes() for values in (offsets, doc_ids)
    )
    sizes = (
        int(offsets[-1]) * storage_dtype.itemsize,
        len(encoded_offsets),
        len(encoded_doc_ids),
    )
    index = encoded_offsets + encoded_doc_ids
    stream.write(
        index + _FOOTER.pack(*sizes, storage_dtype.itemsize, zlib.crc32(index), _MAGIC)
    )
    return len(encoded_offsets)


class ShardReader:
    """Random-access reader for the documents in an open shard file."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        corruption_error = JobError(f"the token shard {name} is damaged")
        if (body_bytes := file.size() - _FOOTER.size) < 0:
            raise corruption_error
        *sizes, width, checksum, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, body_bytes)
        )
        if magic != _MAGIC or sum(sizes) != body_bytes:
            raise corruption_error
        token_bytes, boundary_bytes, _ = sizes
        index = file.read_at(body_bytes - token_bytes, token_bytes)
        if zlib.crc32(index) != checksum:
            raise corruption_error
        self._file, self._width = file, width
        self.boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self.doc_ids = EliasFano.from_bytes(index[boundary_bytes:])

    def read(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and shard-relative offsets of the documents in ``[begin, end)``."""
        offsets = self.boundaries.select(begin, end + 1)
        start_byte, end_byte = (int(offsets[i]) * self._width for i in (0, -1))
        return (
            np.frombuffer(
                self._file.read_at(end_byte - start_byte, start_byte),
                f"<u{self._width}",
            ),
            offsets,
        )


def _read_ranges(ranges_df: DataFrame, folder: str) -> DataFrame:
    """Read the documents in ``[begin, end)`` from each manifest row's shard."""
    folder = files.qualify_path(ranges_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, doc_ranges in groupby(rows, itemgetter("shard")):
            with tasks.open_file(path := _shard_path(folder, shard_id)) as file:
                reader = ShardReader(file, path)
                for doc_range in doc_ranges:
                    yield from _iter_document_batches(reader, doc_range)

    return map_partitions(ranges_df, read_partition, DOCUMENT_SCHEMA)


def _iter_document_batches(
    reader: ShardReader, doc_range: dict[str, int]
) -> Iterator[Columns]:
    for begin in range(doc_range["begin"], doc_range["end"], BLOCK_SIZE):
        end = min(begin + BLOCK_SIZE, doc_range["end"])
        token_ids, offsets = reader.read(begin, end)
        yield {
            "doc_id": reader.doc_ids.select(begin, end),
            "position": doc_range["first_position"] + np.arange(begin, end),
            "start": doc_range["first_token"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary(token_ids.astype(ID_TYPE), offsets - offsets[0]),
        }
