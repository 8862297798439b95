"""Helpers for memory-bounded text processing and file I/O inside Spark tasks."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendwright.errors import JobError, MissingInputError
from lendwright.sources import files
from lendwright.workers import Columns, ship_library

# Vectorized processing uses tens of bytes of memory per byte of input text.
SLICE_BYTES = 1 << 21


def broadcast_model_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file to the executors. Its size is independent of the corpus."""
    if not os.path.isfile(path):
        raise MissingInputError(f"there is no tokenizer file at {path}")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices of at most ``max_bytes``, excluding each slice's first text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying ``slice_by_bytes`` to ``column``."""
    return (batch[rows] for batch in batches for rows in slice_by_bytes(batch[column]))


def with_text_metrics(
    df: DataFrame, text_col: str, metrics_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns ``metrics_fn`` computes for each text, replacing any with the same name.

    Only the text column is sent to the Python workers, and no shuffle is required.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_text_metrics(texts: pa.Array) -> pa.Array:
        results = [dict(metrics_fn(texts[rows])) for rows in slice_by_bytes(texts)]
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a downstream filter.
    metrics = compute_text_metrics.asNondeterministic()(sanitize_text(text_col))
    temp_col = unique_column_name(df)
    metric_cols = {name: col(temp_col)[name] for name in spark_schema.names}
    return df.withColumn(temp_col, metrics).withColumns(metric_cols).drop(temp_col)


def filter_by_text(
    df: DataFrame,
    text_col: str,
    add_metrics: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter rows by a ``condition`` on the metrics that ``add_metrics`` computes from ``text``.

    Only the input columns are returned. They are nested in a struct during filtering, so their
    names cannot collide with the metric columns.
    """
    nested_df = df.select(struct("*").alias("original"), col(text_col).alias("text"))
    return add_metrics(nested_df).where(condition).select("original.*")


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a task output folder and return its fully qualified path. Fail if it exists."""
    if files.exists(spark, folder):
        raise JobError(f"{folder} exists already; name a new folder")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for reading from inside a task."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def published_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a staging file from inside a task and move it to ``address`` on success.

    A failed attempt leaves at most a hidden staging file, and a retry overwrites the output.
    """
    file_system, path = _resolve_filesystem(address)
    staging_path = files.make_staging_path(path)
    file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(
        staging_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(staging_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if not urlsplit(address).scheme:
        return fs.LocalFileSystem(), address
    return fs.FileSystem.from_uri(
        quote(address.replace("s3a://", "s3://", 1), safe=":/@")
    )
