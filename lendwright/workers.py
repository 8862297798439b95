"""Run the library's array code inside Spark tasks."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendwright.sources import files
from lendwright.sources.scratch import make_scratch_path

Columns = Mapping[str, np.ndarray | pa.Array | list]

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it came from ``--py-files``."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = make_scratch_path(spark, "code") + ".zip"
        files.write_bytes(spark, path, buffer.getvalue())
        files.delete_folder_at_exit(spark, path)
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, for a function that yields mappings of column name to values."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)
