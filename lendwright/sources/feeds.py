"""Streaming file sources that read a landing folder with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lendwright.schemas import APPLICATIONS, LOAN_UPDATES

# Cap the micro-batch size so that a failure while processing a backlog loses little work.
FILES_PER_BATCH = 10_000


def landing_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader for a landing folder, including subfolders moved into it."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        recursiveFileLookup="true", maxFilesPerTrigger=FILES_PER_BATCH
    )


def stream_file_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream each new file's ``path`` without reading it, up to ``FILES_PER_BATCH`` per batch."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        landing_reader(spark, schema)
        .format("binaryFile")
        .load(landing_dir)
        .select("path")
    )


def stream_applications(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream loan applications from Parquet files in the landing folder."""
    return landing_reader(spark, APPLICATIONS).parquet(landing_dir)


def stream_loan_updates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream loan updates from Parquet files in the landing folder."""
    return landing_reader(spark, LOAN_UPDATES).parquet(landing_dir)
