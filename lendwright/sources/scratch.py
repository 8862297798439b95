"""Temporary storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendwright.errors import JobError
from lendwright.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise JobError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendwright-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/lendwright-{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in the shared folder and read it back.

    The table survives executor loss, and every later action sees the same rows. Its size is
    also known to the query planner, so a join broadcasts it if it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise. It is deleted when the
    application exits.
    """
    spark = frame.sparkSession
    scratch_path = make_scratch_path(spark, "scratch")
    frame.write.parquet(scratch_path)
    files.delete_folder_at_exit(spark, scratch_path)
    return spark.read.schema(frame.schema).parquet(scratch_path)


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path in the shared folder and delete it when the context exits."""
    scratch_path = make_scratch_path(spark, label)
    try:
        yield scratch_path
    finally:
        files.delete_folder(spark, scratch_path)


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up when the context exits, for long-running streams."""
    with working_folder(frame.sparkSession, "scratch") as scratch_path:
        frame.write.parquet(scratch_path)
        yield frame.sparkSession.read.schema(frame.schema).parquet(scratch_path)
