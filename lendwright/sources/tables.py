"""Versioned Parquet tables that can be overwritten safely.

Each write goes to a new version folder (``loans/v000001``, ``loans/v000002``, ...) and readers use
the latest one with a ``_SUCCESS`` marker. A failed write therefore leaves the previous version
readable, partial writes are never visible, and a job can read the table that it overwrites. The
``_CURRENT`` file points external tools to the current version.

A table that a stream appends to is instead the union of its complete ``batch-`` folders.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendwright.errors import JobError, MissingInputError
from lendwright.sources import files

POINTER_FILE = "_CURRENT"
_VERSION_GLOB = "v" + "[0-9]" * 6 + "*"


def _parse_version_number(version: str) -> int:
    return int(posixpath.basename(version)[1:])


def _list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    return [
        posixpath.dirname(marker) for marker in files.glob(spark, f"{pattern}/_SUCCESS")
    ]


def _write_with_success_marker(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(folder, partitionBy=list(partition_by) or None)


def list_complete_versions(spark: SparkSession, path: str) -> list[str]:
    """List a table's complete version folders, oldest first."""
    return sorted(
        _list_complete_folders(spark, f"{path}/{_VERSION_GLOB}"),
        key=_parse_version_number,
    )


def list_expired_versions(
    spark: SparkSession, path: str, keep_versions: int
) -> list[str]:
    """List the folders, complete or not, older than the last ``keep_versions`` complete ones."""
    if keep_versions < 1:
        raise JobError("keep_versions must be at least 1")
    retained_versions = list_complete_versions(spark, path)[-keep_versions:]
    all_versions = files.glob(spark, f"{path}/{_VERSION_GLOB}")
    return [
        version
        for version in all_versions
        if retained_versions
        and _parse_version_number(version) < _parse_version_number(retained_versions[0])
    ]


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a DataFrame as the table's next version and return that version's path."""
    existing_versions = files.glob(df.sparkSession, f"{path}/{_VERSION_GLOB}")
    version_name = (
        f"v{max(map(_parse_version_number, existing_versions), default=0) + 1:06d}"
    )
    _write_with_success_marker(df, f"{path}/{version_name}", partition_by)
    files.write_text(df.sparkSession, f"{path}/{POINTER_FILE}", version_name)
    return f"{path}/{version_name}"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new version of the table at ``path`` and read it back."""
    version_path = write_version(df, path, partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(version_path)
    return stored_df.select(df.columns) if partition_by else stored_df


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if an earlier attempt already committed."""
    batch_prefix = f"{path}/batch-{batch_id:06d}"
    if not _list_complete_folders(df.sparkSession, f"{batch_prefix}-*"):
        _write_with_success_marker(df, f"{batch_prefix}-{uuid.uuid4().hex}")


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the table at ``path``, which may also be a plain Parquet file or folder."""
    reader = spark.read.schema(schema) if schema else spark.read
    if not files.glob(spark, f"{path}/{{{_VERSION_GLOB},batch-*}}") and files.exists(
        spark, path
    ):
        return reader.parquet(path)
    if folders := list_complete_versions(spark, path)[-1:] or _list_complete_folders(
        spark, f"{path}/batch-*"
    ):
        return reader.parquet(*folders)
    raise MissingInputError(f"there is no finished table at {path}")


class RollingWriter:
    """Writes successive versions of a table, such as from a stream, and deletes the old ones.

    It deletes only versions that it wrote itself, and retains the last ``keep`` for active readers.
    """

    def __init__(self, path: str, keep: int = 3) -> None:
        self._path = path
        self._keep = keep
        self._written: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Write a new version, delete expired versions and read the new one back."""
        spark = df.sparkSession
        self._written.append(write_version(df, self._path))
        while len(self._written) > self._keep:
            files.delete_folder(spark, self._written.pop(0))
        return spark.read.schema(df.schema).parquet(self._written[-1])
