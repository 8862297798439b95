"""A merge-on-read table that accepts small batches of changes without a full rewrite for each.

Changes are stored alongside the current version and merged at read time. Once they are large
enough relative to the table, they are compacted into a new version, so the amortized cost of a
batch scales with the size of the batch rather than the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendwright.errors import MissingInputError
from lendwright.sources import files
from lendwright.sources.tables import (
    RollingWriter,
    list_complete_versions,
    write_version,
)

COMPACTION_RATIO_THRESHOLD = 0.5
COMPACTION_BATCH_THRESHOLD = 500


class MergedTable:
    """A merge-on-read table that supports one writer at a time.

    ``merge_fn(base_df, changes_df)`` must be idempotent and independent of how the changes are
    batched. That makes a batch safe to replay after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._path = path
        self._apply = merge_fn
        self._writer = RollingWriter(path)

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create the table from ``df`` if it does not exist, and return whether it was created."""
        is_absent = not list_complete_versions(self._spark, self._path)
        if is_absent:
            self._writer.write(df)
        return is_absent

    def read(self) -> DataFrame:
        """Read the current version with all pending changes applied."""
        version_path = self._version()
        base_df = self._spark.read.parquet(version_path)
        pending_paths = list_complete_versions(self._spark, _changes_path(version_path))
        return (
            self._apply(base_df, self._spark.read.parquet(*pending_paths))
            if pending_paths
            else base_df
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Write a small batch of changes, and compact the table if a threshold is reached."""
        version_path = self._version()
        write_version(changes_df, _changes_path(version_path))
        change_bytes = files.size_in_bytes(self._spark, _changes_path(version_path))
        base_bytes = files.size_in_bytes(self._spark, version_path) - change_bytes
        batch_count = len(
            list_complete_versions(self._spark, _changes_path(version_path))
        )
        if (
            change_bytes >= COMPACTION_RATIO_THRESHOLD * base_bytes
            or batch_count >= COMPACTION_BATCH_THRESHOLD
        ):
            self._writer.write(self.read())

    def rewrite(self, changes_df: DataFrame) -> DataFrame:
        """Merge a large batch directly into a new version and return that version."""
        return self._writer.write(self._apply(self.read(), changes_df))

    def _version(self) -> str:
        versions = list_complete_versions(self._spark, self._path)
        if not versions:
            raise MissingInputError(f"there is no finished table at {self._path}")
        return versions[-1]


def _changes_path(version_path: str) -> str:
    """Return a version's changes folder. The leading underscore hides it from plain reads."""
    return f"{version_path}/_changes"
