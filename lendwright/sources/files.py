"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def _walk_files(spark: SparkSession, pattern: str) -> Iterator[tuple[str, JavaObject]]:
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    unvisited = list(file_system.globStatus(hadoop_path) or ())
    while unvisited:
        status = unvisited.pop()
        path = status.getPath().toString()
        if posixpath.basename(path).startswith(("_", ".")):
            continue
        if status.isDirectory():
            unvisited += file_system.listStatus(status.getPath())
        else:
            yield path, status


def list_data_files(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list the files at a path or glob, skipping those Spark treats as hidden."""
    return [path for path, _ in _walk_files(spark, pattern)]


def fingerprint(spark: SparkSession, pattern: str) -> str | None:
    """Hash the data files' paths, sizes and modification times; return None if there are none."""
    listing = _walk_files(spark, pattern)
    file_metadata = sorted(
        (path, status.getLen(), status.getModificationTime())
        for path, status in listing
    )
    return (
        hashlib.sha256(repr(file_metadata).encode()).hexdigest()
        if file_metadata
        else None
    )


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or below a path or glob, or 0 if there are none."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def read_head(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to ``length`` bytes from the start of a file, decompressing by file extension."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = _get_hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        file_system.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    return read_head(spark, path, size_in_bytes(spark, path)).decode()


def make_staging_path(path: str) -> str:
    """Return a unique hidden path next to ``path`` for staging a write before publishing it."""
    folder, name = posixpath.split(path)
    return posixpath.join(folder, f"_draft-{uuid.uuid4().hex}-{name}")


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file to its final path, so that readers never see a partial write."""
    file_system, target_path = _get_fs_and_path(spark, path)
    rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    _get_hadoop_class(spark, "fs.FileUtil").rename(
        file_system, _get_fs_and_path(spark, staging_path)[1], target_path, options
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    staging_path = make_staging_path(path)
    file_system, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created in this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def delete_folder_at_exit(spark: SparkSession, path: str) -> None:
    """Like ``delete_folder``, but deferred until the application exits."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
