"""Read Zstandard-compressed web archives into one validated row per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendwright.errors import MissingInputError
from lendwright.llm import tasks
from lendwright.llm.zstd_frames import (
    ArchiveError,
    Frame,
    Split,
    plan_splits,
    read_frames,
)
from lendwright.sources import files
from lendwright.sources.scratch import materialize
from lendwright.workers import Columns, map_partitions

SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "archive string, offset long, frame_bytes long, record_type string, record_id string,"
    " target_uri string, refers_to string, headers map<string, string>, http_status int,"
    " payload binary, payload_bytes long, payload_digest string, error string"
)
BLANK_LINE = b"\r\n\r\n"
_SPLIT_SCHEMA = (
    "archive string, split struct<start: long, end: long, dictionary_at: long>"
)
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_LENGTH_PATTERN = re.compile(r"\d{1,18}", re.ASCII)
_STATUS_PATTERN = re.compile(r"HTTP/\S+ +(\d{3})\b", re.ASCII)


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 29,
    split_bytes: int = 32 << 20,
) -> DataFrame:
    """Recursively read all ``*.warc.zst`` files at a path into ``RECORD_SCHEMA`` rows.

    Files are divided at frame boundaries into splits of about ``split_bytes``; the split size does
    not affect the output. Each task streams its split one frame at a time, and only split offsets
    are shuffled. ``offset`` and ``frame_bytes`` locate a record's frame, as in a WARC index.

    A record is invalid if its frame is corrupt, too large or contains extra data, or if its version
    line, a mandatory field, its length or a digest is wrong. In ``strict`` mode, an invalid record
    fails the job with the file and offset. Otherwise its row has only the location and ``error``.

    ``payload`` is the raw HTTP body, or the whole block for non-HTTP records. It is null for
    revisits, where ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the referenced
    payload if the headers provide them. Missing fields are null, records are not deduplicated, and
    empty files or a directory without archives produce no rows.
    """
    if not files.glob(spark, path):
        raise MissingInputError(f"there are no archives at {path}")
    columns = StructType.fromDDL(RECORD_SCHEMA).names

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            with _open(row["archive"]) as stream:
                for frame in read_frames(
                    stream, max_record_bytes, Split(**row["split"])
                ):
                    records.append(_frame_to_row(row["archive"], frame, strict))
                    buffered_bytes += len(frame.content or frame.error or "")
                    if buffered_bytes >= tasks.SLICE_BYTES:
                        yield {
                            name: [record.get(name) for record in records]
                            for name in columns
                        }
                        records, buffered_bytes = [], 0
        yield {name: [record.get(name) for record in records] for name in columns}

    splits_df = _plan_archive_splits(spark, path, split_bytes)
    partitioned_df = splits_df.repartitionByRange(
        max(splits_df.count(), 1), "archive", "split"
    )
    return map_partitions(partitioned_df, read_partition, RECORD_SCHEMA)


def parse_record(content: bytes) -> dict[str, Any]:
    """Validate one uncompressed record and return its columns."""
    header, separator, body = content.partition(BLANK_LINE)
    version, fields, malformed = _parse_header(header)
    if version not in _VERSIONS:
        raise ArchiveError(f"unknown version line {version[:40]!r}")
    if malformed or not separator:
        raise ArchiveError("the header is malformed")
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"the header lacks {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise ArchiveError("WARC-Date is not a date")
    if _parse_content_length(fields) != len(body) - len(
        BLANK_LINE
    ) or not body.endswith(BLANK_LINE):
        raise ArchiveError("Content-Length does not match the rest of the frame")
    block = body[: -len(BLANK_LINE)]
    _verify_digest(fields, "warc-block-digest", block)

    status, http_fields, payload = None, {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
        first_line, http_fields, _ = _parse_header(http_header)
        status = _STATUS_PATTERN.match(first_line)
    if fields["warc-type"] == "revisit":
        algorithm, declared_digest = _parse_digest(fields, "warc-payload-digest")
        payload = None
        size = _parse_content_length(http_fields)
        digest = declared_digest.hex() if algorithm == "sha1" else None
    else:
        # The digest of a chunked or truncated payload may not correspond to the stored bytes.
        if "transfer-encoding" not in http_fields and "warc-truncated" not in fields:
            _verify_digest(fields, "warc-payload-digest", payload)
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "headers": list(fields.items()),
        "http_status": status and int(status[1]),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _plan_archive_splits(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Plan and materialize the splits of all archives. Spark gives each large file its own task."""

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for archive in (
            archive for batch in batches for archive in batch["path"].to_pylist()
        ):
            with _open(archive) as stream:
                splits = [split._asdict() for split in plan_splits(stream, split_bytes)]
            yield {"archive": [archive] * len(splits), "split": splits}

    options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": "true"}
    paths_df = (
        spark.read.format("binaryFile").options(**options).load(path).select("path")
    )
    return materialize(map_partitions(paths_df, plan_partition, _SPLIT_SCHEMA))


def _open(archive: str) -> io.BufferedReader:
    return io.BufferedReader(tasks.open_file(archive), 1 << 20)


def _frame_to_row(archive: str, frame: Frame, strict: bool) -> dict[str, Any]:
    location = {"archive": archive, "offset": frame.offset, "frame_bytes": frame.size}
    try:
        if frame.error:
            raise ArchiveError(frame.error)
        return location | parse_record(frame.content)
    except ArchiveError as error:
        if strict:
            raise ArchiveError(f"{archive} at byte {frame.offset}: {error}") from error
        return location | {"error": str(error)}


def _parse_header(header: bytes) -> tuple[str, dict[str, str], bool]:
    """Return the first line, the fields by lowercase name, and whether any line is malformed."""
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    fields, malformed = {}, False
    for line in lines:
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
        malformed |= not (name and colon)
    return first_line, fields, malformed


def _parse_content_length(fields: dict[str, str]) -> int | None:
    length_match = _LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
    return length_match and int(length_match[0])


def _parse_digest(fields: dict[str, str], name: str) -> tuple[str | None, bytes]:
    """Parse a hex or Base32 digest field into its algorithm (None if unsupported) and bytes."""
    algorithm, _, value = fields.get(name, "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None, b""
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise ArchiveError(f"{name} is not a digest") from error


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    algorithm, declared_digest = _parse_digest(fields, name)
    if algorithm and hashlib.new(algorithm, content).digest() != declared_digest:
        raise ArchiveError(f"{name} does not match the content")
