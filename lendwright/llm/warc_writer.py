"""Write web pages to Zstandard-compressed WARC files with payload deduplication."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    sha1,
    struct,
    substring,
    when,
)

from lendwright.llm import tasks
from lendwright.llm.warc_reader import BLANK_LINE, SUFFIX
from lendwright.llm.zstd_frames import build_dictionary_frame
from lendwright.operators.joins import skew_safe_join
from lendwright.sources.scratch import materialize
from lendwright.workers import Columns, map_partitions

# Record count and payload prefix length for dictionary training. These affect only file size.
_SAMPLE_RECORDS, _SAMPLE_BYTES = 500, 8192
_DICTIONARY_BYTES = 1 << 16
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def write_warc(
    pages_df: DataFrame, output_dir: str, min_revisit_bytes: int = 1000, level: int = 3
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory.

    Returns one row per file: ``archive`` and ``n_records``. Each non-empty partition is one file.

    The payload is the full HTML in UTF-8, or empty if null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the highest ID is a *response* and lower IDs are *revisits* that
    refer to it. All other pages are responses, including duplicates of that ID and null IDs. The
    record ID replaces a missing URL. Other columns are ignored, and empty input writes no files.
    """
    output_dir = tasks.create_output_folder(pages_df.sparkSession, output_dir)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_df = pages_df.select(
        "page_id", "url", payload, sha1(payload), length(payload)
    ).toDF("page_id", "url", "payload", "digest", "size")
    dictionary = _train_dictionary(hashed_df, date)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        archive = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
        count = 0
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        )
        with tasks.published_file(archive) as stream:
            if dictionary:
                stream.write(build_dictionary_frame(dictionary))
            for batch in tasks.slice_batches(chain([first_batch], batches), "payload"):
                for page in batch.to_pylist():
                    stream.write(compressor.compress(_serialize_record(page, date)))
                count += batch.num_rows
        yield {"archive": [archive], "n_records": [count]}

    warc_df = _deduplicate_payloads(hashed_df, min_revisit_bytes)
    return materialize(
        map_partitions(warc_df, write_partition, "archive string, n_records long")
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page ID from a column of record IDs generated by ``write_warc``."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _deduplicate_payloads(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original_id`` and ``original_url``, and set the payload of each revisit to null."""
    by_digest = pages_df.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    max_id_page = F.max(struct("page_id", "url")).alias("last")
    id_ranges_df = by_digest.agg(F.min("page_id").alias("first"), max_id_page)
    originals_df = id_ranges_df.filter("first < last.page_id").selectExpr(
        "digest", "last.page_id AS original_id", "last.url AS original_url"
    )
    joined_df = skew_safe_join(
        pages_df, materialize(originals_df), "digest", "page_id", "left"
    )
    is_revisit = (col("page_id") < col("original_id")).eqNullSafe(True)
    return joined_df.withColumn("payload", when(~is_revisit, col("payload")))


def _train_dictionary(pages_df: DataFrame, date: str) -> bytes:
    """Train a compression dictionary, or return empty bytes if there are too few samples."""
    truncated_df = pages_df.withColumn(
        "payload", substring("payload", 1, _SAMPLE_BYTES)
    )
    samples = [
        _serialize_record(row.asDict(), date)
        for row in truncated_df.take(_SAMPLE_RECORDS)
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialize_record(page: dict[str, Any], date: str) -> bytes:
    def build_id_and_uri(page_id: int | None, url: str | None) -> tuple[str, str]:
        urn = f"urn:page:{'' if page_id is None else page_id}:{page['digest']}"
        return f"<{urn}>", quote(url or urn, safe=_URI_SAFE_CHARACTERS)

    is_revisit = page["payload"] is None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (page["size"], page["payload"] or b"")
    )
    record_id, target_uri = build_id_and_uri(page["page_id"], page["url"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        original_id, original_uri = build_id_and_uri(
            page["original_id"], page["original_url"]
        )
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
