"""Tests for reading and writing WARC files. All pages, URLs and corrupt records are synthetic."""

import hashlib
import io
import random
import struct
import tracemalloc

import pytest
import zstandard
from pyspark.sql.functions import spark_partition_id

from lendwright.errors import JobError, MissingInputError
from lendwright.llm.warc_reader import parse_record, read_warc
from lendwright.llm.warc_writer import extract_page_id, write_warc
from lendwright.llm.zstd_frames import ArchiveError, plan_splits, read_frames
from lendwright.operators import joins
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string, digest int"


def make_warc_record(block=b"hello", version="WARC/1.1", **overrides):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([version, *lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_skippable_frame(variant, content):
    return struct.pack("<II", 0x184D2A50 + variant, len(content)) + content


def read_frames_from_bytes(content, max_bytes=1 << 24):
    return list(read_frames(io.BytesIO(content), max_bytes))


@pytest.fixture(scope="module")
def dictionary():
    return zstandard.train_dictionary(
        4096, [make_warc_record(generate_text(60, n).encode()) for n in range(200)]
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = (
        ["é" * 500] * 40
        + ["x" * 999] * 2
        + EDGE_CASE_TEXTS
        + ["\r\n\r\nWARC/1.1\r\n\r\n"]
    )
    texts += [generate_text(50, n) for n in range(60)] + [generate_text(400_000, 1)]
    urls = [
        None,
        "https://shop.example/a b\r\nWARC-Type: forged",
        "https://shop.example/é",
    ]
    rows = [(n - 5, urls[n % 3], text, 7) for n, text in enumerate(texts)]
    output_dir = str(tmp_path / "my archives")
    files = write_warc(
        make_df(spark, rows, PAGES_SCHEMA).repartition(3), output_dir
    ).collect()
    assert sum(file.n_records for file in files) == len(rows)
    assert all(
        path.read_bytes()[:4] == b"\x5d\x2a\x4d\x18"
        for path in tmp_path.glob("*/*.zst")
    )

    id_columns = {
        "page_id": extract_page_id("record_id"),
        "refers_to": extract_page_id("refers_to"),
    }
    records = (
        read_warc(spark, output_dir)
        .withColumns(id_columns)
        .orderBy("page_id")
        .collect()
    )
    for record, (page_id, _, html, _) in zip(records, rows, strict=True):
        payload = (html or "").encode()
        is_revisit = page_id < 34
        assert (record.page_id, record.http_status, record.error) == (
            page_id,
            200,
            None,
        )
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        expected = ("revisit", 34, None) if is_revisit else ("response", None, payload)
        assert (record.record_type, record.refers_to, record.payload) == expected


def test_archives_pages_with_duplicate_or_null_ids(spark, tmp_path):
    rows = [(page_id, None, "x" * 1000, None) for page_id in (1, 1, 2, 2, None)]
    write_warc(make_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "out"))
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_type", extract_page_id("record_id")
    )
    expected = [("response", 2)] * 2 + [("response", None)] + [("revisit", 1)] * 2
    assert sorted(map(tuple, records_df.collect()), key=str) == expected


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    pages_df = make_df(spark, [], PAGES_SCHEMA)
    output_dir = str(tmp_path / "out")
    with pytest.raises(MissingInputError):
        read_warc(spark, output_dir)
    assert (
        write_warc(pages_df, output_dir).count()
        == read_warc(spark, output_dir).count()
        == 0
    )
    with pytest.raises(JobError, match="exists already"):
        write_warc(pages_df, output_dir)


@pytest.mark.parametrize("pack_dictionary", [bytes, zstandard.compress])
def test_frames_are_decoded_with_leading_dictionary(dictionary, pack_dictionary):
    records = [
        make_warc_record(),
        make_warc_record(b"\0" * 400_000),
        make_warc_record(generate_text(90_000, 2).encode()),
    ]
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    body = make_skippable_frame(3, b"extension").join(map(compressor.compress, records))
    content = make_skippable_frame(13, pack_dictionary(dictionary.as_bytes())) + body
    frames = read_frames_from_bytes(content)
    assert [frame.content for frame in frames] == records
    compressed_frames = [content[frame.offset :][: frame.size] for frame in frames]
    assert compressed_frames == [compressor.compress(record) for record in records]
    assert all(
        "cannot be decoded" in frame.error for frame in read_frames_from_bytes(body)
    )


def test_frame_errors_are_reported_without_losing_readable_frames():
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
        make_warc_record()
    )
    corrupt_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    assert [
        bool(frame.error)
        for frame in read_frames_from_bytes(valid_frame + corrupt_frame + valid_frame)
    ] == [0, 1, 0]
    assert "more than 10 bytes" in read_frames_from_bytes(valid_frame, 10)[0].error
    assert (
        "holds no dictionary"
        in read_frames_from_bytes(make_skippable_frame(13, b"other") + valid_frame)[
            0
        ].error
    )
    for length in range(1, len(valid_frame)):
        complete, truncated = read_frames_from_bytes(valid_frame + valid_frame[:length])
        assert (
            complete.content == make_warc_record() and "unreadable" in truncated.error
        )


@pytest.mark.parametrize(
    "content, complaint",
    [
        (make_warc_record(version="WARC/9"), "version"),
        (
            make_warc_record(WARC_Record_ID=None, WARC_Date=None),
            "lacks warc-record-id, warc-date",
        ),
        (make_warc_record(WARC_Date="yesterday"), "not a date"),
        (make_warc_record(WARC_Type="resource\r\nno colon"), "malformed"),
        (make_warc_record(Content_Length=4), "Content-Length"),
        (make_warc_record(Content_Length="-5"), "Content-Length"),
        (make_warc_record()[:-1], "Content-Length"),
        (make_warc_record() * 2, "Content-Length"),
        (
            make_warc_record(WARC_Block_Digest="sha256:" + "0" * 64),
            "does not match the content",
        ),
        (
            make_warc_record(WARC_Payload_Digest="sha1:" + "A" * 32),
            "does not match the content",
        ),
        (make_warc_record(WARC_Payload_Digest="sha1:?"), "not a digest"),
    ],
)
def test_invalid_record_raises_descriptive_error(content, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(content)


def test_headers_support_line_folding_and_are_case_insensitive():
    digest = "SHA-1:" + hashlib.sha1(b"hello").hexdigest().upper()
    parsed = parse_record(
        make_warc_record(version="WARC/1.0", NOTE="a\r\n\tb", warc_block_digest=digest)
    )
    assert (dict(parsed["headers"])["note"], parsed["payload"]) == ("a b", b"hello")


def test_invalid_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    frames = [
        zstandard.compress(record)
        for record in (
            make_warc_record(),
            make_warc_record(Content_Length=9),
            make_warc_record(),
        )
    ]
    (tmp_path / "mixed.warc.zst").write_bytes(b"".join(frames))
    (tmp_path / "empty.warc.zst").touch()
    rows = read_warc(spark, str(tmp_path), strict=False).collect()
    assert [(row.payload, bool(row.error)) for row in rows] == [
        (b"hello", False),
        (None, True),
        (b"hello", False),
    ]
    with pytest.raises(Exception, match=f"mixed.warc.zst at byte {len(frames[0])}"):
        read_warc(spark, str(tmp_path)).collect()


def make_concatenated_archives(dictionary):
    """Concatenate three archives: one without a dictionary and two with different dictionaries."""
    samples = [
        make_warc_record(generate_text(60, n).upper().encode()) for n in range(200)
    ]
    random_bytes = random.Random(0).randbytes(150_000)
    # Random bytes are incompressible, so the nested frame is stored verbatim in the file.
    nested_frame = zstandard.compress(make_warc_record(b"inside a payload"))
    content = zstandard.compress(
        make_warc_record(random_bytes + nested_frame + random_bytes[::-1])
    )
    assert nested_frame in content
    for zstd_dict in (dictionary, zstandard.train_dictionary(2048, samples)):
        compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
        content += make_skippable_frame(
            13, zstd_dict.as_bytes()
        ) + make_skippable_frame(3, b"extension")
        content += b"".join(
            compressor.compress(make_warc_record(generate_text(80, n).encode()))
            for n in range(20)
        )
    return content


@pytest.mark.parametrize("split_bytes", [1, 700, 200_000, 1 << 30])
def test_split_reads_match_full_read_for_valid_and_corrupt_files(
    dictionary, split_bytes
):
    archive = make_concatenated_archives(dictionary)
    rng = random.Random(1)
    variants = [archive, b"", make_skippable_frame(13, b"other") + archive]
    for offset in [*range(12), *rng.sample(range(300_000, len(archive)), 100)]:
        variants += [
            archive[:offset],
            archive[:offset] + rng.randbytes(1) + archive[offset + 1 :],
        ]
    for content in variants:
        stream = io.BytesIO(content)
        splits = list(plan_splits(stream, split_bytes))
        frames = [
            frame for split in splits for frame in read_frames(stream, 1 << 24, split)
        ]
        assert frames == read_frames_from_bytes(content)


def test_large_archive_is_split_across_partitions(spark, tmp_path, dictionary):
    (tmp_path / "large.warc.zst").write_bytes(make_concatenated_archives(dictionary))
    expected = read_warc(spark, str(tmp_path)).collect()
    split_df = read_warc(spark, str(tmp_path), split_bytes=1500)
    assert len(expected) == 41 and split_df.orderBy("offset").collect() == expected
    assert split_df.select(spark_partition_id()).distinct().count() >= 6


def test_oversized_frames_are_skipped_without_loading_into_memory():
    random_bytes = random.Random(0).randbytes(8 << 20)
    valid_frame = zstandard.compress(make_warc_record())
    content = (
        zstandard.compress(make_warc_record(random_bytes))
        + make_skippable_frame(3, random_bytes)
        + valid_frame
    )
    tracemalloc.start()
    try:
        oversized, last = read_frames_from_bytes(content, max_bytes=1000)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        "more than 1,000 bytes" in oversized.error
        and last.content == make_warc_record()
    )
    assert peak_bytes < 1 << 20
