"""Read CSV files into numbered records in parallel, with support for multiline quoted fields.

Spark's CSV source must read a multiline file in one task, since a split cannot know whether it
starts inside quotes. This module uses Spark's splittable text source instead. The first pass
computes each split's ending quote state and record count for both possible starting states.
Chaining these small summaries resolves each split's actual starting state and first record number.
The second pass reassembles multiline records within each split. Only records that span a split
boundary are shuffled, to merge their fragments, and no text is collected to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    lit,
    rtrim,
    sort_array,
    struct,
)

from lendwright.errors import JobError
from lendwright.workers import Columns, map_partitions

# A quote opens a quoted field only at the start of the field. Elsewhere it is a literal character.
_QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_TEXT_PATTERN = r'(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED_TEXT_PATTERN}")?{_UNQUOTED_TEXT_PATTERN},)*"{_QUOTED_TEXT_PATTERN}'
# Match a line that ends inside quotes, given that it starts outside (0) or inside (1) quotes.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_UNCLOSED_QUOTE_PATTERN}$",
    rf'^{_QUOTED_TEXT_PATTERN}(?:"{_UNQUOTED_TEXT_PATTERN},{_UNCLOSED_QUOTE_PATTERN})?$',
)

_SPLIT_SUMMARY_SCHEMA = "path string, start long, ends_inside array<boolean>, records array<long>, leading_bytes long"
_FRAGMENT_SCHEMA = "file int, record_number long, start long, record string"
# A record larger than this is assumed to be caused by an unclosed quote.
MAX_RECORD_BYTES = 256 << 20

Split = tuple[str, int]


class _SplitStart(NamedTuple):
    """Parser state at the start of a split: file number, quote state and preceding record count.

    ``shared`` lists the numbers of the records (at most two) that span the split's boundaries.
    """

    file: int
    inside: bool
    records_before: int
    shared: list[int]


class Records(NamedTuple):
    """A DataFrame with one row per CSV record, and its row count."""

    rows: DataFrame
    count: int


def read_records(
    spark: SparkSession, numbers: Mapping[str, int], line_end: str
) -> Records:
    """Read CSV files into unordered rows of ``file``, ``record_number`` and raw ``record`` text.

    ``numbers`` maps each path to its file number. Records are numbered from 1 after each file's
    header, and empty lines are skipped. The line terminator ``line_end`` is stripped from each
    record. It is either CR or LF, where LF also covers CRLF.
    """
    lines_df = _read_lines(spark, list(numbers), line_end)
    # Safe to collect: one row per split, and the driver already holds the list of splits.
    summaries = sorted(
        map_partitions(lines_df, _summarize_splits, _SPLIT_SUMMARY_SCHEMA).collect()
    )
    split_starts, record_count = _resolve_split_starts(
        summaries, {_normalize_path(path): number for path, number in numbers.items()}
    )
    split_starts_bc = spark.sparkContext.broadcast(split_starts)

    records_df = _extract_fragments(
        lines_df, split_starts_bc, line_end, shared=False
    ).drop("start")
    if split_offsets := {
        start for (_, start), split_start in split_starts.items() if split_start.shared
    }:
        fragments_df = _extract_fragments(
            lines_df.filter(lines_df.start.isin(split_offsets)),
            split_starts_bc,
            line_end,
            shared=True,
        )
        sorted_fragments = sort_array(collect_list(struct("start", "record")))["record"]
        record = rtrim(array_join(sorted_fragments, line_end), lit("\r"))
        records_df = records_df.union(
            fragments_df.groupBy("file", "record_number").agg(record)
        )
    return Records(records_df, record_count)


def _read_lines(spark: SparkSession, paths: list[str], line_end: str) -> DataFrame:
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    lines_df = spark.read.text(escaped_paths, lineSep=line_end).selectExpr(
        "_metadata.file_path AS path", "_metadata.file_block_start AS start", "value"
    )
    # Split size depends on the available cores. Plan the scan only once so that both passes see
    # the same splits, even if executors are added or removed in between.
    java_df = lines_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(java_df.toJavaRDD(), java_df.schema()),
        spark,
    )


def _normalize_path(path: str) -> str:
    """Strip the slashes after the URI scheme, since their number can vary for the same path."""
    return re.sub(r"^([\w+.-]+:)/+", r"\1", path)


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Group a partition's lines by split, pairing each split with its chunks of lines."""

    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[key]).run_ends.to_pylist()
                for key in ("path", "start")
            ]
            for begin, end in pairwise(sorted({0}.union(*run_ends))):
                split = batch["path"][begin].as_py(), batch["start"][begin].as_py()
                yield split, batch["value"][begin:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _quote_states(lines: pa.Array) -> np.ndarray:
    """Return whether each line, and the text after the last line, starts inside quotes.

    Row 0 assumes that the first line starts outside quotes, and row 1 that it starts inside.
    """
    opens_quote, stays_quoted = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    # Each line either resets the quote state to a fixed value, preserves it or toggles it.
    last_reset = np.maximum.accumulate(
        np.append(True, opens_quote == stays_quoted) * np.arange(len(lines) + 1)
    )
    toggle_parity = np.logical_xor.accumulate(
        np.append(False, opens_quote & ~stays_quoted)
    )
    reset_states = np.stack(
        [np.append(in_quotes, opens_quote) for in_quotes in (False, True)]
    )
    return reset_states[:, last_reset] ^ toggle_parity ^ toggle_parity[last_reset]


def _has_text(lines: pa.Array) -> np.ndarray:
    is_blank = pc.or_(pc.equal(lines, ""), pc.equal(lines, "\r"))
    return ~is_blank.to_numpy(zero_copy_only=False)


def _count_continuation_lines(in_quotes: np.ndarray) -> int:
    """Count the lines before the first one that starts outside quotes."""
    return int(np.argmin(np.append(in_quotes[:-1], False)))


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for (path, start), chunks in _iter_splits(batches):
        in_quotes = np.array([False, True])
        record_counts = np.zeros(2, np.int64)
        leading_bytes, in_leading_fragment = 0, True
        for lines in chunks:
            states = _quote_states(lines)[in_quotes.astype(int)]
            record_counts += (~states[:, :-1] & _has_text(lines)).sum(axis=1)
            leading_bytes += (
                lines[: _count_continuation_lines(states[1])].nbytes
                if in_leading_fragment
                else 0
            )
            in_quotes = states[:, -1]
            in_leading_fragment = in_leading_fragment and states[1].all()
        yield {
            "path": [path],
            "start": [start],
            "ends_inside": [in_quotes.tolist()],
            "records": [record_counts.tolist()],
            "leading_bytes": [leading_bytes],
        }


def _resolve_split_starts(
    summaries: list[Row], numbers: Mapping[str, int]
) -> tuple[dict[Split, _SplitStart], int]:
    """Return each split's starting state and the total record count, excluding headers."""
    split_starts, total_records = {}, 0
    for path, file_summaries in groupby(summaries, itemgetter("path")):
        file_number = numbers[_normalize_path(unquote(path))]
        in_quotes = False
        record_count = 0
        split_start, continuation_bytes = None, 0
        for summary in file_summaries:
            if in_quotes:
                split_start.shared.append(record_count - 1)
                if (
                    continuation_bytes := continuation_bytes + summary.leading_bytes
                ) > MAX_RECORD_BYTES:
                    location = f"before byte {summary.start:,} of {path}"
                    raise JobError(f"a quote {location} seems never to be closed")
            split_start = _SplitStart(
                file_number,
                in_quotes,
                record_count,
                [record_count - 1] if in_quotes else [],
            )
            split_starts[path, summary.start] = split_start
            if records_started := summary.records[in_quotes]:
                record_count = record_count + records_started
                continuation_bytes = 0
            in_quotes = summary.ends_inside[in_quotes]
        total_records += max(record_count - 1, 0)
    return split_starts, total_records


def _extract_fragments(
    lines_df: DataFrame,
    split_starts_bc: Broadcast[dict[Split, _SplitStart]],
    line_end: str,
    shared: bool,
) -> DataFrame:
    """Return fragments of records that span splits if ``shared``, else the single-split records."""

    def reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (path, start), chunks in _iter_splits(batches):
            split_start = split_starts_bc.value[path, start]
            for record_numbers, record_lines in _group_lines_by_record(
                chunks, split_start
            ):
                mask = (record_numbers > 0) & (
                    np.isin(record_numbers, split_start.shared) == shared
                )
                texts = pc.binary_join(record_lines, line_end).filter(mask)
                yield {
                    "file": np.full(len(texts), split_start.file, np.int32),
                    "record_number": record_numbers[mask],
                    "start": np.full(len(texts), start),
                    "record": texts if shared else pc.ascii_rtrim(texts, "\r"),
                }

    return map_partitions(lines_df, reassemble_records, _FRAGMENT_SCHEMA)


def _group_lines_by_record(
    chunks: Iterator[pa.Array], split_start: _SplitStart
) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """Yield a split's record numbers (0 for the header) and each record's lines in that split."""
    in_quotes = split_start.inside
    first_record_number = split_start.records_before - split_start.inside
    pending_lines = pa.array([], pa.string())
    for lines in chunks:
        states = _quote_states(lines)[int(in_quotes)]
        in_quotes = states[-1]
        line_mask = states[:-1] | _has_text(lines)
        offsets = np.union1d(
            0, np.flatnonzero(~states[:-1][line_mask]) + len(pending_lines)
        )
        lines = pa.concat_arrays([pending_lines, lines.filter(line_mask)])
        yield first_record_number + np.arange(
            len(offsets) - 1
        ), pa.ListArray.from_arrays(offsets, lines)
        first_record_number = first_record_number + len(offsets) - 1
        pending_lines = lines[int(offsets[-1]) :]
    if len(pending_lines):
        yield np.array([first_record_number]), pa.ListArray.from_arrays(
            [0, len(pending_lines)], pending_lines
        )
