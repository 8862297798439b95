"""Read raw loan files (UTF-8 CSV with a header) as strings, without schema inference."""

from __future__ import annotations

import csv
import io
import logging
import posixpath
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, from_csv, get, when

from lendwright.errors import MissingInputError, require_columns
from lendwright.functions.literals import typed_literal
from lendwright.functions.text import null_if_missing
from lendwright.schemas import RAW_EXTRA_COLUMNS, RAW_VALUE_COLUMNS
from lendwright.sources import files
from lendwright.sources.csv_records import Records, read_records
from lendwright.sources.exports import CSV_DIALECT

log = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("source_file", "record_number")
# Generated ids are file_number * IDS_PER_FILE + record_number.
IDS_PER_FILE = 10**12
_MAX_HEADER_BYTES = 1 << 16
_HEADER_READER_THREADS = 16


class _Layout(NamedTuple):
    """A file's lowercased column names and its line terminator."""

    names: tuple[str, ...]
    line_end: str


def read_loan_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``loan_id`` and the eight loan columns from a CSV file, folder tree or glob."""
    return read_loan_records(spark, path).rows.select("loan_id", *RAW_VALUE_COLUMNS)


def read_loan_records(spark: SparkSession, path: str, new_ids: bool = False) -> Records:
    """Read ``LINEAGE_COLUMNS``, ``loan_id`` and all known raw columns from CSV files.

    ``path`` may be a file, folder tree or glob. Each file is parsed with its own header and line
    terminator, and large files are split across tasks. Columns are matched by name, ignoring order
    and case; unknown columns are dropped. Missing-value markers become null and all other text is
    unchanged. ``source_file`` is relative to the input folder.

    Source ids are used if every file has a ``loan_id`` column, unless ``new_ids`` is set.
    Otherwise ids are generated in order of ``source_file`` and then ``record_number``. Generated
    ids do not depend on the folder's location or on how the input is partitioned.
    """
    layouts = _read_layouts(
        spark, files.list_data_files(spark, path), RAW_VALUE_COLUMNS
    )
    if not layouts:
        raise MissingInputError(f"there is no loan file at {path}")
    has_loan_id = ["loan_id" in layout.names for layout in layouts.values()]
    if any(has_loan_id) and not all(has_loan_id):
        log.warning(
            "only some files at %s have a loan_id, so all records get new ones", path
        )
    common_prefix = posixpath.commonprefix(
        [files.qualify_path(spark, path) + "/", *layouts]
    )
    return _parse_files(
        spark,
        layouts,
        common_prefix[: common_prefix.rfind("/") + 1],
        all(has_loan_id) and not new_ids,
    )


def read_landed_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame | None:
    """Read the given loan files, which must have ``loan_id``; return None if all are empty."""
    layouts = _read_layouts(spark, paths, ("loan_id", *RAW_VALUE_COLUMNS))
    return _parse_files(spark, layouts, "", keyed=True).rows if layouts else None


def _read_layouts(
    spark: SparkSession, paths: Iterable[str], required_columns: tuple[str, ...]
) -> dict[str, _Layout]:
    """Read each non-empty file's layout in path order and check for the required columns."""
    paths = sorted(paths)
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        results = zip(paths, pool.map(partial(_read_layout, spark), paths))
        layouts = {path: layout for path, layout in results if layout}
    for path, layout in layouts.items():
        require_columns(layout.names, required_columns, f"the loan file {path}")
    return layouts


def _read_layout(spark: SparkSession, path: str) -> _Layout | None:
    head = files.read_head(spark, path, _MAX_HEADER_BYTES).decode(
        "utf-8-sig", "replace"
    )
    header_match = re.search(
        r'((?:(?<![^,\r\n])"(?:[^"]|"")*"|[^\r\n])+)(\r(?!\n))?', head
    )
    if not header_match:
        return None
    names = next(csv.reader(io.StringIO(header_match[1], newline="")))
    return _Layout(tuple(name.lower() for name in names), header_match[2] or "\n")


def _parse_files(
    spark: SparkSession, layouts: dict[str, _Layout], root: str, keyed: bool
) -> Records:
    file_numbers = {path: number for number, path in enumerate(layouts)}
    record_sets = [
        read_records(
            spark,
            {p: n for p, n in file_numbers.items() if layouts[p].line_end == line_end},
            line_end,
        )
        for line_end in sorted({layout.line_end for layout in layouts.values()})
    ]
    headers = list(dict.fromkeys(layout.names for layout in layouts.values()))
    header_numbers = [headers.index(layout.names) for layout in layouts.values()]
    header_number = get(typed_literal(header_numbers, "array<int>"), "file")

    # Name schema fields by position, since header names may be blank or duplicated.
    parsed_columns = {}
    for number, names in enumerate(headers):
        schema = ", ".join(f"field_{position} string" for position in range(len(names)))
        fields = from_csv("record", schema, {**CSV_DIALECT, "lineSep": "\n"})
        parsed_columns[f"layout_{number}"] = when(header_number == number, fields)

    def resolve_column(name: str) -> Column:
        positions = [
            (n, names.index(name)) for n, names in enumerate(headers) if name in names
        ]
        return coalesce(
            *(f"layout_{n}.field_{position}" for n, position in positions),
            expr("string(NULL)"),
        )

    raw_columns = (*RAW_VALUE_COLUMNS, *RAW_EXTRA_COLUMNS)
    source_files = typed_literal(
        [path.removeprefix(root) for path in layouts], "array<string>"
    )
    generated_id = col("file") * IDS_PER_FILE + col("record_number")
    parsed_df = reduce(
        DataFrame.union, (records.rows for records in record_sets)
    ).withColumns(parsed_columns)
    raw_df = parsed_df.select(
        get(source_files, "file").alias("source_file"),
        "record_number",
        (resolve_column("loan_id").cast("bigint") if keyed else generated_id).alias(
            "loan_id"
        ),
        *(resolve_column(name).alias(name) for name in raw_columns),
    )
    loans_df = raw_df.withColumns({name: null_if_missing(name) for name in raw_columns})
    return Records(loans_df, sum(records.count for records in record_sets))
