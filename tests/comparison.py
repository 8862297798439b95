"""Compare job output with reference results computed by DuckDB on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "loan_book",
    "raw_loans",
    "loan_updates",
    "applications",
    "model_files",
    "industry_names",
    "scorecard_filters",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the portfolio tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float summation error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        _assert_close(
            name, *(table[name].drop_null().to_numpy() for table in (actual, expected))
        )


def _assert_close(name: str, actual: np.ndarray, expected: np.ndarray) -> None:
    mismatches = ~np.isclose(actual, expected, rtol=1e-9, atol=1e-9)
    # In a column rounded to cents, float error can round a few half-cent values the other way.
    is_rounded_to_cents = np.allclose(
        expected * 100, np.rint(expected * 100), rtol=1e-13, atol=1e-6
    )
    off_by_one_cent = np.isclose(np.abs(actual - expected), 0.01, rtol=0, atol=1e-6)
    if is_rounded_to_cents and off_by_one_cent.sum() <= max(1, len(expected) // 100):
        mismatches &= ~off_by_one_cent
    assert not mismatches.any(), (
        name,
        actual[mismatches][:5],
        expected[mismatches][:5],
    )
