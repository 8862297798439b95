"""Single-file CSV and JSON exports for reporting tools."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from lendwright.sources import files

# RFC 4180 quoting that preserves values. By default Spark escapes with backslashes, trims values
# and drops NUL characters inside quotes.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    report_df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    places: int | None = None,
) -> None:
    """Write a report as a single CSV file with a header, overwriting any previous export.

    A single task writes the file, so use this for aggregates and never for loan-level tables.
    ``places`` formats doubles with that many decimals, avoiding scientific notation (``1.9E9``).
    """
    spark = report_df.sparkSession
    output_df = report_df.coalesce(1).sortWithinPartitions(*order_by)
    if places is not None:
        output_df = output_df.selectExpr(
            *(_format_fixed_point(*column, places) for column in report_df.dtypes)
        )
    staging_path = files.make_staging_path(path)
    try:
        output_df.write.options(**CSV_DIALECT).csv(staging_path)
        (part_file,) = files.glob(spark, f"{staging_path}/part-*")
        files.publish(spark, part_file, path)
    finally:
        files.delete_folder(spark, staging_path)


def _format_fixed_point(name: str, data_type: str, places: int) -> str:
    """Build SQL that selects a column by quoted name, formatting doubles to ``places`` decimals."""
    quoted_name = "`" + name.replace("`", "``") + "`"
    if data_type != "double":
        return quoted_name
    return f"replace(format_number({quoted_name}, {places}), ',') AS {quoted_name}"


def export_json(spark: SparkSession, document: Mapping[str, Any], path: str) -> None:
    """Write a JSON object with full float precision, overwriting any previous export."""
    files.write_text(
        spark, path, json.dumps(document, indent=4, allow_nan=False) + "\n"
    )
