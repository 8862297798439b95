"""Enrich a DataFrame with lookup values, such as model coefficients or industry names."""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, get, lit, try_element_at

from lendwright.functions.literals import typed_literal

MAX_INLINED_CODES = 10_000


def with_lookup(
    df: DataFrame,
    key: str,
    mapping: Mapping[str, float],
    output_col: str,
    data_type: str = "double",
) -> DataFrame:
    """Add ``output_col`` by looking up ``key`` in ``mapping``; null or unmapped codes get 0.

    Up to ``MAX_INLINED_CODES`` entries are inlined as a literal; larger mappings are joined.
    """
    if len(mapping) <= MAX_INLINED_CODES:
        return df.withColumn(
            output_col, coalesce(_inline_lookup(key, mapping, data_type), lit(0))
        )
    schema = f"{key} string, {output_col} {data_type}"
    lookup_df = df.sparkSession.createDataFrame(list(mapping.items()), schema)
    base_df = df.drop(output_col)
    joined = base_df.join(lookup_df, key, "left")
    return joined.select(
        *base_df.columns, coalesce(output_col, lit(0)).alias(output_col)
    )


def _inline_lookup(key: str, mapping: Mapping[str, float], data_type: str) -> Column:
    """Look up ``key`` in literal maps bucketed by CRC32, since Spark scans a map linearly."""
    buckets: list[dict[str, float]] = [{} for _ in range(len(mapping) + 1)]
    for code, value in mapping.items():
        buckets[zlib.crc32(code.encode()) % len(buckets)][code] = value
    hash_table = typed_literal(buckets, f"array<map<string, {data_type}>>")
    return try_element_at(
        get(hash_table, expr(f"int(crc32({key}) % {len(buckets)})")), key
    )


def with_industry_name(df: DataFrame, industry_names: DataFrame) -> DataFrame:
    """Add ``industry_name`` by exact sector code; null for a sector without a name."""
    return df.join(industry_names, "naics_sector", "left")
