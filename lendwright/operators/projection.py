"""Add derived columns without evaluating them twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown for downstream filters on them.

    Catalyst pushes a filter below a projection by copying the projected expression into it, which
    would parse each value twice. It does not push down filters on a generator's output.
    """
    names = ", ".join(columns)
    computed = df.withColumns(columns)
    return computed.selectExpr(f"* EXCEPT ({names})", f"inline(array(struct({names})))")
