"""Helpers for running Spark actions safely: bounded collects, scoped caches and parallel writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from lendwright.errors import JobError

MAX_COLLECTED_ROWS = 200_000


def collect_bounded(
    frame: DataFrame, label: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small result, raising above ``limit`` rows to avoid driver OOM or truncation."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise JobError(
            f"more than {limit:,} {label}; check the input for corrupt codes"
        )
    return rows


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for an iterative fit. Lineage is kept, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Running small exports sequentially would underutilize the cluster. If a step fails, its
    exception is raised after the other steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        # Wrap each step separately so its thread gets a copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
