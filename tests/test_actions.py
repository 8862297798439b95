"""Tests for bounded collects, scoped caching and concurrent steps."""

import threading
from functools import partial

import pytest

from lendwright.actions import cached, collect_bounded, run_concurrently
from lendwright.errors import JobError


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(JobError, match="more than 3 things"):
        collect_bounded(spark.range(4), "things", limit=3)


def test_cached_unpersists_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk


def test_concurrent_steps_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def run_step(name):
        sc.setLocalProperty("test.step", name)
        barrier.wait(timeout=30)
        return sc.getLocalProperty("test.caller"), sc.getLocalProperty("test.step")

    sc.setLocalProperty("test.caller", "main")
    results = run_concurrently(
        spark, partial(run_step, "first"), partial(run_step, "second")
    )
    assert results == [("main", "first"), ("main", "second")]


def test_step_exception_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
