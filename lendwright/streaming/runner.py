"""Shared helpers for starting streaming queries consistently across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendwright.errors import JobError
from lendwright.plans.outputs import Outputs
from lendwright.sources.tables import RollingWriter, list_complete_versions

# Per-loan or per-application state outgrows the heap, so store it in RocksDB. Changelog
# checkpointing uploads only each micro-batch's changes to the checkpoint.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def query_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session configs. Queries started in the block keep their own copy."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for per-loan or per-application state, unless another store is configured."""
    missing_settings = {
        key: value
        for key, value in ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    return query_settings(spark, missing_settings)


def _start(
    writer: DataStreamWriter, outputs: Outputs, table: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=outputs.checkpoint(table))


def start_append_stream(
    df: DataFrame, outputs: Outputs, table: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a table. The file sink's metadata log ensures exactly-once writes."""
    if list_complete_versions(outputs.spark, outputs.table(table)):
        raise JobError(
            f"a batch job owns {outputs.table(table)}; stream to another output folder"
        )
    writer = df.writeStream.format("parquet").option("path", outputs.table(table))
    return _start(writer, outputs, table, interval)


def for_each_batch_with_id(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], object],
    outputs: Outputs,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Update a table with ``process_batch``. A batch and its ID may be replayed after a crash."""
    return _start(
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        outputs,
        table,
        interval,
    )


def for_each_batch(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame], object],
    outputs: Outputs,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Like ``for_each_batch_with_id``, for an idempotent ``process_batch`` that needs no ID."""
    return for_each_batch_with_id(
        df,
        output_mode,
        lambda batch_df, _: process_batch(batch_df),
        outputs,
        table,
        interval,
    )


def start_report_stream(
    totals_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    outputs: Outputs,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Overwrite a table after each micro-batch with a report on a small running aggregate."""
    writer = RollingWriter(outputs.table(table))
    return for_each_batch(
        totals_df,
        "complete",
        lambda batch_df: writer.write(build_report(batch_df)),
        outputs,
        table,
        interval,
    )
