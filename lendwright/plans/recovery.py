"""Reprocess records rejected by a load or a merge, without a full reload."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from lendwright.errors import MissingInputError
from lendwright.functions.dates import parse_any_date
from lendwright.operators import cleaning
from lendwright.plans import outputs
from lendwright.plans.outputs import Outputs
from lendwright.plans.progress import running
from lendwright.plans.updates import updated_loans_table
from lendwright.schemas import LOAN_VALUE_COLUMNS
from lendwright.sources.scratch import materialize
from lendwright.sources.tables import list_complete_versions


def replay_rejected_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Reprocess quarantined records with free-form date parsing and upsert those that are now valid.

    Covers both the load quarantine and the updates rejected by a merge, whichever are present.
    Returns each record with its outcome and the resulting stored values for its loan. Only records
    that are still invalid remain quarantined. The target tables are merged first, so an interrupted
    replay is safe to retry and the operation is idempotent.
    """
    out = Outputs(spark, output_dir)
    replay_handlers = {
        outputs.QUARANTINE: _replay_records,
        outputs.UNUSABLE_UPDATES: _replay_updates,
    }
    reports = []
    for table_name, handler in replay_handlers.items():
        if list_complete_versions(spark, out.table(table_name)):
            quarantined = out.read(table_name)
            retried = cleaning.standardize(quarantined, parse_any_date)
            retried = materialize(
                retried.withColumn("new_reason", cleaning.rejection_reason())
            )
            reports.append(handler(out, retried))
            if not retried.filter("new_reason IS DISTINCT FROM reason").isEmpty():
                with_new_reason = retried.withColumn("reason", col("new_reason"))
                out.store(
                    table_name,
                    with_new_reason.filter(~cleaning.is_usable()).select(
                        quarantined.columns
                    ),
                )
    if not reports:
        raise MissingInputError(f"no records have been set aside in {output_dir}")
    return reduce(DataFrame.union, reports)


def _replay_records(out: Outputs, retried: DataFrame) -> DataFrame:
    loans_before = loans_after = out.read(outputs.LOANS)
    recovered = retried.filter(cleaning.is_usable()).select(loans_before.columns)
    if not recovered.isEmpty():
        with running(out, "ingest"):
            unchanged = loans_before.join(recovered, "loan_id", "left_anti")
            loans_after = out.store(outputs.LOANS, recovered.unionByName(unchanged))
    return _classify_replay_outcomes(
        retried, loans_before, loans_after, "raw_loans", "loan_id", lit(False)
    )


def _replay_updates(out: Outputs, retried: DataFrame) -> DataFrame:
    table = updated_loans_table(out)
    loans_before = loans_after = table.read()
    recovered = retried.filter(cleaning.is_usable())
    if not recovered.isEmpty():
        loans_after = table.rewrite(
            recovered.select("loan_id", *LOAN_VALUE_COLUMNS, "update_id", "as_of_date")
        )
    is_superseded = expr("stored.last_update_id != update_id")
    return _classify_replay_outcomes(
        retried, loans_before, loans_after, "loan_updates", "update_id", is_superseded
    )


def _classify_replay_outcomes(
    retried: DataFrame,
    loans_before: DataFrame,
    loans_after: DataFrame,
    source: str,
    record_id: str,
    is_superseded: Column,
) -> DataFrame:
    """Return each replayed record's outcome and the stored values for its loan.

    Semi joins run first because they can broadcast the few IDs and avoid shuffling the loan tables.
    """
    loan_ids = retried.select("loan_id").distinct()
    existing = loans_before.join(loan_ids, "loan_id", "left_semi").selectExpr(
        "loan_id", "true AS was_known"
    )
    stored = loans_after.join(loan_ids, "loan_id", "left_semi").selectExpr(
        "loan_id", "struct(*) AS stored"
    )
    merge_outcome = when(is_superseded, "superseded").when(col("was_known"), "replaced")
    joined = retried.join(existing, "loan_id", "left").join(stored, "loan_id", "left")
    return joined.select(
        lit(source).alias("source"),
        col(record_id).alias("record_id"),
        "loan_id",
        coalesce("new_reason", merge_outcome.otherwise("inserted")).alias("outcome"),
        col("stored.approval_date").alias("stored_approval_date"),
        col("stored.loan_amount").alias("stored_amount"),
        col("stored.status").alias("stored_status"),
    )
