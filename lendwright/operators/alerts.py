"""Alerts on loans that the update feed reports as defaulted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct, when

from lendwright.functions.measures import is_defaulted
from lendwright.operators.updates import latest_update_struct
from lendwright.schemas import DEFAULTED

# Limits the number of id ranges per batch that are pushed down to the loan lookup scan.
_MAX_ID_RANGES = 200


def default_reports(valid_updates: DataFrame) -> DataFrame:
    """Return one row per loan ever reported as defaulted; on a stream, a running aggregate.

    ``updates_seen`` increases with every change to a row, so it serves as the row version. Only
    default reports need an exact count, so only their ids are kept in the deduplication state.
    """
    updates = valid_updates.select("loan_id", "update_id", "as_of_date", "status")
    reports = updates.filter(is_defaulted()).dropDuplicates(["update_id"])
    by_loan = reports.union(updates.filter(~is_defaulted())).groupBy("loan_id")
    return by_loan.agg(
        F.min(when(is_defaulted(), col("as_of_date"))).alias("first_default_date"),
        count_if(is_defaulted()).alias("default_reports"),
        (latest_update_struct("status")["status"] == DEFAULTED).alias("still_default"),
        count("*").alias("updates_seen"),
    ).filter("default_reports > 0")


def build_loan_lookup(scored_loans: DataFrame) -> DataFrame:
    """Build the loan lookup table used by alerts, sorted by ``loan_id``.

    Sorting gives each stored row group and page its own id range, which enables data skipping.
    """
    lookup = scored_loans.select(
        "loan_id", "predicted_pd", is_defaulted().alias("known")
    )
    return lookup.orderBy("loan_id")


def find_new_defaults(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return reports on loans not already defaulted in the portfolio, with their ``predicted_pd``.

    Both inputs should be materialized, with ``lookup`` built by ``build_loan_lookup``. The semi
    join comes first because, unlike the outer join, it can broadcast a small batch of reports.
    """
    reported = lookup.filter(_build_id_range_filter(reports)).join(
        reports, "loan_id", "left_semi"
    )
    return (
        reports.join(reported, "loan_id", "left")
        .filter("known IS NOT TRUE")
        .drop("known")
    )


def _build_id_range_filter(df: DataFrame) -> str:
    """Build a range predicate covering every ``loan_id`` in ``df``, selective for small batches."""
    min_id, max_id = df.agg(F.min("loan_id"), F.max("loan_id")).first()
    if min_id is None:
        return "false"
    buckets = df.groupBy(expr(f"loan_id div {(max_id - min_id) // _MAX_ID_RANGES + 1}"))
    bounds = buckets.agg(F.min("loan_id"), F.max("loan_id")).collect()
    return " OR ".join(
        f"loan_id >= {lower}L AND loan_id <= {upper}L" for _, lower, upper in bounds
    )


def latest_alerts(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Merge stored and changed alerts, keeping the latest row for each loan."""
    by_loan = stored.unionByName(changed).groupBy("loan_id")
    latest = max_by(struct(*stored.columns), "updates_seen")
    return by_loan.agg(latest.alias("alert")).select("alert.*")
