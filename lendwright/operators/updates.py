"""Upsert updated loan records into the loan book.

A loan's latest record is the one with the greatest ``as_of_date``, then the greatest ``update_id``,
so arrival order and duplicate deliveries do not affect the result. Every operator first reduces the
feed with a partial aggregation, so a loan with many updates does not cause task skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.window import Window

from lendwright.functions.dates import quarter_end
from lendwright.modeling.model import DefaultModel
from lendwright.operators.cleaning import clean_loans, get_date_parser
from lendwright.operators.scoring import with_scores
from lendwright.operators.totals import loan_totals, roll_up
from lendwright.schemas import LOAN_VALUE_COLUMNS, SEGMENT_KEYS

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_RISK_COLUMNS = ("loan_amount", "term_months", *SEGMENT_KEYS, "status")


def usable_updates(updates: DataFrame, free_form_dates: bool = False) -> DataFrame:
    """Clean the update feed and drop invalid records, using the same rules as loan ingestion."""
    return clean_loans(
        updates, ["update_id", "as_of_date"], get_date_parser(free_form_dates)
    )


def latest_update_struct(*value_cols: str) -> Column:
    """Return an aggregate giving a struct of the latest update's date, id and ``value_cols``."""
    return F.max(struct("as_of_date", "update_id", *value_cols))


def get_latest_updates(
    usable: DataFrame,
    value_cols: Sequence[str] = LOAN_VALUE_COLUMNS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the latest update's date, id and ``value_cols`` for each loan and ``per`` group."""
    latest = usable.groupBy("loan_id", *per).agg(
        latest_update_struct(*value_cols).alias("latest")
    )
    return latest.select("loan_id", *per, "latest.*")


def with_tracking_columns(book: DataFrame) -> DataFrame:
    """Initialize the change-tracking columns that ``apply_updates`` maintains.

    ``book_values`` stores an updated loan's original values, so ``change_type`` is always relative
    to the original loan book, regardless of how many merges have run.
    """
    return book.select(
        "loan_id",
        *LOAN_VALUE_COLUMNS,
        expr("bigint(NULL) AS last_update_id"),
        expr("date(NULL) AS as_of_date"),
        lit(UNCHANGED).alias("change_type"),
        when(lit(False), struct(*LOAN_VALUE_COLUMNS)).alias("book_values"),
    )


def apply_updates(tracked: DataFrame, usable: DataFrame) -> DataFrame:
    """Upsert updates into a tracked loan table, ignoring any older than the existing record.

    The merge is idempotent and gives the same result however the updates are batched. ``usable``
    should be materialized: when its ids are few enough to broadcast, only the matching loans are
    shuffled.
    """
    ids = usable.select("loan_id").distinct()
    # Identical filters let the semi and anti joins reuse one shuffle when ids can't be broadcast.
    loans, ids = (df.filter("loan_id IS NOT NULL") for df in (tracked, ids))
    upserted = _get_latest_records(loans.join(ids, "loan_id", "left_semi"), usable)
    return loans.join(ids, "loan_id", "left_anti").unionByName(upserted)


def _get_latest_records(tracked: DataFrame, usable: DataFrame) -> DataFrame:
    """Return the latest record for each loan in either input, with its tracking columns."""
    values = struct(*LOAN_VALUE_COLUMNS)

    def build_record(id_col: str) -> Column:
        return struct(
            "as_of_date", col(id_col).alias("update_id"), values.alias("loan")
        )

    original = when(col("change_type") == UNCHANGED, values).otherwise(
        col("book_values")
    )
    target = tracked.select(
        "loan_id",
        build_record("last_update_id").alias("held"),
        original.alias("book_values"),
    )
    source = usable.groupBy("loan_id").agg(
        F.max(build_record("update_id")).alias("offered")
    )
    # Null dates sort first in struct comparisons, so any update supersedes the original record.
    merged = target.join(source, "loan_id", "full").withColumn(
        "won", greatest("held", "offered")
    )
    changed = col("won.loan") != col("book_values")
    change_type = (
        when(isnull("book_values"), INSERTED)
        .when(changed, UPDATED)
        .otherwise(UNCHANGED)
    )
    return merged.select(
        "loan_id",
        "won.loan.*",
        col("won.update_id").alias("last_update_id"),
        "won.as_of_date",
        change_type.alias("change_type"),
        when(changed, col("book_values")).alias("book_values"),
    )


def segment_movements(
    book: DataFrame, usable: DataFrame, model: DefaultModel
) -> DataFrame:
    """Compute segment totals by whether records are current ``before`` and ``after`` the updates.

    Rolling up the rows with either flag gives that snapshot's segment totals. Both come from one
    scan of the loan book, and nothing is subtracted, so a segment that loses its loans is left
    with no floating-point residue.
    """
    latest = get_latest_updates(usable, _RISK_COLUMNS)
    old = book.select("loan_id", struct(*_RISK_COLUMNS).alias("old"))
    new = latest.select("loan_id", struct(*_RISK_COLUMNS).alias("new"))
    records = old.join(new, "loan_id", "full").selectExpr(
        "stack(2, old, true, new IS NULL, new, false, true) AS (loan, before, after)"
    )
    loans = records.filter("loan IS NOT NULL").select("loan.*", "before", "after")
    return loan_totals(with_scores(loans, model), *SEGMENT_KEYS, "before", "after")


def build_status_history(book: DataFrame, usable: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history for each updated loan.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. Updates are reduced to one row per
    loan and day, so window partition size is bounded by the number of days.
    """
    daily = usable.groupBy("loan_id", "as_of_date").agg(
        max_by("status", "update_id").alias("status")
    )
    initial_statuses = book.selectExpr("loan_id", "status AS book_status")
    previous_status = lag("status").over(
        Window.partitionBy("loan_id").orderBy("as_of_date")
    )
    joined = daily.join(initial_statuses, "loan_id", "left").withColumn(
        "earlier", previous_status
    )

    # A loan's first update also emits the interval for its original status in the loan book.
    from_book = "if(earlier IS NULL, book_status, NULL), date(NULL)"
    from_update = "nullif(status, coalesce(earlier, book_status)), as_of_date"
    interval_starts = joined.selectExpr(
        "loan_id", f"stack(2, {from_book}, {from_update}) AS (status, valid_from)"
    ).filter("status IS NOT NULL")

    window = Window.partitionBy("loan_id").orderBy(asc_nulls_first("valid_from"))
    return interval_starts.select(
        "loan_id",
        row_number().over(window).alias("spell"),
        "status",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count status transitions per quarter, and how many of them are still current.

    ``from_status`` is null for the first record of a newly inserted loan.
    """
    previous_status = lag("status").over(
        Window.partitionBy("loan_id").orderBy("valid_from")
    )
    transitions = history.withColumn("from_status", previous_status).filter(
        "valid_from IS NOT NULL"
    )
    quarter = quarter_end("valid_from").alias("quarter_end")
    return transitions.groupBy(
        quarter, "from_status", col("status").alias("to_status")
    ).agg(
        count("*").alias("transitions"),
        count_if(isnull("valid_to")).alias("still_standing"),
    )


def quarter_end_totals(
    book: DataFrame,
    updates: DataFrame,
    model: DefaultModel,
    free_form_dates: bool = False,
) -> DataFrame:
    """Compute exposure and expected loss per sector and status at each quarter end in the feed.

    Each record is valid from its quarter end until the loan's next record. Records are aggregated
    by validity interval and only the totals are exploded by quarter, which avoids duplicating the
    loan book for every quarter.
    """
    cleaned = usable_updates(updates, free_form_dates).withColumn(
        "since", quarter_end("as_of_date")
    )
    columns = ["loan_id", *_RISK_COLUMNS, "since"]
    latest = get_latest_updates(cleaned, _RISK_COLUMNS, per=["since"]).select(columns)
    records = book.withColumn("since", expr("date(NULL)")).select(columns).union(latest)
    window = Window.partitionBy("loan_id").orderBy(asc_nulls_first("since"))
    intervals = with_scores(
        records.withColumn("until", lead("since").over(window)), model
    )

    quarters = updates.agg(collect_set(quarter_end("as_of_date"))).scalar()
    active_totals = (
        loan_totals(intervals, "naics_sector", "status", "since", "until")
        .withColumn("quarters", quarters)
        .withColumn("quarter_end", explode("quarters"))
        .filter(
            "(since IS NULL OR since <= quarter_end) AND (until IS NULL OR quarter_end < until)"
        )
    )
    by_quarter = roll_up(active_totals, "quarter_end", "naics_sector", "status")
    return by_quarter.drop("defaulted_loans", "resolved_loans")
