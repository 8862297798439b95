"""Exposure per borrower. The portfolio has no borrower key, so borrowers are matched by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    when,
    xxhash64,
)

from lendwright.functions import names
from lendwright.functions.measures import is_defaulted, is_open, total
from lendwright.operators.joins import skew_safe_join
from lendwright.operators.projection import with_columns_no_pushdown
from lendwright.operators.skew import coalesce_for_sketches, with_group_totals
from lendwright.schemas import ALL, SEGMENT_KEYS
from lendwright.sources.scratch import materialize

# 2**14 registers give HyperLogLog a standard error of 0.8%.
SKETCH_BITS = 14


def _filter_named_borrowers(loans: DataFrame) -> DataFrame:
    normalized = with_columns_no_pushdown(
        loans, borrower=names.normalize_borrower_name("borr_name")
    )
    return normalized.filter(names.is_known_borrower(col("borrower")))


def repeat_borrowers(scored_loans: DataFrame) -> DataFrame:
    """Aggregate exposure, open expected loss and defaults for borrowers with multiple loans."""
    by_borrower = _filter_named_borrowers(scored_loans).groupBy("borrower")
    return by_borrower.agg(
        count("*").alias("total_loans"),
        count_if(is_defaulted()).alias("defaulted_loans"),
        count_distinct("state").alias("states"),
        F.sum("loan_amount").alias("total_amount"),
        total(when(is_open(), col("loan_amount"))).alias("open_amount"),
        total(when(is_open(), col("expected_loss"))).alias("open_expected_loss"),
        F.min("approval_date").alias("first_approval"),
        F.max("approval_date").alias("last_approval"),
    ).filter("total_loans > 1")


def distinct_borrowers(loans: DataFrame) -> DataFrame:
    """Estimate the number of distinct borrowers per segment, sector, state and overall.

    Each loan is added only to its segment's sketch; higher-level totals merge those sketches.
    """
    hashed = _filter_named_borrowers(loans).select(
        *SEGMENT_KEYS, xxhash64("borrower").alias("borrower")
    )
    segments = (
        coalesce_for_sketches(hashed)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("loans"),
            hll_sketch_agg("borrower", SKETCH_BITS).alias("sketch"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    cube = segments.cube(*SEGMENT_KEYS).agg(
        F.sum("loans").alias("loans"),
        least(estimate, F.sum("loans")).alias("borrowers"),
    )
    return cube.fillna(ALL, list(SEGMENT_KEYS))


def _resolve_trade_name_owners(parsed: DataFrame) -> DataFrame:
    """Map each unambiguous trade name to its ``owner``.

    Excludes names shared by several firms, such as franchisees, and names that identify a firm
    themselves because they appear with a legal form or trade names of their own.
    """
    trade_names = parsed.selectExpr(
        "explode(trade_names) AS traded_as", "name AS owner"
    )
    candidates = trade_names.groupBy(
        names.extract_core_name(col("traded_as")).alias("name")
    ).agg(F.min("owner").alias("owner"), F.max("owner").alias("rival"))
    unambiguous = candidates.filter("owner = rival").filter(
        ~col("name").isin(*names.PLACEHOLDER_NAMES)
    )
    firms = (
        parsed.filter("has_legal_form OR size(trade_names) > 0")
        .select("name")
        .distinct()
    )
    return unambiguous.join(firms, "name", "left_anti").drop("rival")


def link_firms(loans: DataFrame) -> DataFrame:
    """Resolve each loan's borrower to a firm and attach that firm's totals.

    Names match if they differ only in case, accents, spacing, punctuation, legal form, trade names
    and other parties, or if one is the other's trade name. Both rules use exact key equality, so
    there is no pairwise comparison or fuzzy matching. The ``firm_id`` is the firm's smallest
    ``loan_id``; a loan without a borrower name is treated as a separate firm.
    """
    extracted = loans.withColumn(
        "spellings", names.extract_firm_names(col("borr_name"))
    )
    parsed = materialize(
        extracted.withColumn(
            "name", names.extract_core_name(get("spellings", 0))
        ).selectExpr(
            "loan_id",
            "borr_name",
            "loan_amount",
            "status",
            "name",
            "NOT endswith(spellings[0], name) AS has_legal_form",
            "slice(spellings, 2, size(spellings)) AS trade_names",
        )
    )

    resolved_name = coalesce("owner", "name")
    named_loans = parsed.drop("has_legal_form", "trade_names")
    keyed = materialize(
        skew_safe_join(
            named_loans,
            materialize(_resolve_trade_name_owners(parsed)),
            "name",
            "loan_id",
            "left",
        )
        .withColumn(
            "known_as",
            when(~resolved_name.isin(*names.PLACEHOLDER_NAMES), resolved_name),
        )
        .withColumn(
            "firm", expr("coalesce(replace(known_as, ' '), concat('#', loan_id))")
        )
        .drop("name", "owner")
    )
    aggregates = {
        "firm_id": F.min("loan_id"),
        "firm_name": F.min("known_as"),
        "firm_loans": count("*"),
        "firm_amount": F.sum("loan_amount"),
        "firm_open_amount": F.sum(when(is_open(), col("loan_amount")).otherwise(0.0)),
    }
    linked = with_group_totals(keyed, ["firm"], "loan_id", aggregates)
    return linked.select("loan_id", "borr_name", "loan_amount", *aggregates)
