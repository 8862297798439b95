"""Validate, score and decide loan applications. Rows are independent, so streaming is supported.

Pass materialized lookup tables so that Spark knows their size and can broadcast them when they are
small, instead of shuffling the applications on a skewed state or sector key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from lendwright.functions.literals import typed_literal
from lendwright.modeling.model import DefaultModel
from lendwright.operators.reasons import reason_codes
from lendwright.operators.scoring import (
    probability,
    with_effects,
    with_explained_scores,
)
from lendwright.operators.skew import with_row_numbers
from lendwright.policy import GROW, MAINTAIN, STANDARD_POLICY, TIGHTEN, Policy
from lendwright.schemas import SEGMENT_KEYS, UNKNOWN_CODE

REQUEST_COLUMNS = (
    "application_id",
    "submitted_at",
    "loan_amount",
    "term_months",
    *SEGMENT_KEYS,
)
CHECK_COLUMNS = ("amount_ok", "term_ok", "sector_ok", "state_ok")
DECISION_COLUMNS = (
    "application_id",
    "predicted_pd",
    "expected_loss",
    "segment_default_rate_pct",
    "segment_action",
    "decision",
    "decision_label",
    "reasons",
)

# Instructions shown to the loan officer for each decision.
DECISION_LABELS = {
    GROW: "GROW (PRE-APPROVE / EXPEDITE)",
    MAINTAIN: "MAINTAIN (STANDARD VETTING)",
    TIGHTEN: "TIGHTEN (DECLINE / ENHANCED VETTING)",
}


def deduplicate_requests(applications: DataFrame) -> DataFrame:
    """Deduplicate applications that were delivered more than once.

    Duplicates are exact copies, so a batch can use a plain hash aggregate over all columns. A
    stream keeps only the ids in state, with no watermark because duplicates can arrive at any time.
    """
    requests = applications.select(*REQUEST_COLUMNS)
    if requests.isStreaming:
        return requests.dropDuplicates(["application_id"])
    return requests.distinct()


def with_checks(
    requests: DataFrame, segments: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Validate requests, adding ``CHECK_COLUMNS`` and ``accepted``.

    Null values fail validation. ``segments`` contains the portfolio's sectors and states. The
    request's sector and state must each appear in it, but not necessarily as a pair.
    """
    # There is only one row per segment, so use a single partition to avoid a shuffle.
    segments = segments.coalesce(1)
    sectors = segments.filter(col("naics_sector") != UNKNOWN_CODE)
    sectors = sectors.selectExpr("naics_sector", "true AS sector_ok").distinct()
    states = segments.selectExpr("state", "true AS state_ok").distinct()
    checked = (
        requests.join(sectors, "naics_sector", "left")
        .join(states, "state", "left")
        .select(
            *requests.columns,
            col("loan_amount")
            .between(policy.min_amount, policy.max_amount)
            .alias("amount_ok"),
            col("term_months")
            .between(policy.min_term, policy.max_term)
            .alias("term_ok"),
            "sector_ok",
            "state_ok",
        )
    )
    return checked.fillna(False, list(CHECK_COLUMNS)).withColumn(
        "accepted", expr(" AND ".join(CHECK_COLUMNS))
    )


def accepted_requests(
    requests: DataFrame, segments: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the requests that pass all validation checks."""
    return (
        with_checks(requests, segments, policy)
        .filter("accepted")
        .select(*requests.columns)
    )


def get_invalid_requests(checked: DataFrame) -> DataFrame:
    """The rows of ``with_checks`` that fail, with ``failed_checks`` like ``'amount,state'``."""
    failures = [when(~col(check), check.removesuffix("_ok")) for check in CHECK_COLUMNS]
    invalid = checked.filter("NOT accepted").withColumn(
        "failed_checks", concat_ws(",", *failures)
    )
    return invalid.drop(*CHECK_COLUMNS, "accepted")


def decision(
    segment_action: Column,
    policy: Policy = STANDARD_POLICY,
    pd_override: Column | None = None,
) -> Column:
    """Return Tighten if the application or segment calls for it, Grow if both do, else Maintain.

    The application's default probability is ``pd_override`` if given, otherwise ``predicted_pd``.
    """
    pd_pct = (col("predicted_pd") if pd_override is None else pd_override) * 100
    return (
        when((pd_pct > policy.tighten_above_pct) | (segment_action == TIGHTEN), TIGHTEN)
        .when((pd_pct < policy.grow_below_pct) & (segment_action == GROW), GROW)
        .otherwise(MAINTAIN)
    )


def with_decisions(
    requests: DataFrame,
    model: DefaultModel,
    scorecard: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Score the requests and add ``DECISION_COLUMNS``.

    A segment missing from the scorecard falls back to Maintain, with the application's predicted
    probability as its default rate.
    """
    segments = scorecard.select(
        *SEGMENT_KEYS, "observed_default_rate_pct", "recommended_action"
    )
    joined = with_explained_scores(requests, model).join(
        segments, list(SEGMENT_KEYS), "left"
    )
    segment_rate = expr("coalesce(observed_default_rate_pct, predicted_pd * 100)")
    outcome = decision(col("recommended_action"), policy)
    labels = typed_literal(DECISION_LABELS, "map<string, string>")
    return joined.select(
        *requests.columns,
        "predicted_pd",
        "expected_loss",
        segment_rate.alias("segment_default_rate_pct"),
        coalesce("recommended_action", lit(MAINTAIN)).alias("segment_action"),
        outcome.alias("decision"),
        try_element_at(labels, outcome).alias("decision_label"),
        reason_codes(policy).alias("reasons"),
    )


def find_counteroffers(
    decisions: DataFrame,
    model: DefaultModel,
    policy: Policy = STANDARD_POLICY,
    step: int = 12,
) -> DataFrame:
    """Find the nearest qualifying term for each declined application; ties use the shorter term.

    All allowed terms, ``step`` months apart, are evaluated in an array without exploding the row.
    """

    def build_offer(term: Column) -> Column:
        offer_pd = probability(model, term_months=term)
        distance = F.abs(term - col("term_months"))
        return struct(
            distance.alias("distance"), term.alias("term"), offer_pd.alias("pd")
        )

    def decide_offer(offer: Column) -> Column:
        return decision(col("segment_action"), policy, offer["pd"])

    terms = typed_literal(
        list(range(policy.min_term, policy.max_term + 1, step)), "array<int>"
    )
    offers = F.filter(
        transform(terms, build_offer), lambda offer: decide_offer(offer) != TIGHTEN
    )
    is_blocked = col("segment_action") == TIGHTEN
    has_offer = isnotnull("offer")
    outcome = (
        when(has_offer, "offered")
        .when(is_blocked, "segment_blocked")
        .otherwise("no_term")
    )
    declined = with_effects(decisions.filter(col("decision") == TIGHTEN), model)
    return declined.withColumn("offer", when(~is_blocked, array_min(offers))).select(
        "application_id",
        col("term_months").alias("requested_term"),
        col("predicted_pd").alias("requested_pd"),
        outcome.alias("outcome"),
        col("offer.term").alias("offered_term"),
        col("offer.pd").alias("offered_pd"),
        expr("offer.pd * loan_amount AS offered_expected_loss"),
        when(has_offer, decide_offer(col("offer"))).alias("offered_decision"),
    )


def build_review_queue(df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Queue large applications in Tighten segments for review, per state in submission order."""
    cols = ["application_id", "state", "naics_sector", "loan_amount", "expected_loss"]
    is_large = col("loan_amount") > policy.manual_review_above
    flagged = df.filter(is_large & (col("segment_action") == TIGHTEN)).select(
        *cols, "submitted_at"
    )
    queued = with_row_numbers(flagged, ["state"], ["submitted_at", "application_id"])
    return queued.select(*cols, col("row_number").alias("queue_position"))
