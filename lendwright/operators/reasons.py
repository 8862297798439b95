"""Generate plain-language risk reasons and backtest them against observed default rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.window import Window

from lendwright.functions.formats import dollars, sector_title
from lendwright.functions.literals import typed_literal
from lendwright.functions.measures import default_rate_pct
from lendwright.operators.lookups import with_industry_name
from lendwright.operators.totals import loan_totals, roll_up
from lendwright.policy import STANDARD_POLICY, Policy

RAISES = "raises"
NEUTRAL = "neutral"
LOWERS = "lowers"

# Message templates by factor and direction. Combinations without a template produce no reason.
MESSAGES = {
    "industry": {
        RAISES: "Firms in sector {} default more often than most, which raises the risk.",
        NEUTRAL: "Firms in sector {} default at a typical rate, so its effect is neutral.",
        LOWERS: "Firms in sector {} default less often than most, which lowers the risk.",
    },
    "term": {
        RAISES: "A term of only {} months means heavy instalments, which raises the risk.",
        LOWERS: "A term of {} months keeps instalments light, which lowers the risk.",
    },
    "amount": {
        RAISES: "An amount as small as {} tends to have little security, which raises the risk.",
        LOWERS: "An amount as large as {} tends to be well secured, which lowers the risk.",
    },
    "state": {
        RAISES: "Borrowers in state {} default more often than most, which raises the risk.",
        LOWERS: "Borrowers in state {} default less often than most, which lowers the risk.",
    },
}


def _direction(raises_risk: Column, lowers_risk: Column) -> Column:
    return when(raises_risk, RAISES).when(lowers_risk, LOWERS).otherwise(NEUTRAL)


def _effect_direction(coefficient_col: str, threshold: float) -> Column:
    effect = col(coefficient_col)
    return _direction(effect > threshold, effect < -threshold)


def risk_directions(policy: Policy = STANDARD_POLICY) -> dict[str, Column]:
    """Return a risk direction expression per factor. Requires the ``with_effects`` columns."""
    term = col("term_months")
    amount = col("loan_amount")
    return {
        "industry": _effect_direction(
            "sector_coefficient", policy.notable_sector_effect
        ),
        "term": _direction(term <= policy.short_term, term >= policy.long_term),
        "amount": _direction(
            amount < policy.small_amount, amount > policy.large_amount
        ),
        "state": _effect_direction("state_coefficient", policy.notable_state_effect),
    }


def _reason_directions(policy: Policy) -> dict[str, Column]:
    """Return ``risk_directions``, with null for directions that have no message template."""
    return {
        factor: (
            direction
            if NEUTRAL in MESSAGES[factor]
            else nullif(direction, lit(NEUTRAL))
        )
        for factor, direction in risk_directions(policy).items()
    }


def reason_codes(policy: Policy = STANDARD_POLICY) -> Column:
    """A row's reasons in short, like ``'industry:neutral,term:raises'``."""
    directions = _reason_directions(policy).items()
    return concat_ws(
        ",", *(concat(lit(f"{factor}:"), expr) for factor, expr in directions)
    )


def explain(
    applications: DataFrame, industry_names: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return one to four numbered reasons per application. Requires ``with_effects`` columns."""
    factor_values = {
        "industry": sector_title(),
        "term": col("term_months").cast("string"),
        "amount": dollars("loan_amount"),
        "state": col("state"),
    }
    position = lit(0)
    reasons = []
    for factor, direction in _reason_directions(policy).items():
        position += isnotnull(direction).cast("int")
        templates = {
            key: message.split("{}") for key, message in MESSAGES[factor].items()
        }
        parts = try_element_at(
            typed_literal(templates, "map<string, array<string>>"), direction
        )
        message = concat(get(parts, 0), factor_values[factor], get(parts, 1))
        reason = struct(position, lit(factor), direction, message)
        reasons.append(when(isnotnull(direction), reason))
    rows = inline(array(*reasons)).alias("position", "factor", "direction", "message")
    enriched = with_industry_name(applications, industry_names)
    return enriched.select("application_id", rows).filter("factor IS NOT NULL")


def reason_band_default_rates(
    loans: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the default rate per factor and direction, and its lift over the portfolio rate."""
    directions = risk_directions(policy)
    totals = loan_totals(
        loans, *(expr.alias(factor) for factor, expr in directions.items())
    )
    count_cols = ["total_loans", "defaulted_loans", "resolved_loans"]
    by_factor = totals.unpivot(count_cols, list(directions), "factor", "direction")

    window = Window.partitionBy("factor")
    base_rate = try_divide(
        F.sum("defaulted_loans").over(window) * 100,
        F.sum("resolved_loans").over(window),
    )
    rate = default_rate_pct()
    bands = roll_up(by_factor, "factor", "direction")
    return bands.withColumns(
        {"default_rate_pct": rate, "lift": try_divide(rate, base_rate)}
    )
