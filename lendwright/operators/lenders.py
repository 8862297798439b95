"""Compare lender performance, adjusted for each lender's loan mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, try_divide, when

from lendwright.functions.measures import default_rate_pct, is_resolved, total
from lendwright.functions.text import null_if_missing, strip, upper_case
from lendwright.operators.totals import loan_aggregates
from lendwright.schemas import UNKNOWN_CODE
from lendwright.sources.scratch import materialize


def lender_performance(scored_loans: DataFrame) -> DataFrame:
    """Compute loan totals and actual versus expected defaults per ``bankname``.

    The model's probabilities rank loans but are not calibrated, so ``expected_defaults`` allocates
    the observed defaults in proportion to them. A ``default_ratio`` above 1 means that a lender
    performs worse than its peers on loans of similar risk.
    """
    lender_name = nullif(upper_case(strip(null_if_missing("bankname"))), lit(""))
    loans = scored_loans.withColumn("lender", coalesce(lender_name, lit(UNKNOWN_CODE)))
    total_pd = total(when(is_resolved(), col("predicted_pd"))).alias("risk")
    lenders = materialize(
        loans.groupBy("lender").agg(*loan_aggregates(scored_loans), total_pd)
    )

    calibration_factor = lenders.agg(
        try_divide(F.sum("defaulted_loans"), F.sum("risk"))
    ).scalar()
    return (
        lenders.withColumn("default_rate_pct", default_rate_pct())
        .withColumn("expected_defaults", col("risk") * calibration_factor)
        .withColumn("default_ratio", try_divide("defaulted_loans", "expected_defaults"))
        .drop("risk")
    )
