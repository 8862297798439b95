"""Default industry sector display names, for portfolios that do not provide their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwright.schemas import INDUSTRY_NAMES

# The standard display names of the main NAICS sectors.
STANDARD_NAMES = {
    "23": "Construction",
    "31": "Manufacturing",
    "32": "Manufacturing",
    "33": "Manufacturing",
    "42": "Wholesale Trade",
    "44": "Retail Trade",
    "45": "Retail Trade",
    "54": "Professional Services",
    "62": "Healthcare",
    "72": "Accommodation & Food Services",
    "81": "Other Services",
    "Unknown": "Unknown Sectors",
}


def standard_industry_names(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_NAMES`` as a lookup DataFrame."""
    return spark.createDataFrame(list(STANDARD_NAMES.items()), INDUSTRY_NAMES)
