"""Analyst-facing views of the scorecard and loan book: reports, pivots, filters and filter options."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    year,
)
from pyspark.sql.window import Window

from lendwright.actions import collect_bounded
from lendwright.functions.formats import dollars, percent, sector_label
from lendwright.functions.literals import typed_literal
from lendwright.functions.measures import default_rate_pct
from lendwright.operators.lookups import with_industry_name
from lendwright.operators.totals import loan_totals, rollup_aggregates
from lendwright.schemas import ALL, SEGMENT_KEYS, UNKNOWN_CODE

# Maps each filterable scorecard column to the matching column in the saved filters table.
_CHOICE_COLUMNS = {
    "state": "state_choice",
    "naics_sector": "sector_choice",
    "recommended_action": "action_choice",
}


def scorecard_report(scorecard: DataFrame, industry_names: DataFrame) -> DataFrame:
    """Return the scorecard with industry names and with amounts and rates formatted as strings."""
    return with_industry_name(scorecard, industry_names).select(
        "state",
        "naics_sector",
        "industry_name",
        col("total_loans").alias("loan_count"),
        dollars("total_portfolio_amount").alias("portfolio_size"),
        dollars("total_expected_loss").alias("expected_loss"),
        percent("observed_default_rate_pct").alias("default_rate"),
        percent("expected_loss_ratio_pct").alias("expected_loss_ratio"),
        "recommended_action",
    )


def select_segments(
    scorecard: DataFrame, state: str = ALL, sector: str = ALL, action: str = ALL
) -> DataFrame:
    """Filter segments by state, sector and action; 'All' disables the filter on that column."""
    for column, filter_value in zip(_CHOICE_COLUMNS, (state, sector, action)):
        if filter_value != ALL:
            scorecard = scorecard.filter(col(column) == filter_value)
    return scorecard


def apply_saved_filters(scorecard: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the segments that match each saved filter.

    Exactly eight filter combinations match a segment: its own value or 'All' for each column.
    Exploding them allows an equi-join instead of a cross join of filters and segments.
    """
    exploded = scorecard
    for column, filter_column in _CHOICE_COLUMNS.items():
        exploded = exploded.withColumn(filter_column, explode(array(column, lit(ALL))))
    return exploded.join(filters, list(_CHOICE_COLUMNS.values())).select(
        "filter_id",
        *SEGMENT_KEYS,
        "total_loans",
        "total_portfolio_amount",
        "total_expected_loss",
        "observed_default_rate_pct",
        "expected_loss_ratio_pct",
        "recommended_action",
    )


def _distinct_values(df: DataFrame, dimensions: list[str]) -> DataFrame:
    combinations = df.select(dimensions).distinct()
    return combinations.unpivot([], dimensions, "dimension", "value").distinct()


def _with_position(values: DataFrame) -> DataFrame:
    """Add each value's 1-based position within its dimension, in code point order; 'All' gets 0."""
    is_not_all = col("value") != ALL
    window = Window.partitionBy("dimension").orderBy(is_not_all, "value")
    return values.withColumn("position", count_if(is_not_all).over(window).cast("int"))


def scorecard_domains(scorecard: DataFrame) -> DataFrame:
    """Return the states, sectors and actions available as scorecard filter values."""
    dimensions = explode(typed_literal(list(_CHOICE_COLUMNS), "array<string>"))
    wildcard_rows = scorecard.sparkSession.range(0, 1, 1, 1).select(
        dimensions, lit(ALL)
    )
    return _with_position(
        _distinct_values(scorecard, list(_CHOICE_COLUMNS)).union(wildcard_rows)
    )


def application_domains(loans: DataFrame, industry_names: DataFrame) -> DataFrame:
    """Return the valid application codes with labels: the loan book's states and known sectors."""
    is_sector = col("dimension") == "naics_sector"
    codes = _distinct_values(loans, list(SEGMENT_KEYS))
    valid_codes = _with_position(
        codes.filter(~is_sector | (col("value") != UNKNOWN_CODE))
    )
    with_join_key = valid_codes.withColumn(
        "naics_sector", when(is_sector, col("value"))
    )
    return with_industry_name(with_join_key, industry_names).select(
        "dimension",
        "value",
        "position",
        coalesce(sector_label(), "value").alias("label"),
    )


def sector_labels(scorecard: DataFrame, industry_names: DataFrame) -> dict[str, str]:
    """Map each sector code in the scorecard to its grid column label, sorted by code."""
    sectors = with_industry_name(
        scorecard.select("naics_sector").distinct(), industry_names
    )
    return dict(
        sorted(
            collect_bounded(sectors.select("naics_sector", sector_label()), "sectors")
        )
    )


def grid_cells(
    scorecard: DataFrame, measure: str, labels: Mapping[str, str]
) -> DataFrame:
    """Return a measure's state-by-sector grid in long format, filling missing segments with 0."""
    measure_by_sector = map_from_entries(collect_list(struct("naics_sector", measure)))
    states = scorecard.groupBy("state").agg(measure_by_sector.alias("by_sector"))
    exploded_labels = explode(typed_literal(labels, "map<string, string>"))
    cells = states.select(
        "state", "by_sector", exploded_labels.alias("naics_sector", "sector_label")
    )
    value = coalesce(try_element_at("by_sector", "naics_sector"), lit(0.0))
    return cells.withColumn(measure, value).drop("by_sector")


def wide_grid(
    scorecard: DataFrame, measure: str, labels: Mapping[str, str]
) -> DataFrame:
    """Pivot a measure to one row per state and one labelled column per sector.

    Column names are case-insensitive but codes are not, so colliding labels get a numeric suffix.
    """
    counts: Counter[str] = Counter()
    column_names = []
    for label in labels.values():
        counts[label.lower()] += 1
        column_names.append(
            label
            if counts[label.lower()] == 1
            else f"{label} ({counts[label.lower()]})"
        )
    sector_index = array_position(
        typed_literal(list(labels), "array<string>"), col("naics_sector")
    )
    by_state = scorecard.withColumn("slot", sector_index).groupBy("state")
    pivoted = by_state.pivot("slot", list(range(1, len(labels) + 1))).sum(measure)
    return pivoted.fillna(0.0).toDF("state", *column_names)


def subtotals(scored_loans: DataFrame) -> DataFrame:
    """Compute a cube of totals by sector, state and approval year; 'All' marks rolled-up dimensions.

    The cube runs on totals pre-aggregated at the finest grain, so each loan is aggregated only once.
    """
    dimensions = [*SEGMENT_KEYS, "approval_year"]
    base_totals = loan_totals(
        scored_loans, *SEGMENT_KEYS, year("approval_date").alias("approval_year")
    )
    cube = base_totals.cube(*dimensions).agg(*rollup_aggregates(base_totals))
    return cube.select(
        *(expr(f"coalesce(string({name}), '{ALL}') AS {name}") for name in dimensions),
        "total_loans",
        "defaulted_loans",
        "resolved_loans",
        default_rate_pct().alias("default_rate_pct"),
        "total_portfolio_amount",
        "total_expected_loss",
    )
