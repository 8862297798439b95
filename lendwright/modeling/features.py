"""Model inputs: labels, standardized amount and term, and one-hot encoded sector and state."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline_outer,
    isnull,
    lit,
    nullifzero,
    row_number,
    stddev_pop,
    struct,
    when,
)
from pyspark.sql.window import Window

from lendwright.actions import collect_bounded
from lendwright.functions.measures import is_defaulted, is_resolved
from lendwright.modeling.model import NUMERIC_FEATURES, FeatureSpace
from lendwright.operators.lookups import with_lookup
from lendwright.operators.scoring import scaled_numerics
from lendwright.schemas import SEGMENT_KEYS


def with_target(loans_df: DataFrame) -> DataFrame:
    """Add ``target``: 1 for a default, 0 for a paid loan, null for an unresolved loan."""
    return loans_df.withColumn(
        "target", when(is_resolved(), is_defaulted().cast("int"))
    )


def get_labelled_loans(loans_df: DataFrame) -> DataFrame:
    """Filter to resolved loans and add their ``target`` label."""
    return loans_df.filter(is_resolved()).withColumn(
        "target", is_defaulted().cast("int")
    )


class PortfolioProfile(NamedTuple):
    """Statistics required before training: feature space, loan count and class sizes."""

    space: FeatureSpace
    loans: int
    class_sizes: tuple[int, int]


def _compute_feature_statistics(loans_df: DataFrame) -> DataFrame:
    """Compute statistics per sector, per state and overall in a single scan."""

    def build_scaling_stats(name: str) -> Column:
        stddev = when(F.min(name) < F.max(name), nullifzero(stddev_pop(name)))
        return struct(
            lit(name).alias("source"),
            avg(name).alias("mean"),
            coalesce(stddev, lit(1.0)).alias("scale"),
        )

    return loans_df.groupingSets(
        [*([name] for name in SEGMENT_KEYS), []], *SEGMENT_KEYS
    ).agg(
        count("*").alias("loans"),
        count_if(is_resolved()).alias("resolved"),
        count_if(is_defaulted()).alias("defaults"),
        array(*map(build_scaling_stats, NUMERIC_FEATURES)).alias("numerics"),
    )


def feature_dictionary(loans_df: DataFrame) -> DataFrame:
    """Return each feature's vector position, scaling parameters and loan count.

    The scale is the population standard deviation, or 1 for a constant column.
    """
    indicator = coalesce(*(concat(lit(f"{name}_"), name) for name in SEGMENT_KEYS))
    features_df = _compute_feature_statistics(loans_df).select(
        indicator.alias("indicator"),
        inline_outer(when(isnull(indicator), col("numerics"))),
        "loans",
    )
    return features_df.select(
        (row_number().over(Window.orderBy("indicator", "source")) - 1).alias(
            "position"
        ),
        coalesce("indicator", "source").alias("feature"),
        "mean",
        "scale",
        "loans",
    )


def profile_portfolio(loans_df: DataFrame) -> PortfolioProfile:
    """Collect the ``feature_dictionary`` features and loan counts, including unresolved loans."""
    rows = collect_bounded(_compute_feature_statistics(loans_df), "model features")
    codes = (
        tuple(sorted({row[name] for row in rows} - {None})) for name in SEGMENT_KEYS
    )
    if not rows:
        return PortfolioProfile(FeatureSpace(*codes, (0.0, 0.0), (1.0, 1.0)), 0, (0, 0))
    (totals,) = (row for row in rows if row.naics_sector is None and row.state is None)
    _, means, scales = zip(*totals.numerics)
    class_sizes = (totals.resolved - totals.defaults, totals.defaults)
    return PortfolioProfile(
        FeatureSpace(*codes, means, scales), totals.loans, class_sizes
    )


def fit_feature_space(loans_df: DataFrame) -> FeatureSpace:
    """Return the feature space computed by ``profile_portfolio``."""
    return profile_portfolio(loans_df).space


def encode(loans_df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add the four columns that define each loan's feature vector.

    These are ``scaled_amount``, ``scaled_term``, and the one-hot indices ``sector_position`` and
    ``state_position``. ``space`` must contain every sector and state code in the input.
    """
    amount, term = scaled_numerics(space)
    scaled_df = loans_df.withColumns({"scaled_amount": amount, "scaled_term": term})
    sectors = {
        code: position
        for position, code in enumerate(space.sectors, space.first_sector)
    }
    states = {
        code: position for position, code in enumerate(space.states, space.first_state)
    }
    with_sector_df = with_lookup(
        scaled_df, "naics_sector", sectors, "sector_position", "int"
    )
    return with_lookup(with_sector_df, "state", states, "state_position", "int")


def indicator_blocks(space: FeatureSpace) -> dict[str, range]:
    """Map each position column from ``encode`` to its index range, omitting empty ranges."""
    blocks = {
        "sector_position": range(space.first_sector, space.first_state),
        "state_position": range(space.first_state, space.width),
    }
    return {column: positions for column, positions in blocks.items() if positions}


def with_feature_vectors(encoded_df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add ``features``: the MLlib vector, with the feature names in the column's metadata."""
    names = space.names
    df = encoded_df
    inputs = ["scaled_amount", "scaled_term"]
    for column, positions in indicator_blocks(space).items():
        # Declaring the categories in metadata lets the encoder skip a pass over the data.
        index_metadata = {
            "ml_attr": {"type": "nominal", "vals": [names[i] for i in positions]}
        }
        index = (col(column) - positions.start).alias(
            f"{column}_index", metadata=index_metadata
        )
        df = df.select("*", index)
        inputs.append(f"{column}_indicators")
        encoder = OneHotEncoder(
            inputCol=f"{column}_index", outputCol=inputs[-1], dropLast=False
        )
        df = encoder.fit(df).transform(df)
    df = VectorAssembler(inputCols=inputs, outputCol="features").transform(df)
    attributes = [
        {"idx": position, "name": name} for position, name in enumerate(names)
    ]
    metadata = {"ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": space.width}}
    return df.select(
        *encoded_df.columns, col("features").alias("features", metadata=metadata)
    )
