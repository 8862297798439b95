"""Coefficient reports for saved models. Inputs come from ``parse_models``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    exp,
    explode,
    lit,
    map_concat,
    map_from_arrays,
    regexp_replace,
    row_number,
    try_element_at,
    when,
)
from pyspark.sql.window import Window

from lendwright.functions.literals import typed_literal
from lendwright.modeling.model import NUMERIC_FEATURES, SECTOR_PREFIX, STATE_PREFIX

INTERCEPT = "intercept"


def _coefficient_rows(models: DataFrame) -> DataFrame:
    """Explode each model into one row per coefficient, including the intercept."""
    terms = map_concat(create_map(lit(INTERCEPT), "intercept"), "coef_dict")
    return models.select("*", explode(terms).alias("feature", "coefficient"))


def feature_importance(model: DataFrame) -> DataFrame:
    """Rank one model's features by descending absolute coefficient, breaking ties by name."""
    features = model.select(explode("coef_dict").alias("feature", "coefficient"))
    rank_window = Window.orderBy(desc("abs_coefficient"), "feature")
    magnitudes = features.withColumn("abs_coefficient", F.abs("coefficient"))
    return magnitudes.withColumn("position", row_number().over(rank_window))


def odds_ratios(model: DataFrame) -> DataFrame:
    """Return one model's coefficients and their odds ratios for loan default."""
    return _coefficient_rows(model).select(
        "feature", "coefficient", exp("coefficient").alias("odds_ratio")
    )


def coefficient_families(models: DataFrame) -> DataFrame:
    """Label coefficients as intercept, numeric, industry or state, and add scaler statistics."""
    feature = col("feature")
    family = (
        when(feature.startswith(SECTOR_PREFIX), "industry_impact")
        .when(feature.startswith(STATE_PREFIX), "state_impact")
        .when(feature == INTERCEPT, INTERCEPT)
        .otherwise("numerical")
    )
    numeric_names = typed_literal(NUMERIC_FEATURES, "array<string>")
    return _coefficient_rows(models).select(
        "model_version",
        family.alias("family"),
        regexp_replace(feature, rf"\A({SECTOR_PREFIX}|{STATE_PREFIX})", "").alias(
            "level"
        ),
        "coefficient",
        try_element_at(map_from_arrays(numeric_names, "scaler_mean"), feature).alias(
            "mean"
        ),
        try_element_at(map_from_arrays(numeric_names, "scaler_scale"), feature).alias(
            "scale"
        ),
    )
