"""Score loans or applications with a model using native column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, nanvl, posexplode

from lendwright.errors import MissingColumnError
from lendwright.functions.literals import typed_literal
from lendwright.functions.measures import sigmoid
from lendwright.modeling.model import (
    NUMERIC_FEATURES,
    SECTOR_PREFIX,
    STATE_PREFIX,
    DefaultModel,
    FeatureSpace,
)
from lendwright.operators.lookups import with_lookup
from lendwright.schemas import SEGMENT_KEYS


def scaled_numerics(feature_space: FeatureSpace) -> list[Column]:
    """Standardize amount and term to z-scores."""
    scaling = zip(NUMERIC_FEATURES, feature_space.means, feature_space.scales)
    return [(col(name) - mean) / scale for name, mean, scale in scaling]


def with_effects(df: DataFrame, model: DefaultModel) -> DataFrame:
    """Add ``sector_coefficient`` and ``state_coefficient``, defaulting to 0 for unseen codes."""
    df = with_lookup(
        df, "naics_sector", model.effects(SECTOR_PREFIX), "sector_coefficient"
    )
    return with_lookup(df, "state", model.effects(STATE_PREFIX), "state_coefficient")


def probability(model: DefaultModel, **overrides: Column) -> Column:
    """Return a ``with_effects`` row's default probability, with optional feature ``overrides``."""
    return _probability(_flatten_model_params(model), overrides)


def _flatten_model_params(model: DefaultModel) -> list[float]:
    """Return the intercept followed by the numeric features' means, scales and coefficients."""
    weights = [model.coefficients.get(name, 0.0) for name in NUMERIC_FEATURES]
    return [model.intercept, *model.features.means, *model.features.scales, *weights]


def _probability(
    params: Sequence[Column | float], overrides: Mapping[str, Column]
) -> Column:
    log_odds = lit(params[0])
    for index, name in enumerate(NUMERIC_FEATURES, 1):
        mean, scale, weight = params[index :: len(NUMERIC_FEATURES)]
        # Scaling can overflow; nanvl makes a zero coefficient contribute 0 instead of NaN.
        log_odds += nanvl(
            (overrides.get(name, col(name)) - mean) / scale * weight, lit(0.0)
        )
    return sigmoid(log_odds + col("sector_coefficient") + col("state_coefficient"))


def with_probability(
    df: DataFrame, model: DefaultModel, output_col: str = "predicted_pd"
) -> DataFrame:
    """Add the model's default probability; null only where the amount or the term is null."""
    scored = with_effects(df, model).withColumn(output_col, probability(model))
    return scored.drop("sector_coefficient", "state_coefficient")


def with_expected_loss(scored: DataFrame) -> DataFrame:
    """Add ``expected_loss``, conservatively assuming 100% loss given default."""
    if "predicted_pd" not in scored.columns:
        raise MissingColumnError(
            "the loans have no predicted_pd; score them with a model first"
        )
    return scored.withColumn("expected_loss", expr("predicted_pd * loan_amount"))


def with_scores(df: DataFrame, model: DefaultModel) -> DataFrame:
    """Add ``predicted_pd`` and ``expected_loss``."""
    return with_expected_loss(with_probability(df, model))


def with_explained_scores(df: DataFrame, model: DefaultModel) -> DataFrame:
    """Add the ``with_scores`` columns and keep the coefficient columns from ``with_effects``."""
    scored = with_effects(df, model).withColumn("predicted_pd", probability(model))
    return with_expected_loss(scored)


def score_with_models(df: DataFrame, models: Mapping[int, DefaultModel]) -> DataFrame:
    """Score with all models in one scan, returning one row per input row and ``model_version``.

    Model parameters are stored in a single lookup table, so the query plan has the same shape for
    any number of models.
    """
    param_table = [_flatten_model_params(model) for model in models.values()]
    indexed = df
    params = [col("_numbers")[index] for index in range(len(param_table[0]))]
    effect_cols = {}
    for kind, key, prefix in zip(
        ("sector", "state"), SEGMENT_KEYS, (SECTOR_PREFIX, STATE_PREFIX)
    ):
        all_effects = [model.effects(prefix) for model in models.values()]
        # Index 0 is reserved for codes that appear in none of the models.
        indices = {
            code: index
            for index, code in enumerate(sorted(set().union(*all_effects)), 1)
        }
        indexed = with_lookup(indexed, key, indices, f"_{kind}", "int")
        effect_cols[f"{kind}_coefficient"] = expr(
            f"_numbers[{len(param_table[0])} + _{kind}]"
        )
        for row, model_effects in zip(param_table, all_effects):
            row += [0.0, *(model_effects.get(code, 0.0) for code in indices)]

    versions = posexplode(typed_literal(list(models), "array<bigint>"))
    scored = (
        indexed.select("*", versions.alias("_model", "model_version"))
        .withColumn(
            "_numbers",
            get(typed_literal(param_table, "array<array<double>>"), "_model"),
        )
        .withColumns(effect_cols)
        .select(
            *df.columns, "model_version", _probability(params, {}).alias("predicted_pd")
        )
    )
    return with_expected_loss(scored)
