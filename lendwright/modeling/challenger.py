"""A non-linear challenger to the logistic model."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from lendwright.modeling.features import get_labelled_loans
from lendwright.modeling.splitting import balanced_class_weight
from lendwright.modeling.training import TrainingResult
from lendwright.operators.scoring import with_explained_scores

_FEATURE_COLUMNS = (
    "predicted_pd",
    "loan_amount",
    "term_months",
    "sector_coefficient",
    "state_coefficient",
)
_ROWS_PER_PARTITION = 2_000_000
_MIN_PARTITIONS = 8


def challenger_scores(
    loans_df: DataFrame,
    baseline: TrainingResult,
    num_trees: int = 10,
    max_depth: int = 6,
) -> DataFrame:
    """Fit a random forest and return ``baseline_pd`` and ``challenger_pd`` per resolved loan.

    The forest uses the baseline's training split. Its features are amount, term, sector and state
    (encoded by their baseline coefficients), and the baseline score. It therefore builds on the
    linear model and uses its depth for non-linearities and interactions. A forest trains all its
    trees in the same few passes, whereas boosting would repeat those passes for every tree.

    Random sampling depends on partitioning and row order, so both are derived only from loan IDs
    and the row count. This makes the forest reproducible across file layouts and clusters.
    """
    explained_df = with_explained_scores(
        baseline.with_split(get_labelled_loans(loans_df)), baseline.model
    )
    features_df = explained_df.withColumn(
        "features", array_to_vector(array(*_FEATURE_COLUMNS))
    )
    weight = balanced_class_weight(baseline.holdout.train_sizes)
    num_partitions = max(
        sum(baseline.holdout.train_sizes) // _ROWS_PER_PARTITION, _MIN_PARTITIONS
    )
    train_df = (
        features_df.filter("split = 'train'")
        .select("loan_id", "target", "features", weight.alias("weight"))
        .repartition(num_partitions, "loan_id")
        .sortWithinPartitions("loan_id")
    )
    # A regression leaf predicts the weighted default rate, which is the required probability.
    forest = RandomForestRegressor(
        labelCol="target",
        weightCol="weight",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=64,
        featureSubsetStrategy=str(len(_FEATURE_COLUMNS) - 1),
        minInstancesPerNode=25,
        seed=baseline.holdout.seed,
    ).fit(train_df)
    return forest.transform(features_df).select(
        "loan_id",
        "target",
        "split",
        col("predicted_pd").alias("baseline_pd"),
        expr("least(greatest(prediction, 0), 1) AS challenger_pd"),
    )
