"""Save and load loan default models as plain JSON documents that any tool can score with."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, from_json, lit

from lendwright.errors import MissingInputError
from lendwright.modeling.model import DefaultModel
from lendwright.schemas import MODEL_DOCUMENT
from lendwright.sources import files
from lendwright.sources.exports import export_json


def save_model(spark: SparkSession, model: DefaultModel, path: str) -> None:
    """Write a model as a JSON document, overwriting any existing file."""
    export_json(spark, model.to_document(), path)


def as_model_file(spark: SparkSession, model: DefaultModel) -> DataFrame:
    """Convert an in-memory model to a one-row DataFrame for jobs that inspect saved models."""
    document = lit(json.dumps(model.to_document())).alias("document")
    return spark.range(1, 2, 1, 1).select(col("id").alias("model_version"), document)


def read_model_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON document as a DataFrame of saved models (``model_version``, ``document``)."""
    if not files.exists(spark, path):
        raise MissingInputError(f"there is no model at {path}")
    text_df = spark.read.text(path, wholetext=True)
    return text_df.selectExpr("1L AS model_version", "value AS document")


def load_model(spark: SparkSession, path: str) -> DefaultModel:
    """Load a model from a file written by ``save_model``."""
    return load_live_model(read_model_file(spark, path))


def parse_models(model_files_df: DataFrame) -> DataFrame:
    """Parse each document into columns using an explicit schema, keeping ``model_version``."""
    return model_files_df.withColumn("parsed", _parse_document()).select(
        "model_version", "parsed.*"
    )


def select_latest_version(models_df: DataFrame) -> DataFrame:
    """Select the row with the highest ``model_version``."""
    return models_df.orderBy(desc("model_version")).limit(1)


def load_live_model(model_files_df: DataFrame) -> DefaultModel:
    """Load the saved model with the highest version."""
    (model,) = _collect_models(
        select_latest_version(model_files_df.select("model_version", _parse_document()))
    ).values()
    return model


def load_all_models(model_files_df: DataFrame) -> dict[int, DefaultModel]:
    """Collect all saved models, keyed by version. The result does not grow with the loan count."""
    return _collect_models(model_files_df.select("model_version", _parse_document()))


def _collect_models(parsed_df: DataFrame) -> dict[int, DefaultModel]:
    if not (rows := parsed_df.collect()):
        raise MissingInputError("there is no saved model; train one first")
    return {
        version: DefaultModel.from_document(fields.asDict()) for version, fields in rows
    }


def _parse_document() -> Column:
    return from_json("document", MODEL_DOCUMENT, {"mode": "FAILFAST"})
