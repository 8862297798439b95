"""Output directory layout: tables in ``tables/``, report files in ``exports/``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lendwright.sources.scratch import make_scratch_path
from lendwright.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# Output names shared by multiple jobs.
LOANS = "loans"
QUARANTINE = "quarantined_loans"
UNUSABLE_UPDATES = "unusable_updates"
SCORED_LOANS = "scored_loans"
SCORECARD = "segment_scorecard"
LOSS_SUMMARY = "expected_loss_summary"
INDUSTRY_RANKING = "industry_risk_ranking"
STATE_RANKING = "state_risk_ranking"
FEATURE_IMPORTANCE = "model_feature_importance"
MODEL_METRICS = "model_metrics"
MODEL_PARAMS = "model_params"


class Outputs:
    """An output directory. Defaults to a new directory under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            folder.rstrip("/") if folder else make_scratch_path(spark, "output")
        )
        if not folder:
            log.info("writing outputs to %s", self.folder)

    def table(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/tables/{name}"

    def csv(self, name: str) -> str:
        """Return the path of a CSV export."""
        return f"{self.folder}/exports/{name}.csv"

    def json(self, name: str) -> str:
        """Return the path of a JSON export."""
        return f"{self.folder}/exports/{name}.json"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the streaming query that writes a table."""
        return f"{self.folder}/checkpoints/{name}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        return write_table(df, self.table(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table from the output directory."""
        return read_table(self.spark, self.table(name), schema)
