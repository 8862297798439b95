"""Read the inputs of the reporting, underwriting and analysis jobs from a portfolio directory.

The directory contains Parquet tables with fixed names (``loan_book.parquet``,
``model_files.parquet``, etc.), and each job reads only those it needs. The output directory of a
full run is also a valid portfolio; its persisted loans, model and scorecard then replace the loan
book and the saved models. An optional ``policy.json`` overrides fields of ``Policy``.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendwright import schemas
from lendwright.errors import JobError, require_columns
from lendwright.modeling.model import DefaultModel
from lendwright.operators.scorecard import build_scorecard, segment_totals
from lendwright.operators.scoring import with_scores
from lendwright.operators.underwriting import accepted_requests, deduplicate_requests
from lendwright.plans import outputs
from lendwright.plans.outputs import Outputs
from lendwright.plans.progress import require_finished
from lendwright.policy import STANDARD_POLICY, Policy
from lendwright.sources import files
from lendwright.sources.industries import standard_industry_names
from lendwright.sources.model_store import load_live_model, read_model_file
from lendwright.sources.scratch import materialize
from lendwright.sources.tables import read_table


def read_loans(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a cleaned loan table, validating that the required ones are present."""
    loans = read_table(spark, path)
    require_columns(
        loans.columns, ("loan_id", *schemas.LOAN_VALUE_COLUMNS), f"the table {path}"
    )
    return loans


class Portfolio:
    """A directory of input tables and the datasets commonly derived from them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", schema)

    @cached_property
    def policy(self) -> Policy:
        """The standard policy, with any overrides from ``policy.json`` applied."""
        path = f"{self.folder}/policy.json"
        if not files.exists(self.spark, path):
            return STANDARD_POLICY
        try:
            return Policy(**json.loads(files.read_text(self.spark, path)))
        except (TypeError, ValueError) as error:
            raise JobError(f"{path} is not a valid policy: {error}") from error

    @cached_property
    def model(self) -> DefaultModel:
        """The live model."""
        return load_live_model(self.model_files())

    def model_files(self) -> DataFrame:
        """Read the saved models."""
        return self._table("model_files", schemas.MODEL_FILES)

    def loans(self) -> DataFrame:
        """Read the loan book."""
        return self._table("loan_book", schemas.LOANS)

    def raw_loans(self) -> DataFrame:
        """Read the raw loan records as unparsed strings."""
        return self._table("raw_loans", schemas.RAW_LOANS)

    def loan_updates(self) -> DataFrame:
        """Read the change feed of updated loan records."""
        return self._table("loan_updates", schemas.LOAN_UPDATES)

    def applications(self, path: str | None = None) -> DataFrame:
        """Read the loan application feed, from ``path`` if given, including duplicates."""
        if path:
            return read_table(self.spark, path, schemas.APPLICATIONS)
        return self._table("applications", schemas.APPLICATIONS)

    def scorecard_filters(self) -> DataFrame:
        """Read the scorecard filters saved by analysts."""
        return self._table("scorecard_filters", schemas.SCORECARD_FILTERS)

    def industry_names(self) -> DataFrame:
        """Read the portfolio's sector display names, falling back to the standard names."""
        if not files.exists(self.spark, f"{self.folder}/industry_names.parquet"):
            return standard_industry_names(self.spark)
        return self._table("industry_names", schemas.INDUSTRY_NAMES)

    def scored_loans(self) -> DataFrame:
        """Score the loans with the live model, adding ``predicted_pd`` and ``expected_loss``."""
        return with_scores(self.loans(), self.model)

    def segment_totals(self) -> DataFrame:
        """Compute unrounded totals per sector and state."""
        return segment_totals(self.scored_loans())

    def scorecard(self, totals: DataFrame | None = None) -> DataFrame:
        """Build the segment scorecard. Pass materialized ``segment_totals`` to avoid a loan scan."""
        return build_scorecard(
            self.segment_totals() if totals is None else totals, self.policy
        )

    def known_segments(self) -> DataFrame:
        """Return the loan book's distinct sector and state pairs, materialized as a lookup table."""
        return materialize(self.loans().select(*schemas.SEGMENT_KEYS).distinct())

    def requests(self, path: str | None = None) -> DataFrame:
        """Return the deduplicated ``applications``."""
        return deduplicate_requests(self.applications(path))

    def accepted_requests(self) -> DataFrame:
        """Return the deduplicated applications that pass validation."""
        return accepted_requests(self.requests(), self.known_segments(), self.policy)


class RunPortfolio(Portfolio):
    """A portfolio backed by a run's outputs. Reads fail if the last run did not complete the stage."""

    def __init__(self, run_outputs: Outputs) -> None:
        super().__init__(run_outputs.spark, run_outputs.folder)
        self._run = run_outputs

    def model_files(self) -> DataFrame:
        """Read the model exported by the run."""
        require_finished(self._run, "model", outputs.MODEL_PARAMS)
        return read_model_file(self.spark, self._run.json(outputs.MODEL_PARAMS))

    def loans(self) -> DataFrame:
        """Read the loans ingested by the run."""
        require_finished(self._run, "ingest", outputs.LOANS)
        return self._run.read(outputs.LOANS, schemas.LOANS)

    def scored_loans(self) -> DataFrame:
        """Read the scored loans written by the run."""
        require_finished(self._run, "model", outputs.SCORED_LOANS)
        return self._run.read(outputs.SCORED_LOANS)

    def scorecard(self, totals: DataFrame | None = None) -> DataFrame:
        """Read the scorecard written by the run."""
        require_finished(self._run, "scorecard", outputs.SCORECARD)
        return self._run.read(outputs.SCORECARD)


def open_portfolio(spark: SparkSession, folder: str) -> Portfolio:
    """Open a portfolio from a directory of input tables or from a run's output directory."""
    run_outputs = Outputs(spark, folder)
    if files.exists(spark, run_outputs.table(outputs.LOANS)):
        return RunPortfolio(run_outputs)
    return Portfolio(spark, folder)
