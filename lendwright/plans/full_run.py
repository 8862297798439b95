"""End-to-end pipeline from the raw loan file to the loan table, rankings, model and scorecard.

Stages exchange data only through persisted outputs. ``run.json`` in the output directory lists the
stages whose outputs are fully written, so an interrupted run can be resumed.
"""

from __future__ import annotations

import logging
import posixpath
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lendwright.errors import JobError, MissingInputError
from lendwright.plans import outputs
from lendwright.plans.ingest import load_lender_files, load_loan_file
from lendwright.plans.outputs import Outputs
from lendwright.plans.progress import Progress
from lendwright.plans.rankings import publish_rankings
from lendwright.plans.scorecard import publish_scorecard
from lendwright.plans.training import publish_model, train_and_publish
from lendwright.sources import files
from lendwright.sources.exports import CSV_DIALECT
from lendwright.sources.loan_file import LINEAGE_COLUMNS
from lendwright.sources.tables import list_complete_versions, list_expired_versions

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to its final outputs and their formats.
STAGES = {
    "ingest": {outputs.LOANS: "table"},
    "rankings": {outputs.INDUSTRY_RANKING: "csv", outputs.STATE_RANKING: "csv"},
    "model": {
        outputs.SCORED_LOANS: "table",
        outputs.FEATURE_IMPORTANCE: "csv",
        outputs.MODEL_METRICS: "json",
        outputs.MODEL_PARAMS: "json",
    },
    "scorecard": {outputs.SCORECARD: "csv", outputs.LOSS_SUMMARY: "csv"},
}


def run_risk_analysis(
    spark: SparkSession,
    loan_file: str,
    output_dir: str,
    resume: bool = False,
    stop_after: str = "scorecard",
    max_records: int | None = None,
    free_form_dates: bool = False,
) -> None:
    """Load a loan CSV, rank, train, score and build the scorecard, stopping at the first failure.

    A new run overwrites all outputs. With ``resume``, stages completed by a previous attempt are
    skipped, even if the loan file has since been archived. They are rerun if the ``load_loan_file``
    options or the name, size or modification time of any input file have changed.
    """
    if stop_after not in STAGES:
        raise JobError(f"stop_after must be one of {', '.join(STAGES)}")
    out = Outputs(spark, output_dir)
    load_options = {
        "loan_file": loan_file,
        "max_records": max_records,
        "free_form_dates": free_form_dates,
    }
    stage_runners = {
        "ingest": lambda: load_loan_file(spark, output_dir=out.folder, **load_options),
        "rankings": lambda: publish_rankings(
            spark, out.table(outputs.LOANS), out.folder
        ),
        "model": lambda: publish_model(spark, out.table(outputs.LOANS), out.folder),
        "scorecard": lambda: publish_scorecard(
            spark, out.table(outputs.SCORED_LOANS), out.folder
        ),
    }

    source = {**load_options, "files": files.fingerprint(spark, loan_file)}
    progress = Progress()
    previous = Progress.read(out) if resume else None
    if (
        previous
        and previous.source
        and source in (previous.source, {**previous.source, "files": None})
    ):
        progress = Progress(
            previous.source, previous.attempt + 1, _get_intact_stages(out, previous)
        )
    progress.write(out)

    for stage in STAGES:
        if stage in progress.finished:
            log.info("skipping the finished stage %s", stage)
        else:
            log.info("running the stage %s", stage)
            stage_runners[stage]()
            if stage == "ingest":
                replace(Progress.read(out), source=source).write(out)
        if stage == stop_after:
            break


def train_on_lender_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Recursively load loan CSVs that have no IDs, then train, export and apply the default model.

    The train/test split is based on the IDs that ``load_lender_files`` assigns, so the same files
    always produce the same holdout set and the same model.
    """
    loans = load_lender_files(spark, input_dir, output_dir).loans
    scored = train_and_publish(loans, Outputs(spark, output_dir))
    return scored.select(*LINEAGE_COLUMNS, "target", "split", "predicted_pd")


def run_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back each completed output and return its row count and the attempt that wrote it."""
    out = Outputs(spark, output_dir)
    progress = Progress.read(out)
    if not progress or not progress.finished:
        raise MissingInputError(f"no stage of a run has finished in {output_dir}")
    counts = [
        _read_output_for_count(out, name, kind).select(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            lit(attempt).alias("attempt"),
        )
        for stage, attempt in progress.finished.items()
        for name, kind in STAGES[stage].items()
    ]
    return reduce(DataFrame.union, counts)


def expired_tables(
    spark: SparkSession, output_dir: str, keep_versions: int = 2
) -> DataFrame:
    """List superseded table versions that fall outside the retention policy, with their sizes.

    No job reads them. They must be deleted manually, since no job deletes another run's files.
    """
    rows = [
        (
            posixpath.basename(table_path),
            version_path,
            files.size_in_bytes(spark, version_path),
        )
        for table_path in files.glob(spark, Outputs(spark, output_dir).table("*"))
        for version_path in list_expired_versions(spark, table_path, keep_versions)
    ]
    return spark.createDataFrame(rows, "table string, folder string, bytes bigint")


def _get_intact_stages(out: Outputs, progress: Progress) -> dict[str, int]:
    """Return completed stages, stopping at the first missing output as later stages may need it."""
    intact_stages = {}
    for stage, stage_outputs in STAGES.items():
        if stage not in progress.finished or not all(
            _output_exists(out, *output) for output in stage_outputs.items()
        ):
            break
        intact_stages[stage] = progress.finished[stage]
    return intact_stages


def _output_exists(out: Outputs, name: str, kind: str) -> bool:
    if kind == "table":
        return bool(list_complete_versions(out.spark, out.table(name)))
    return files.exists(out.spark, out.csv(name) if kind == "csv" else out.json(name))


def _read_output_for_count(out: Outputs, name: str, kind: str) -> DataFrame:
    """Read an output for row counting only, using a placeholder schema to skip schema inference."""
    if kind == "table":
        return out.read(name, "loan_id bigint")
    reader = out.spark.read.schema("token string").option("multiLine", "true")
    if kind == "csv":
        return reader.options(**CSV_DIALECT).csv(out.csv(name))
    return reader.json(out.json(name))
