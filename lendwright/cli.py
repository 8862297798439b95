"""CLI for ``python -m lendwright <job> ...``. Options are derived from each job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendwright.errors import JobError
from lendwright.plans import (
    exposure,
    full_run,
    ingest,
    rankings,
    recovery,
    reports,
    scorecard,
    training,
    underwriting,
    updates,
    validation,
)
from lendwright.session import build_session
from lendwright.sources.tables import write_table
from lendwright.streaming import applications, loan_files, loan_updates

JOB_MODULES = (
    full_run,
    ingest,
    rankings,
    training,
    scorecard,
    reports,
    underwriting,
    updates,
    recovery,
    validation,
    exposure,
    loan_files,
    applications,
    loan_updates,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., Any]]:
    """Return jobs by name: public functions in ``modules`` whose first parameter is ``spark``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters)) == "spark"
    }


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., Any]
) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        arg_type, *_ = typing.get_args(hints[name]) or [hints[name]]
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            help_text = None if default is None else "default: %(default)s"
            parser.add_argument(option, type=arg_type, default=default, help=help_text)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "lendwright", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        _add_job_arguments(command, job)
        command.add_argument(
            "--save", metavar="PATH", help="store the whole result as a table"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
    return parser


def run(
    spark: SparkSession, job: Callable[..., Any], options: argparse.Namespace
) -> None:
    """Run a job and show its result. For a streaming job, block until the query terminates."""
    param_names = list(inspect.signature(job).parameters)[1:]
    result = job(spark, **{name: getattr(options, name) for name in param_names})
    if isinstance(result, ingest.Load):
        result = result.loans
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        output_df = write_table(result, options.save) if options.save else result
        output_df.show(options.rows, truncate=False)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run the CLI for the jobs in ``modules`` and return the exit code."""
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendwright").setLevel(logging.INFO)
    try:
        run(build_session(options.master), discover_jobs(modules)[options.job], options)
    except JobError as error:
        print(f"lendwright: {error}", file=sys.stderr)
        return 1
    return 0
