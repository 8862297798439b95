"""Exceptions for expected job failures, raised with actionable messages."""

from __future__ import annotations

from collections.abc import Collection, Iterable


class JobError(Exception):
    """A job cannot proceed with the given inputs or configuration."""


class MissingInputError(JobError, FileNotFoundError):
    """A required file, table or model is missing."""


class MissingColumnError(JobError, ValueError):
    """An input is missing a required column."""


class TrainingError(JobError, ValueError):
    """The requested model cannot be trained on the given loans."""


def require_columns(
    columns: Collection[str], required: Iterable[str], label: str
) -> None:
    """Raise ``MissingColumnError`` listing any ``required`` columns not in ``columns``."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnError(f"{label} lacks the column(s) {', '.join(missing)}")
