"""Track in ``run.json`` which stages have complete outputs derived from the same load."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from lendwright.errors import MissingInputError
from lendwright.plans.outputs import Outputs
from lendwright.sources import files
from lendwright.sources.exports import export_json

# Maps each stage to the downstream stages whose outputs become stale when it is rerun.
_DOWNSTREAM_STAGES = {
    "ingest": ("rankings", "model", "scorecard"),
    "rankings": (),
    "model": ("scorecard",),
    "scorecard": (),
}


@dataclass
class Progress:
    """Run state: source metadata, the attempt number, and the attempt that completed each stage."""

    source: dict[str, Any] | None = None
    attempt: int = 1
    finished: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, out: Outputs) -> Progress | None:
        """Read an output directory's run state, or return None if no load has been started there."""
        if not files.exists(out.spark, _path(out)):
            return None
        saved = json.loads(files.read_text(out.spark, _path(out)))
        return cls(saved["source"], saved["attempt"], saved["finished"])

    def write(self, out: Outputs) -> None:
        """Overwrite the run state in an output directory."""
        export_json(out.spark, asdict(self), _path(out))


@contextmanager
def running(out: Outputs, stage: str) -> Iterator[None]:
    """Invalidate a stage and its downstream stages, then mark it finished if the block succeeds.

    The ingest stage initializes ``run.json``. Without that file, other stages run untracked.
    """
    progress = Progress.read(out)
    if stage == "ingest":
        progress = Progress(attempt=progress.attempt if progress else 1)
    if progress:
        for stale_stage in (stage, *_DOWNSTREAM_STAGES[stage]):
            progress.finished.pop(stale_stage, None)
        progress.write(out)
    yield
    if progress:
        progress.finished[stage] = progress.attempt
        progress.write(out)


def require_finished(out: Outputs, stage: str, output_name: str) -> None:
    """Raise if a tracked run has not finished the stage, to avoid serving stale output."""
    progress = Progress.read(out)
    if progress and stage not in progress.finished:
        raise MissingInputError(
            f"{output_name} in {out.folder} is absent or out of date: the {stage} stage has not finished"
        )


def _path(out: Outputs) -> str:
    return f"{out.folder}/run.json"
