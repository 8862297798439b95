"""Credit policy configuration: all business thresholds used by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

GROW = "Grow"
MAINTAIN = "Maintain"
TIGHTEN = "Tighten"


@dataclass(frozen=True)
class Policy:
    """Thresholds for segment actions, application validation and applicant risk reasons."""

    # Default rate and default probability thresholds, in percent.
    grow_below_pct: float = 6
    tighten_above_pct: float = 13

    # A segment is a concentration risk once its expected loss reaches this percentile of all
    # segments. Percentiles are unreliable with few segments, so a fixed threshold applies then.
    loss_percentile: float = 90
    few_segments: int = 10
    few_segments_loss_limit: float = 1e9

    # Valid application amount and term ranges (inclusive).
    min_amount: float = 5_000
    max_amount: float = 5_000_000
    min_term: int = 12
    max_term: int = 360
    manual_review_above: float = 500_000

    # Thresholds at which a factor is reported as raising or lowering an application's risk.
    notable_sector_effect: float = 0.3
    notable_state_effect: float = 0.15
    short_term: int = 60
    long_term: int = 240
    small_amount: float = 100_000
    large_amount: float = 1_000_000


STANDARD_POLICY = Policy()
