"""Dataclasses for the probability-of-default model and its JSON serialisation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from lendwright.errors import JobError

NUMERIC_FEATURES = ("loan_amount", "term_months")
SECTOR_PREFIX = "naics_sector_"
STATE_PREFIX = "state_"


@dataclass(frozen=True)
class FeatureSpace:
    """A model's features in vector order: scaled amount, scaled term, sectors, then states."""

    sectors: tuple[str, ...]
    states: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @property
    def indicator_names(self) -> list[str]:
        """The names of the one-hot sector and state features."""
        sectors = [SECTOR_PREFIX + code for code in self.sectors]
        return sectors + [STATE_PREFIX + code for code in self.states]

    @property
    def names(self) -> list[str]:
        """The names of all features."""
        return [*NUMERIC_FEATURES, *self.indicator_names]

    @property
    def first_sector(self) -> int:
        """The index of the first sector feature."""
        return len(NUMERIC_FEATURES)

    @property
    def first_state(self) -> int:
        """The index of the first state feature."""
        return self.first_sector + len(self.sectors)

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return self.first_state + len(self.states)


@dataclass(frozen=True)
class DefaultModel:
    """A logistic regression model. A feature without a coefficient has no effect."""

    intercept: float
    coefficients: Mapping[str, float]
    features: FeatureSpace

    def effects(self, prefix: str) -> dict[str, float]:
        """Return the sector or state coefficients matching ``prefix``, keyed by code."""
        return {
            name.removeprefix(prefix): coefficient
            for name, coefficient in self.coefficients.items()
            if name.startswith(prefix)
        }

    def to_document(self) -> dict[str, Any]:
        """Serialise the model to a JSON-compatible dict."""
        return {
            "intercept": self.intercept,
            "coef_dict": dict(self.coefficients),
            "cat_cols": self.features.indicator_names,
            "categories": [self.features.sectors, self.features.states],
            "num_features": NUMERIC_FEATURES,
            "scaler_mean": self.features.means,
            "scaler_scale": self.features.scales,
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> DefaultModel:
        """Deserialise a model from a saved document."""
        required = (
            "intercept",
            "coef_dict",
            "categories",
            "scaler_mean",
            "scaler_scale",
        )
        if missing := [field for field in required if document.get(field) is None]:
            raise JobError(f"the saved model lacks the field(s) {', '.join(missing)}")
        sectors, states = map(tuple, document["categories"])
        means = tuple(document["scaler_mean"])
        scales = tuple(document["scaler_scale"])
        features = FeatureSpace(sectors, states, means, scales)
        return cls(document["intercept"], dict(document["coef_dict"]), features)
