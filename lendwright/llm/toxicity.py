"""Score text toxicity with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendwright.llm import tasks
from lendwright.llm.folding import fold
from lendwright.llm.lasso import sigmoid
from lendwright.workers import Columns

METRICS_SCHEMA = "score double, n_matches long, matched_terms map<string, long>"
# Smoothing term added to each word count so that one word cannot dominate a very short text.
_PRIOR_WORDS = 100

# (start, end, term), with offsets into the normalized text.
Match = tuple[int, int, str]


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and an allowlist of exception phrases that suppress matches inside them.

    Terms and exceptions match whole words or phrases; a trailing ``*`` makes a prefix match. The
    log-odds of toxicity are ``bias + sum(match weights) * length_factor``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0

    def to_json(self) -> str:
        """Serialize the lexicon to human-readable JSON."""
        return json.dumps(asdict(self), ensure_ascii=False, indent=1)

    @classmethod
    def from_json(cls, json_str: str) -> Lexicon:
        """Deserialize a lexicon from the output of ``to_json``."""
        data = json.loads(json_str)
        return cls(data["weights"], tuple(data["exceptions"]), data["bias"])


class Matcher:
    """Finds all of a lexicon's terms and exceptions in one pass over text normalized by ``fold``.

    When entries normalize to the same pattern, exceptions take precedence, then the term with the
    highest weight. "l" and "i" are treated as equal because "I" and "1" can substitute for either.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        terms = sorted(lexicon.weights, key=lexicon.weights.get)
        phrases = [*terms, *lexicon.exceptions]
        for index, (phrase, normalized) in enumerate(zip(phrases, fold(phrases))):
            if stripped := normalized.strip():
                pattern = f" {stripped}" if phrase.endswith("*") else normalized
                term = phrase if index < len(terms) else None
                payload = (len(pattern) - 2, len(stripped), term)
                self._automaton.add_word(pattern.replace("l", "i"), payload)
        self._automaton.make_automaton()

    def matches(self, normalized: str) -> Iterator[Match]:
        """Yield every term match that is not contained in an exception. Matches may overlap."""
        hits = (
            self._automaton.iter(normalized.replace("l", "i"))
            if len(self._automaton)
            else ()
        )
        spans = [
            (last - offset, last - offset + length, term)
            for last, (offset, length, term) in hits
        ]
        exception_spans = sorted(
            (start, end) for start, end, term in spans if term is None
        )
        running_max_end = [0, *accumulate((end for _, end in exception_spans), max)]
        for start, end, term in spans:
            if (
                term is not None
                and running_max_end[
                    bisect_right(exception_spans, (start, len(normalized)))
                ]
                < end
            ):
                yield start, end, term


def length_factor(normalized: str) -> float:
    """Return the match weight multiplier, which decays with the square root of the word count.

    This keeps incidental matches from inflating the score of a long text, without making it easy
    to hide abuse with padding.
    """
    return (1 + (normalized.count(" ") - 1) / _PRIOR_WORDS) ** -0.5


def with_toxicity(
    documents: DataFrame,
    lexicon: Lexicon,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``score`` in [0, 1], match details, and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently on its full, untruncated text, so duplicate rows get identical
    results and no shuffle is required. Null or empty text has no matches and is scored on the bias
    alone. Existing ``METRICS_SCHEMA`` and ``predicted`` columns are overwritten; all other columns
    pass through unchanged, including nulls.
    """
    scored_df = tasks.with_text_metrics(
        documents, text_col, partial(measure, lexicon), METRICS_SCHEMA
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def measure(lexicon: Lexicon, texts: pa.Array) -> Columns:
    """Compute the ``METRICS_SCHEMA`` columns for a batch of texts."""
    matcher = Matcher(lexicon)
    term_counts = []
    scaled_weights = []
    for normalized in fold(texts.to_pylist()):
        term_counts.append(Counter(term for _, _, term in matcher.matches(normalized)))
        total_weight = sum(
            lexicon.weights[term] * count for term, count in term_counts[-1].items()
        )
        scaled_weights.append(total_weight and total_weight * length_factor(normalized))
    return {
        "score": sigmoid(lexicon.bias + np.array(scaled_weights, float)),
        "n_matches": [counts.total() for counts in term_counts],
        "matched_terms": [sorted(counts.items()) for counts in term_counts],
    }
