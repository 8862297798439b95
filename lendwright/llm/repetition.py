"""Quality filters that detect repeated passages with a word-level suffix array.

Adjacent entries in the suffix array share a longest common prefix (LCP). A run of entries with an
LCP of at least n is an *LCP interval*: all occurrences of one n-word passage. The deepest interval
containing a suffix gives the longest repeat starting at that position. A repeat is *maximal* if it
is not just a suffix of the repeat starting one word earlier. The union of the maximal repeats
covers all repeated content in the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from lendwright.llm import tasks
from lendwright.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_row_indices,
    reduce_rows,
)
from lendwright.llm.words import TextUnits, split_lines, split_words
from lendwright.workers import Columns

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_maximal_repeats long, longest_repeat long, covered_chars long,"
    " repeat_spans array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. A value equal to a threshold passes."""

    min_words: int = 50
    # At most this percentage of words may fall in repeated n-grams of length ``window_words``.
    window_words: int = 3
    max_window_pct: int = 50
    # Repeats of ``passage_words`` or more may cover at most this percentage of word characters.
    passage_words: int = 10
    max_covered_pct: int = 30
    max_repeat_words: int = 200


def with_repetition_verdicts(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add the ``METRICS_SCHEMA`` columns, ``covered_fraction``, ``base_failed`` and ``kept``.

    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in n-grams that occur at least twice, including first occurrences.
    - ``longest_repeat``: word count of the longest repeated passage; occurrences may overlap.
    - ``n_maximal_repeats``: occurrences of maximal repeats of at least ``passage_words`` words.
      ``repeat_spans`` is their union as word offsets; ``covered_chars`` counts its word characters.
    - ``base_failed``: too few words, or too many in repeated n-grams. ``kept`` also requires the
      covered fraction and the longest repeat to be within their thresholds.

    Each row is evaluated independently on its full text, so duplicate rows get identical results
    and there is no shuffle. Null, empty or blank text has all metrics 0 and fails the filter.
    Existing columns with these names are overwritten; all others pass through, including nulls.
    """
    metrics_df = tasks.with_text_metrics(
        documents, text_col, partial(measure, rules), METRICS_SCHEMA
    )
    n_words = col("n_words")
    word_chars = col("word_chars")
    covered_chars = col("covered_chars")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_pct * n_words
    )
    within_limits = (100 * covered_chars <= rules.max_covered_pct * word_chars) & (
        col("longest_repeat") <= rules.max_repeat_words
    )
    return metrics_df.withColumns(
        {
            "covered_fraction": covered_chars / greatest(word_chars, lit(1)),
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def drop_repetitive(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``with_repetition_verdicts``, with their columns unchanged."""
    apply_rules = partial(with_repetition_verdicts, rules=rules)
    return tasks.filter_by_text(documents, text_col, apply_rules, col("kept"))


def measure(rules: RepetitionRules, texts: pa.Array) -> Columns:
    """Compute the ``METRICS_SCHEMA`` columns for a batch of texts."""
    words = split_words(texts)
    repeat_lengths = longest_repeats(words)
    char_offsets = lengths_to_offsets(words.lengths())
    text_bytes, byte_bounds = from_binary(texts, np.uint8)

    def sum_per_text(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return reduce_rows(values, np.searchsorted(positions, words.bounds))

    maximal_starts = np.flatnonzero(np.diff(repeat_lengths, prepend=0) >= 0)
    passage_starts = maximal_starts[
        repeat_lengths[maximal_starts] >= rules.passage_words
    ]
    window_starts, window_ends = _merge_intervals(
        maximal_starts[repeat_lengths[maximal_starts] >= rules.window_words],
        repeat_lengths,
    )
    starts, ends = _merge_intervals(passage_starts, repeat_lengths)
    span_bounds = np.searchsorted(starts, words.bounds)
    text_starts = words.bounds[offsets_to_row_indices(span_bounds)]
    endpoints = [
        (endpoint - text_starts).astype(np.int32) for endpoint in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    return {
        "n_words": words.counts(),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[text_bytes]), byte_bounds)
        ),
        "n_dup_lines": split_lines(texts).repeats(),
        "n_repeat_words": sum_per_text(window_ends - window_starts, window_starts),
        "n_maximal_repeats": np.diff(np.searchsorted(passage_starts, words.bounds)),
        "longest_repeat": reduce_rows(repeat_lengths, words.bounds, np.maximum),
        "covered_chars": sum_per_text(
            char_offsets[ends] - char_offsets[starts], starts
        ),
        "repeat_spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
    }


def longest_repeats(words: TextUnits) -> np.ndarray:
    """Return the length of the longest passage starting at each word that repeats in its text."""
    # A unique sentinel after each text lets the whole batch share one suffix array.
    sentinels = -np.arange(1, len(words.bounds))
    keys = np.insert(words.keys(), words.bounds[1:], sentinels)
    suffixes, lcp = suffix_array(keys)
    repeat_lengths = np.empty(len(keys), np.int64)
    repeat_lengths[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    return repeat_lengths[keys >= 0]


def suffix_array(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``keys`` and each suffix's LCP with its predecessor.

    The last key must be unique. Uses prefix doubling, re-sorting only the suffixes still tied at
    each step. The LCP is then accumulated from each step's ranks, longest prefix first.
    """
    size = len(keys)
    suffixes, tied = np.arange(size), np.arange(size)
    ranks: list[np.ndarray] = []
    rank = np.zeros(size, np.int32)
    while len(tied):
        order = np.argsort(keys)
        reordered = suffixes[tied] = suffixes[tied][order]
        keys = keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank = rank.copy()
        rank[reordered] = np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0))
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        reordered = reordered[still_tied]
        keys = rank[reordered] * np.int64(size) + rank[reordered + (1 << len(ranks))]
        ranks.append(rank)

    lcp = np.zeros(size, np.int64)
    match_indices = np.flatnonzero(np.diff(ranks[0][suffixes]) == 0) + 1
    prev_pos = suffixes[match_indices - 1]
    curr_pos = suffixes[match_indices]
    for step in reversed(range(len(ranks) - 1)):
        equal = np.flatnonzero(ranks[step][prev_pos] == ranks[step][curr_pos])
        prev_pos[equal] += 1 << step
        curr_pos[equal] += 1 << step
    lcp[match_indices] = curr_pos - suffixes[match_indices]
    return suffixes, lcp


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping maximal repeats. Both starts and ends must be in ascending order."""
    ends = starts + lengths[starts]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
