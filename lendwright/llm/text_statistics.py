"""Language-independent text statistics used as features by the quality classifier."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendwright.llm import tasks
from lendwright.llm.arrays import (
    lengths_to_offsets,
    code_points,
    from_binary,
    offsets_to_row_indices,
    reduce_rows,
)
from lendwright.llm.words import TextUnits, split_lines, split_words
from lendwright.workers import Columns

# Maps each statistic (a fraction of word characters) to the Unicode category prefix it counts.
_CHARACTER_CATEGORIES = {
    "upper_share": "Lu",
    "digit_share": "N",
    "punctuation_share": "P",
    "symbol_share": "S",
    "control_share": "C",
}
STATISTICS = (
    "word_count",
    "mean_word_length",
    "short_word_share",
    "repeated_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "words_per_line",
    "repeated_line_share",
    *_CHARACTER_CATEGORIES,
)
_SHORT_WORD_LENGTH = 3


def with_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text. All are 0 for null, empty or blank text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return tasks.with_text_metrics(documents, text_col, statistics, schema)


def statistics(texts: pa.Array) -> Columns:
    """Compute ``STATISTICS`` for a batch of texts. A *doubled* word equals the previous word."""
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = words.lengths()
    char_counts = reduce_rows(word_lengths, words.bounds)
    word_denom = np.maximum(words.counts(), 1)
    line_denom = np.maximum(lines.counts(), 1)
    category_shares = _character_counts(words) / np.maximum(char_counts, 1)[:, None]
    equals_previous = np.diff(words.keys(), prepend=-1) == 0
    return {
        "word_count": words.counts().astype(float),
        "mean_word_length": char_counts / word_denom,
        "short_word_share": reduce_rows(
            word_lengths <= _SHORT_WORD_LENGTH, words.bounds
        )
        / word_denom,
        "repeated_word_share": words.repeats() / word_denom,
        "doubled_word_share": reduce_rows(equals_previous, words.bounds) / word_denom,
        "repeated_pair_share": _bigrams(words).repeats() / word_denom,
        "words_per_line": words.counts() / line_denom,
        "repeated_line_share": lines.repeats() / line_denom,
        **dict(zip(_CHARACTER_CATEGORIES, category_shares.T)),
    }


def _bigrams(words: TextUnits) -> TextUnits:
    """Pair each word with the previous word, or with a sentinel at the start of a text."""
    previous_ids = np.roll(words.ids, 1).astype(np.int64)
    previous_ids[words.bounds[:-1][words.counts() > 0]] = -1
    bigrams = pa.array(
        previous_ids * len(words.vocabulary) + words.ids
    ).dictionary_encode()
    return TextUnits(bigrams.indices.to_numpy(), words.bounds, bigrams.dictionary)


def _character_counts(words: TextUnits) -> np.ndarray:
    """Count each text's word characters by category in ``_CHARACTER_CATEGORIES``."""
    codes = code_points(from_binary(words.vocabulary, np.uint8)[0].tobytes().decode())
    prefixes = [*_CHARACTER_CATEGORIES.values(), ""]
    category_by_code = np.bincount(codes)
    for code in np.flatnonzero(category_by_code):
        category = unicodedata.category(chr(code))
        category_by_code[code] = [
            category.startswith(prefix) for prefix in prefixes
        ].index(True)
    word_indices = offsets_to_row_indices(
        lengths_to_offsets(pc.utf8_length(words.vocabulary).to_numpy())
    )
    shape = (len(words.vocabulary), len(prefixes))
    counts_by_word = np.bincount(
        word_indices * shape[1] + category_by_code[codes], minlength=np.prod(shape)
    )
    counts_by_category = counts_by_word.reshape(shape).T[:-1].copy()
    return np.column_stack(
        [reduce_rows(counts[words.ids], words.bounds) for counts in counts_by_category]
    )
