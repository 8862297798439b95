"""Split a batch of texts into dictionary-encoded words or lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_rows,
)


@dataclass(frozen=True)
class TextUnits:
    """Words or lines of a batch of texts, as ``vocabulary`` indices with per-text offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of units in each text."""
        return np.diff(self.bounds)

    def lengths(self) -> np.ndarray:
        """Return the length of each unit in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy().astype(np.int64)[self.ids]

    def keys(self) -> np.ndarray:
        """Return an integer key per unit, shared only by identical units in the same text."""
        return offsets_to_row_indices(self.bounds) * len(self.vocabulary) + self.ids

    def repeats(self) -> np.ndarray:
        """Count the duplicate units in each text, excluding first occurrences."""
        return reduce_rows(np.diff(np.sort(self.keys()), prepend=-1) == 0, self.bounds)


def split_words(texts: pa.Array) -> TextUnits:
    """Split texts into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    parts = pc.ascii_split_whitespace(texts)
    return _encode_units(parts, pc.not_equal(parts.values, ""))


def split_lines(texts: pa.Array) -> TextUnits:
    """Split texts on line feeds, dropping blank lines and leaving the rest untrimmed."""
    parts = pc.split_pattern(texts, "\n")
    is_blank = pc.or_(pc.equal(parts.values, ""), pc.ascii_is_space(parts.values))
    return _encode_units(parts, pc.invert(is_blank))


def _encode_units(parts: pa.ListArray, mask: pa.BooleanArray) -> TextUnits:
    encoded = parts.values.filter(mask).dictionary_encode()
    offsets = lengths_to_offsets(mask.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    return TextUnits(encoded.indices.to_numpy(), offsets, encoded.dictionary)
