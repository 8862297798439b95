"""Compute 64-bit word shingle hashes that are deterministic across machines."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lendwright.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    mix64,
)
from lendwright.llm.words import split_words


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ASCII-lowercased ``size``-word shingle. Return the hashes and per-text offsets.

    A text shorter than ``size`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Zero-pad each text so that a short text still forms one full shingle.
    padded = np.insert(word_hashes[words.ids], np.repeat(words.bounds[1:], size - 1), 0)
    hashes = padded.copy()
    for shift in range(1, size):
        hashes[:-shift] = hashes[:-shift] * GOLDEN_RATIO + padded[shift:]
    counts = np.maximum(words.counts() - size + 1, words.counts() > 0)
    starts = words.bounds[:-1] + (size - 1) * np.arange(len(texts))
    return mix64(hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_hashes``, but with each text's hashes deduplicated and sorted ascending."""
    hashes, bounds = shingle_hashes(texts, size)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[bounds[bounds < len(hashes)]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(
        reduce_rows(is_first_occurrence, bounds)
    )
