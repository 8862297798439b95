"""b-bit MinHash sketches of shingle sets (Li and Koenig), with approximate and exact link tests."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from lendwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
    to_binary,
)
from lendwright.llm.linking import LinkTest
from lendwright.llm.shingles import shingle_sets
from lendwright.workers import Columns

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, signature binary, bands array<long>"
)
# Number of shingles hashed per batch, sized to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketching for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``threshold``. A signature keeps the low ``bits`` bits of each of ``minima`` MinHash
    values. The LSH bands and the estimate cutoff are derived so that each has a false negative rate
    of at most ``miss_rate`` at the threshold, and a much lower one for more similar pairs.
    The bound holds even if every text skips ``spare_bands`` of its bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 256
    bits: int = 2
    spare_bands: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.minima not in range(64, 1025, 64):
            raise ValueError(
                "the minima must fill whole 64-bit words, and be at most 1,024"
            )
        if not (0 < self.bits <= 32 and 0 < self.threshold <= 1):
            raise ValueError("need 1 to 32 bits, and a threshold above 0 and at most 1")
        if not self._bands_suffice(1):
            raise ValueError(
                f"{self.minima} minima are too few for this threshold and miss rate"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies ``miss_rate``."""
        return max(filter(self._bands_suffice, range(1, self.minima + 1)))

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to proceed to exact verification."""
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        return self._corrected(self._fewest_successes(self.minima, match_prob))

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns. Equal shingle sets have equal fingerprints.

        A signature is ``bits`` bit planes, each packed into 64-bit words. Band keys use the full
        MinHash values, since a few low bits would make unrelated texts collide in a large corpus.
        """
        hashes, offsets = shingle_sets(texts, self.shingle_words)
        minima = self._minima(hashes, offsets)
        planes = np.stack([minima >> bit & 1 for bit in range(self.bits)], axis=1)
        packed = np.packbits(planes.astype(bool), axis=2)
        n_bands = self.minima // self.band_rows
        row_offsets = np.arange(len(texts) + 1, dtype=np.int32)
        band_keys = (
            minima[:, : n_bands * self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
        )
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
            ],
            "signature": to_binary(packed.ravel(), row_offsets * packed[0].size),
            "bands": pa.ListArray.from_arrays(
                row_offsets * n_bands, band_keys.view(np.int64)
            ),
        }

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity to each candidate. Signatures are rows of 64-bit words."""
        planes = (candidates ^ signature).reshape(len(candidates), self.bits, -1)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.minima - n_mismatches)

    def likely_links(self, words: np.ndarray, offsets: np.ndarray) -> LinkTest:
        """Build an approximate test on signatures that accepts pairs that may meet the threshold."""
        signatures = words.reshape(len(offsets) - 1, -1)
        cutoff = self.least_estimate
        return (
            lambda index, candidates: self.estimate(
                signatures[index], signatures[candidates]
            )
            >= cutoff
        )

    def exact_links(self, hashes: np.ndarray, offsets: np.ndarray) -> LinkTest:
        """Build an exact Jaccard test on full shingle sets, using integer arithmetic."""
        overlaps = _OverlapIndex(hashes, offsets)
        ratio = Fraction(self.threshold).limit_denominator(10**6)

        def is_linked(index: int, candidates: np.ndarray) -> np.ndarray:
            intersection_sizes, union_sizes = overlaps.intersections_and_unions(
                index, candidates
            )
            return (
                intersection_sizes * ratio.denominator >= union_sizes * ratio.numerator
            )

        return is_linked

    def _bands_suffice(self, band_rows: int) -> bool:
        return (
            self._fewest_successes(self.minima // band_rows, self.threshold**band_rows)
            > self.spare_bands
        )

    def _fewest_successes(self, trials: int, prob: float) -> int:
        """Return the largest k such that P(X < k) <= ``miss_rate`` for a binomial variable X."""
        pmf = (
            math.comb(trials, n) * prob**n * (1 - prob) ** (trials - n)
            for n in range(trials)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity, correcting for random low-bit collisions."""
        collision_prob = 0.5**self.bits
        return (n_matches / self.minima - collision_prob) / (1 - collision_prob)

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under each multiplicative hash, then mix its bits."""
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64))
        minima = np.zeros((self.minima, len(offsets) - 1), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        batch_splits = (
            np.flatnonzero(np.diff(offsets[non_empty] // _HASH_BATCH_SIZE)) + 1
        )
        for set_ids in np.split(non_empty, batch_splits) if len(non_empty) else ():
            values = (
                hashes[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]].astype(np.uint32)
                | 1
            )
            starts = offsets[set_ids] - offsets[set_ids[0]]
            permuted = np.empty_like(values)
            for row, factor in zip(minima, seeds.astype(np.uint32) | 1):
                row[set_ids] = np.minimum.reduceat(
                    np.multiply(values, factor, out=permuted), starts
                )
        return mix64(minima.T + seeds)


class _OverlapIndex:
    """Index for exact intersection and union sizes between the shingle sets of a tile.

    Each set is stored as its symmetric difference from the consensus, the shingles present in a
    majority of sets. Near duplicates differ from it by only a few shingles regardless of length.
    An inverted index from those shingles to their sets counts the overlap between two differences.
    """

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray) -> None:
        self._sizes = np.diff(offsets)
        set_ids = offsets_to_row_indices(offsets)
        shingles = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_majority = 2 * np.bincount(shingles) > len(self._sizes)
        consensus = np.flatnonzero(is_majority)
        in_consensus = is_majority[shingles]
        is_missing = np.ones((len(self._sizes), len(consensus)), bool)
        is_missing[
            set_ids[in_consensus], (np.cumsum(is_majority) - 1)[shingles[in_consensus]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~in_consensus], missing_rows])
        shingles = np.concatenate([shingles[~in_consensus], consensus[missing_cols]])

        self._differences = np.bincount(set_ids, minlength=len(self._sizes))
        self._set_bounds = lengths_to_offsets(self._differences)
        self._shingles_by_set = shingles[np.argsort(set_ids, kind="stable")]
        self._holders = np.bincount(shingles)
        self._shingle_bounds = lengths_to_offsets(self._holders)
        self._sets_by_shingle = set_ids[np.argsort(shingles)]

    def intersections_and_unions(
        self, index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        delta = self._shingles_by_set[
            self._set_bounds[index] : self._set_bounds[index + 1]
        ]
        postings = self._sets_by_shingle[
            concat_ranges(self._shingle_bounds[delta], self._holders[delta])
        ]
        delta_overlap = np.bincount(postings, minlength=len(self._sizes))[candidates]
        sym_diff_sizes = (
            self._differences[index] + self._differences[candidates] - 2 * delta_overlap
        )
        total_sizes = self._sizes[index] + self._sizes[candidates]
        return (total_sizes - sym_diff_sizes) // 2, (total_sizes + sym_diff_sizes) // 2
