"""Sample distinct SentencePiece segmentations of each text for subword regularization.

Adding Gumbel noise to each segmentation's log-probability and taking the top k samples without
replacement. A* search finds the top k without enumerating the rest (Maddison et al., Kool et al.).
A hypothesis is a prefix whose priority is the maximum perturbed score of any completion. The
lattice's exact probabilities allow priorities to be sampled top-down: one child inherits its
parent's priority, and its siblings get truncated Gumbel values. Each hypothesis popped from the
agenda therefore expands directly into a full segmentation, adding its siblings to the agenda.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from lendwright.llm import tasks
from lendwright.llm.arrays import GOLDEN_RATIO, lengths_to_offsets, concat_ranges, mix64
from lendwright.llm.lattice import NAT_UNIT, Lattice, vocabulary_for
from lendwright.workers import Columns, map_partitions, ship_library

SAMPLE_SCHEMA = "sample int, ids array<int>, log_prob double, perturbed_score double, log_inclusion double"
# A hypothesis is a prefix of an earlier sample of a text, extended by one edge at a given position.
_HYPOTHESIS_DTYPE = np.dtype(
    [(name, np.int64) for name in ("text", "sample", "place", "edge")]
    + [("priority", np.float64)]
)
# Gumbel noise generated from 53 random bits spans under 41 nats. Siblings this much less likely
# than those at the start of a descent cannot outscore them, so they are pruned from the agenda.
_HORIZON = int(60 / NAT_UNIT)
# Knuth's 64-bit linear congruential generator supplies subsequent random values within a run.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    n_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_samples`` distinct segmentations per full text, as the key and ``SAMPLE_SCHEMA``.

    ``sample`` is the 1-based sampling order. ``log_prob`` is the segmentation's log-probability;
    a lower ``alpha`` flattens the distribution. ``log_inclusion`` is the log inclusion probability
    given the best unsampled score; dividing by that probability makes weighted sums unbiased.

    Samples depend only on ``seed``, the key and the text, so they are stable across duplicate rows,
    task retries and repartitioning. Null keys are treated like any other key. A text with too few
    segmentations returns all of them, each with ``log_inclusion`` 0; null or empty text has one,
    with no ids. Other columns are ignored, empty input gives empty output, and there is no shuffle.
    """
    model_file = tasks.broadcast_model_file(documents.sparkSession, model_path)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in tasks.slice_batches(batches):
            lattice = Lattice(
                vocabulary_for(model_file.value), batch["text"].to_pylist(), alpha
            )
            search = PerturbedSearch(lattice, batch["seed"].to_numpy().view(np.uint64))
            for rows, columns in search.run(n_samples):
                yield {"key": batch["key"].take(rows), **columns}

    keyed_df = documents.select(
        key_col, xxhash64(key_col, lit(seed)), tasks.sanitize_text(text_col)
    )
    schema = f"key {keyed_df.schema[0].dataType.simpleString()}, {SAMPLE_SCHEMA}"
    samples_df = map_partitions(
        keyed_df.toDF("key", "seed", "text"), sample_partition, schema
    )
    return samples_df.withColumnRenamed("key", key_col)


def with_decoded_text(
    segmentations: DataFrame,
    model_path: str,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``text_col`` with the decoded piece ids. A null list decodes to null.

    The result matches the original text whenever the model's normalization is lossless.
    """
    ship_library(segmentations.sparkSession)
    model_file = tasks.broadcast_model_file(segmentations.sparkSession, model_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        processor = vocabulary_for(model_file.value).processor
        texts = [
            processor.decode(ids.as_py()) if ids.is_valid else None for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    return segmentations.withColumn(text_col, decode(ids_col))


class PerturbedSearch:
    """Gumbel-perturbed A* search, vectorized across all texts in a lattice."""

    def __init__(self, lattice: Lattice, seeds: np.ndarray) -> None:
        self._lattice, self._seeds = lattice, seeds
        self._starts = lattice.text_bounds[:-1]
        self._ends = lattice.text_bounds[1:]
        # For each completed sample, the edge chosen at each position in the batch, or -1.
        self._paths: list[np.ndarray] = []
        roots = self._agenda = np.zeros(len(seeds), _HYPOTHESIS_DTYPE)
        roots["text"], roots["place"], roots["edge"] = (
            np.arange(len(seeds)),
            self._starts,
            -1,
        )
        roots["priority"] = _gumbel(mix64(seeds))

    def run(self, n_samples: int) -> Iterator[tuple[np.ndarray, Columns]]:
        """Yield the sampled texts' indices and ``SAMPLE_SCHEMA`` columns for each sample number."""
        results = []
        while len(best := self._pop_best()) and len(results) < n_samples:
            results.append((best, *self._descend(best)))
        thresholds = np.full(len(self._seeds), -np.inf)
        thresholds[best["text"]] = best["priority"]
        for sample_number, (best, ids, log_prob) in enumerate(results, 1):
            columns = {
                "sample": np.full(len(best), sample_number, np.int32),
                "ids": ids,
                "log_prob": log_prob,
                "perturbed_score": best["priority"],
                "log_inclusion": _gumbel_log_survival(
                    log_prob - thresholds[best["text"]]
                ),
            }
            yield best["text"], columns

    def _pop_best(self) -> np.ndarray:
        """Pop the highest-priority hypothesis for each text from the agenda."""
        text_ids = self._agenda["text"]
        priorities = self._agenda["priority"]
        max_priority = np.full(len(self._seeds), -np.inf)
        np.maximum.at(max_priority, text_ids, priorities)
        best_indices = np.flatnonzero(
            (priorities == max_priority[text_ids]) & (priorities > -np.inf)
        )
        best_indices = best_indices[
            np.unique(text_ids[best_indices], return_index=True)[1]
        ]
        best = self._agenda[best_indices]
        priorities[best_indices] = -np.inf
        return best

    def _descend(self, best: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Expand hypotheses into full segmentations and return their ids and log-probabilities."""
        lattice, text_ids = self._lattice, best["text"]
        starts = self._starts[text_ids]
        prefix_ends = best["place"]
        path = np.full(lattice.text_bounds[-1], -1, np.int32)
        for sample_index, prev_path in enumerate(self._paths):
            prefixes = concat_ranges(
                starts, (best["place"] - starts) * (best["sample"] == sample_index)
            )
            path[prefixes] = prev_path[prefixes]
        if self._paths:
            path[best["place"]] = best["edge"]
            prefix_ends = best["place"] + lattice.length[best["edge"]]
            nodes = lattice.target[best["edge"]]
            self._walk(
                path, text_ids[nodes >= 0], prefix_ends[nodes >= 0], nodes[nodes >= 0]
            )
        first_run, end_run = np.searchsorted(
            lattice.run_starts, [prefix_ends, self._ends[text_ids]]
        )
        runs = concat_ranges(first_run, end_run - first_run)
        run_text_ids = np.repeat(text_ids, end_run - first_run)
        self._walk(
            path, run_text_ids, lattice.run_starts[runs], lattice.run_nodes[runs]
        )

        positions = np.flatnonzero(path >= 0)
        edges = path[positions].astype(np.intp)
        cum_cost = lengths_to_offsets(lattice.surprisal[edges])
        begin, suffix_begin, end = np.searchsorted(
            positions, [starts, prefix_ends, self._ends[text_ids]]
        )
        n_steps = (
            np.minimum(
                np.searchsorted(cum_cost, cum_cost[suffix_begin] + _HORIZON), end
            )
            - suffix_begin
        )
        steps = concat_ranges(suffix_begin, n_steps)
        parent_indices = np.repeat(np.arange(len(best)), n_steps)
        prefix_cost = cum_cost[steps] - cum_cost[begin][parent_indices]
        self._push_siblings(
            best.take(parent_indices), positions[steps], edges[steps], prefix_cost
        )
        self._paths.append(path)
        ids = pa.ListArray.from_arrays(
            lengths_to_offsets(end - begin), lattice.piece[edges]
        )
        return ids, (cum_cost[begin] - cum_cost[end]) * NAT_UNIT

    def _walk(
        self,
        path: np.ndarray,
        text_ids: np.ndarray,
        positions: np.ndarray,
        nodes: np.ndarray,
    ) -> None:
        """Sample the edges that inherit the priority, from each node to the end of its run."""
        lattice = self._lattice
        random_bits = self._draws(text_ids, positions)
        while len(positions):
            edges = lattice.first_edge[nodes]
            pending = np.flatnonzero(random_bits > lattice.last_draw[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    random_bits[pending] > lattice.last_draw[edges[pending]]
                ]
            path[positions] = edges
            nodes = lattice.target[edges]
            active = np.flatnonzero(nodes >= 0)
            positions = positions[active] + lattice.length[edges[active]]
            nodes = nodes[active]
            random_bits = random_bits[active] * _MULTIPLIER + _INCREMENT

    def _push_siblings(
        self,
        parents: np.ndarray,
        positions: np.ndarray,
        chosen_edges: np.ndarray,
        prefix_cost: np.ndarray,
    ) -> None:
        """Push the unchosen edges onto the agenda, truncating each priority at its parent's."""
        lattice = self._lattice
        nodes = lattice.source[chosen_edges]
        n_siblings = lattice.n_edges[nodes] - 1
        step = np.repeat(np.arange(len(nodes)), n_siblings)
        edges = concat_ranges(lattice.first_edge[nodes], n_siblings)
        edges += edges >= chosen_edges[step]

        siblings = parents.take(step)
        siblings["sample"] = len(self._paths)
        siblings["place"], siblings["edge"] = positions[step], edges
        random_bits = self._draws(parents["text"], positions)[step] + lattice.length[
            edges
        ].astype(np.uint64)
        raw_scores = (
            _gumbel(mix64(random_bits))
            - (prefix_cost[step] + lattice.surprisal[edges]) * NAT_UNIT
        )
        siblings["priority"] = -np.logaddexp(-siblings["priority"], -raw_scores)
        self._agenda = np.concatenate([self._agenda, siblings])

    def _draws(self, text_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Derive random bits from the text's seed, the position in it, and the sample number."""
        stream_seeds = mix64(self._seeds + np.uint64(len(self._paths) + 1))
        base_states = stream_seeds - self._starts.view(np.uint64) * GOLDEN_RATIO
        return mix64(base_states[text_ids] + positions.view(np.uint64) * GOLDEN_RATIO)


def _gumbel(bits: np.ndarray) -> np.ndarray:
    return -np.log(-np.log((bits >> 11 | 1) * 2.0**-53))


def _gumbel_log_survival(margin: np.ndarray) -> np.ndarray:
    """Return the log-probability that ``margin`` plus Gumbel noise is positive."""
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    )
