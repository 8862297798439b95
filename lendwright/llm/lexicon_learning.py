"""Learn a toxicity lexicon from labelled documents: its terms, exceptions and weights."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, zeroifnull

from lendwright.llm import tasks
from lendwright.llm.arrays import offsets_to_row_indices, reduce_rows
from lendwright.llm.folding import fold
from lendwright.llm.labels import training_sample
from lendwright.llm.lasso import fit_logistic
from lendwright.llm.shingles import shingle_hashes
from lendwright.llm.toxicity import Lexicon, Matcher, length_factor
from lendwright.sources.scratch import materialized
from lendwright.workers import Columns, map_partitions

_STEM_LENGTHS = range(4, 9)
_MIN_OCCURRENCES = 3
# Minimum fraction of a term's occurrences that must be in toxic documents.
_MIN_PRECISION = 0.75
_LASSO, _RIDGE = 0.02, 0.01


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    exceptions: Sequence[str] = (),
    max_training_rows: int = 20_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Fit a lexicon on at most ``max_training_rows`` documents from ``training_sample``.

    1. Select as terms the ``max_terms`` words and stems most strongly associated with toxicity.
    2. Extend ``exceptions`` with words and bigrams around a term that recur in clean documents
       and never occur in toxic ones.
    3. Fit non-negative weights by logistic regression on the remaining matches.

    Near duplicates are approximately deduplicated, so words specific to one cluster are not
    mistaken for toxic terms. If either class is absent, the lexicon has no terms and flags no text.
    """
    sample = training_sample(documents, labels, label_col, max_training_rows)
    hashed = tasks.with_text_metrics(
        sample, "text", _fold_and_hash, "text string, family long"
    )
    n_partitions = documents.sparkSession.sparkContext.defaultParallelism
    deduplicated = hashed.groupBy("family", "label").agg(F.min("text").alias("text"))
    with materialized(deduplicated.repartition(n_partitions, "family")) as folded:
        lexicon = Lexicon(
            dict.fromkeys(_select_terms(folded, max_terms), 1.0), tuple(exceptions)
        )
        if not lexicon.weights:
            return lexicon
        all_exceptions = (*exceptions, *_select_exceptions(folded, lexicon, max_terms))
        return _fit_weights(
            folded, replace(lexicon, exceptions=all_exceptions), max_training_rows
        )


def _fold_and_hash(texts: pa.Array) -> Columns:
    """Return each folded text and a MinHash value that its near duplicates are likely to share."""
    min_hashes = reduce_rows(*shingle_hashes(texts, 3), np.minimum)
    return {"text": fold(texts.to_pylist()), "family": min_hashes.view(np.int64)}


def _count_phrases(
    folded: DataFrame, extract_phrases: Callable[[str], Iterable[str]]
) -> DataFrame:
    """Count each phrase from ``extract_phrases`` separately for toxic and clean documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            counts_by_label = Counter(), Counter()
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                counts_by_label[label].update(extract_phrases(text))
            for label, counts in enumerate(counts_by_label):
                freqs = np.fromiter(counts.values(), np.int64)
                yield {
                    "phrase": list(counts),
                    "toxic": freqs * label,
                    "clean": freqs * (1 - label),
                }

    partial_counts = map_partitions(
        folded, count_partition, "phrase string, toxic long, clean long"
    )
    return partial_counts.groupBy("phrase").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )


def _words_and_stems(folded: str) -> list[str]:
    """Return the distinct words, followed by each word's stems. Shared stems are repeated."""
    words = set(folded.split())
    return [
        *words,
        *(word[:n] + "*" for n in _STEM_LENGTHS for word in words if len(word) >= n),
    ]


def _select_terms(folded: DataFrame, max_terms: int) -> list[str]:
    """Select phrases significantly associated with toxicity, correcting for multiple testing."""
    toxic, clean = col("toxic"), col("clean")
    frequent = _count_phrases(folded, _words_and_stems).filter(
        toxic + clean >= _MIN_OCCURRENCES
    )
    with materialized(frequent) as counts:
        n_tests, toxic_total, clean_total = counts.agg(
            F.count("*"), F.sum(toxic), F.sum(clean)
        ).first()
        if not (toxic_total and clean_total):
            return []
        base_rate = toxic_total / (toxic_total + clean_total)
        precision = toxic / (toxic + clean)
        log_likelihood_ratio = toxic * log(precision / base_rate) + zeroifnull(
            clean * log((1 - precision) / (1 - base_rate))
        )
        candidates = counts.filter(precision >= max(_MIN_PRECISION, base_rate))
        candidates = candidates.filter(log_likelihood_ratio >= math.log(n_tests))
        top_terms = candidates.orderBy(log_likelihood_ratio.desc(), "phrase").limit(
            max_terms
        )
        return _drop_redundant_terms(
            {phrase: tuple(freqs) for phrase, *freqs in top_terms.collect()}
        )


def _drop_redundant_terms(counts: dict[str, tuple[int, int]]) -> list[str]:
    """Drop stems with the same counts as a longer term, then terms no more precise than a stem."""

    def get_stems(phrase: str) -> set[str]:
        return set(_words_and_stems(phrase.rstrip("*"))[1:]) & counts.keys() - {phrase}

    def precision(phrase: str) -> float:
        return counts[phrase][0] / sum(counts[phrase])

    redundant_stems = {
        stem
        for phrase in counts
        for stem in get_stems(phrase)
        if counts[stem] == counts[phrase]
    }
    return [
        phrase
        for phrase in counts
        if phrase not in redundant_stems
        and all(
            precision(stem) < precision(phrase)
            for stem in get_stems(phrase) - redundant_stems
        )
    ]


def _select_exceptions(
    folded: DataFrame, lexicon: Lexicon, max_phrases: int
) -> list[str]:
    matcher = Matcher(lexicon)

    def extract_contexts(text: str) -> set[str]:
        contexts = set()
        for start, end, _ in matcher.matches(text):
            end = text.find(" ", end)
            prev_start = text.rfind(" ", 0, start - 1) + 1
            next_end = max(text.find(" ", end + 1), end)
            contexts |= {
                text[start:end],
                text[prev_start:end].strip(),
                text[start:next_end],
            }
        return contexts

    counts = _count_phrases(folded, extract_contexts)
    clean_only = counts.filter((col("toxic") == 0) & (col("clean") >= _MIN_OCCURRENCES))
    most_frequent = clean_only.orderBy(desc("clean"), "phrase").limit(max_phrases)
    return [row.phrase for row in most_frequent.collect()]


def _fit_weights(folded: DataFrame, lexicon: Lexicon, max_rows: int) -> Lexicon:
    matcher = Matcher(lexicon)
    term_to_id = {term: term_id for term_id, term in enumerate(lexicon.weights)}

    def extract_features(texts: pa.Array) -> Columns:
        rows = []
        for text in texts.to_pylist():
            counts = Counter(term_to_id[term] for _, _, term in matcher.matches(text))
            factor = length_factor(text)
            rows.append(
                [(term_id, count * factor) for term_id, count in counts.items()]
            )
        return {"features": rows}

    features_df = tasks.with_text_metrics(
        folded, "text", extract_features, "features map<int, double>"
    )
    table = (
        features_df.drop("text").orderBy("family", "label").limit(max_rows).toArrow()
    )
    entries = table["features"].combine_chunks()
    rows = offsets_to_row_indices(entries.offsets.to_numpy())
    term_ids = entries.keys.to_numpy()
    values = entries.items.to_numpy()
    columns = [
        (rows[term_ids == term_id], values[term_ids == term_id])
        for term_id in term_to_id.values()
    ]
    bias, weights = fit_logistic(
        columns,
        table["label"].to_numpy(),
        np.ones(table.num_rows),
        _LASSO,
        _RIDGE,
        lowest_weight=0,
    )
    positive_weights = {
        term: float(weight) for term, weight in zip(term_to_id, weights) if weight > 0
    }
    return Lexicon(positive_weights, lexicon.exceptions, bias)
