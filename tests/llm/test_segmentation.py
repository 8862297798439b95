"""Tests for segmentation sampling against exhaustive enumeration."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from lendwright.llm.arrays import mix64
from lendwright.llm.lattice import Lattice, vocabulary_for
from lendwright.llm.queries import tokenizer_path
from lendwright.llm.segmentation import (
    PerturbedSearch,
    sample_segmentations,
    with_decoded_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

MODEL_PATH = tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_for(Path(MODEL_PATH).read_bytes())


def enumerate_segmentations(vocabulary, text, alpha):
    """Map every segmentation of the text to its probability."""
    processor = vocabulary.processor

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:size])) != processor.unk_id():
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[size:])
                )

    segmentations = list(iter_segmentations(processor.normalize(text)))
    weights = np.exp(
        [alpha * vocabulary.log_probs[list(ids)].sum() for ids in segmentations]
    )
    return dict(zip(segmentations, weights / weights.sum()))


def draw_segmentation_samples(vocabulary, text, alpha, num_samples, repeats):
    """Return a list of [ids, log_prob, log_inclusion] samples for each of `repeats` seeds."""
    lattice = Lattice(vocabulary, [text] * repeats, alpha)
    results = [[] for _ in range(repeats)]
    search = PerturbedSearch(lattice, mix64(np.arange(repeats, dtype=np.uint64)))
    for rows, columns in search.run(num_samples):
        ids = map(tuple, columns["ids"].to_pylist())
        for row, *sample in zip(
            rows, ids, columns["log_prob"], columns["log_inclusion"]
        ):
            results[row].append(sample)
    return results


def test_large_sample_size_returns_all_segmentations(vocabulary):
    expected = enumerate_segmentations(vocabulary, "the  cat", 0.3)
    for samples in draw_segmentation_samples(
        vocabulary, "the  cat", 0.3, len(expected) + 5, repeats=3
    ):
        assert len(samples) == len(expected) and {sample[2] for sample in samples} == {
            0
        }
        assert {ids: np.exp(log_prob) for ids, log_prob, _ in samples} == pytest.approx(
            expected
        )


def test_pair_frequencies_match_sampling_without_replacement(vocabulary):
    probs = enumerate_segmentations(vocabulary, "an old", 0.15)
    repeats = 40_000
    draws = draw_segmentation_samples(vocabulary, "an old", 0.15, 2, repeats)
    pair_counts = Counter((first[0], second[0]) for first, second in draws)
    for first, first_prob in probs.items():
        for second, second_prob in probs.items():
            expected = (
                repeats
                * first_prob
                * second_prob
                / (1 - first_prob)
                * (first != second)
            )
            assert abs(
                pair_counts[first, second] - expected
            ) <= 5 * expected**0.5 + 3 * (first != second)


def test_inclusion_probabilities_give_unbiased_estimates(vocabulary):
    probs = enumerate_segmentations(vocabulary, "many words", 0.2)
    estimates = [
        sum(
            len(ids) * np.exp(log_prob - log_inclusion)
            for ids, log_prob, log_inclusion in samples
        )
        for samples in draw_segmentation_samples(
            vocabulary, "many words", 0.2, 4, repeats=20_000
        )
    ]
    mean_length = sum(len(ids) * prob for ids, prob in probs.items())
    assert np.mean(estimates) == pytest.approx(mean_length, rel=0.015)


def test_samples_are_distinct_and_decode_to_original_text(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(n, n) for n in range(1, 40)]
        + [generate_text(330_000, 1)]
    )
    docs_df = make_documents_df(spark, texts).withColumn("ids", lit("clash"))
    decoded_df = with_decoded_text(
        sample_segmentations(docs_df, MODEL_PATH), MODEL_PATH
    )
    rows = decoded_df.withColumn("ids", xxhash64("ids")).collect()
    short_text_counts = {None: 1, "": 1, EDGE_CASE_TEXTS[2]: 2}
    for doc_id, text in enumerate(texts):
        doc_rows = sorted(
            (row for row in rows if row.doc_id == doc_id), key=lambda row: row.sample
        )
        assert (
            len({row.ids for row in doc_rows})
            == len(doc_rows)
            == short_text_counts.get(text, 3)
        )
        assert all(row.text == (text or "") and row.log_prob <= 0 for row in doc_rows)
        assert all(-np.inf < row.log_inclusion <= 0 for row in doc_rows)
        assert doc_rows == sorted(doc_rows, key=lambda row: -row.perturbed_score)


def test_samples_depend_only_on_seed_key_and_text(spark):
    text = generate_text(100, 1)

    def count_samples(rows, seed=0):
        samples_df = sample_segmentations(
            make_documents_df(spark, rows).coalesce(1), MODEL_PATH, seed=seed
        )
        return Counter(
            (row.doc_id, tuple(row.ids), *row[3:]) for row in samples_df.collect()
        )

    single_doc_counts = count_samples([(5, text)])
    batch_counts = count_samples(
        [(1, generate_text(77, 2)), (5, text), (None, text), (5, text), (6, text)]
    )
    assert [batch_counts[sample] for sample in single_doc_counts] == [2, 2, 2]
    assert (
        len({ids for _, ids, *_ in batch_counts + count_samples([(5, text)], seed=1)})
        == 15
    )
    assert not count_samples([]) and len(count_samples([None, ""])) == 2
