"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lendwright.llm.arrays import from_binary
from lendwright.llm.components import connected_components
from lendwright.llm.minhash import MinHash
from lendwright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from lendwright.llm.shingles import shingle_sets
from lendwright.operators import joins
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)

MINHASH = MinHash(shingle_words=3, threshold=0.85)


def shingles_of(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))}


def is_near_duplicate(left, right):
    return bool(left) and 100 * len(left & right) >= 85 * len(left | right)


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def texts():
    """Build a corpus of near-duplicate edge cases.

    Includes exact duplicates, variants near the similarity threshold, a transitive chain,
    documents that share a passage and a pair exactly at the threshold.
    """
    base = generate_text(120, 1)
    passage = generate_text(150, 2)
    numbered_words = [f"n{n}" for n in range(300)]
    corpus = [base] * 30 + [replace_random_words(base, 1 + n % 5, n) for n in range(90)]
    corpus += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 200, 5)
    ]
    corpus += [f"{generate_text(15 + n, n + 10)} {passage}" for n in range(40)]
    corpus += [" ".join(numbered_words[::-1][:size]) for size in (22, 19, 16)]
    corpus += EDGE_CASE_TEXTS * 2 + ["ONE", "Two\nwords", "É", "é"]
    corpus += [generate_text(40, n) for n in range(60, 90)]
    random.Random(1).shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "block_documents, broadcast_bytes", [(1024, 1 << 20), (16, -1)]
)
def test_groups_match_pairwise_comparison(
    spark, monkeypatch, texts, block_documents, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    shingles = list(map(shingles_of, texts))
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if is_near_duplicate(shingles[a], shingles[b])
    ]
    component_ids = find_connected_components(doc_ids, edges)
    docs_df = make_documents_df(spark, texts).withColumn("id", lit("clash"))
    groups_df = near_duplicate_groups(docs_df, MINHASH, block_documents=block_documents)
    expected = [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n, 1)
        for n in doc_ids
    ]
    assert sorted(map(tuple, groups_df.collect())) == expected


def test_approximate_and_exact_checks_find_all_near_duplicate_pairs(texts):
    texts = [text for text in texts if split_words(text)]
    shingles = list(map(shingles_of, texts))
    doc_ids = np.arange(len(texts))
    sketch = MINHASH.sketch(pa.array(texts))
    bands = [set(keys) for keys in sketch["bands"].to_pylist()]
    approx_match = MINHASH.likely_links(*from_binary(sketch["signature"], np.uint64))
    exact_match = MINHASH.exact_links(*shingle_sets(pa.array(texts), 3))
    for doc_id in doc_ids:
        is_match = np.array(
            [is_near_duplicate(shingles[doc_id], other) for other in shingles]
        )
        assert exact_match(doc_id, doc_ids).tolist() == is_match.tolist()
        assert approx_match(doc_id, doc_ids[is_match]).all()
        assert all(
            len(bands[doc_id] & bands[n]) > MINHASH.spare_bands
            for n in doc_ids[is_match]
        )


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("changes", [5, 40, 200])
def test_corrected_jaccard_estimate_is_unbiased(bits, changes):
    minhash = MinHash(shingle_words=3, bits=bits)
    errors = []
    for seed in range(60):
        pair = [
            generate_text(200, seed),
            replace_random_words(generate_text(200, seed), changes, seed),
        ]
        flat_signatures, _ = from_binary(
            minhash.sketch(pa.array(pair))["signature"], np.uint64
        )
        signatures, (left, right) = flat_signatures.reshape(2, 4 * bits), map(
            shingles_of, pair
        )
        estimate = minhash.estimate(signatures[0], signatures[1:])
        errors.append(estimate - len(left & right) / len(left | right))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09


def test_rejects_settings_with_insufficient_recall():
    with pytest.raises(ValueError, match="too few"):
        MinHash(threshold=0.01)


def test_merges_components_across_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(-30, 30), 60)
    edges = list(zip(path, path[1:])) + [(n, 500) for n in range(400, 600)]
    edges += [(7, 7), (900, 901)] * 2
    rng.shuffle(edges)
    edges_df = make_df(spark, edges, "child bigint, parent bigint")
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )
    assert (
        sorted(map(tuple, connected_components(edges_df, edges_per_task=40).collect()))
        == expected
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(200, 1)
    long_text = generate_text(300_000, 2)
    retained_rows = [
        (1, text),
        (4, "a"),
        (6, None),
        (7, ""),
        (8, long_text),
        (None, text),
        (None, text),
    ]
    retained_rows += [(10, long_text[:500_000] + generate_text(100_000, 3))]
    duplicate_rows = [
        (1, text),
        (2, replace_random_words(text, 2, 1)),
        (4, "b"),
        (5, "B"),
        (9, replace_random_words(long_text, 99, 1)),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("kept", "row", "component_id")
    }
    docs_df = make_documents_df(spark, retained_rows + duplicate_rows).withColumns(
        conflicting_columns
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        row + ("mine",) * 3 for row in retained_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
