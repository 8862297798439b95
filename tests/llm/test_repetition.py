"""Tests for the repetition rules against brute-force counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lendwright.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure,
    suffix_array,
    with_repetition_verdicts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)


def find_repeated_ngram_positions(words, size):
    """Return the word positions covered by n-grams of this size that occur more than once."""
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    return {
        n + k
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(size)
    }


def make_numbered_words(count, start=0):
    return " ".join(f"w{n:04d}" for n in range(start, start + count))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_and_lcp_match_brute_force(keys):
    keys = [*keys, -1]
    suffixes, lcp = suffix_array(np.array(keys))
    assert suffixes.tolist() == sorted(range(len(keys)), key=lambda start: keys[start:])
    for prev_start, start, prefix_len in zip(suffixes, suffixes[1:], lcp[1:]):
        assert [a == b for a, b in zip(keys[prev_start:], keys[start:])].index(
            False
        ) == prefix_len


def test_metrics_match_brute_force():
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "é ", "A\t", "\n", "\r\n", "#*", "$%&|<>", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    texts += texts[:5] + [text or "" for text in EDGE_CASE_TEXTS] + ["a " * 70]
    metrics = pa.table(
        measure(RepetitionRules(passage_words=4), pa.array(texts))
    ).to_pylist()
    for text, row in zip(texts, metrics, strict=True):
        words, lines = split_words(text), [
            line for line in text.split("\n") if split_words(line)
        ]
        spans = row.pop("repeat_spans")
        covered_positions = [
            n for span in spans for n in range(span["start"], span["end"])
        ]
        assert covered_positions == sorted(
            find_repeated_ngram_positions(words, 4)
        ) and row.pop("n_maximal_repeats") >= len(spans)
        assert row == {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(find_repeated_ngram_positions(words, 3)),
            "longest_repeat": sum(
                bool(find_repeated_ngram_positions(words, size))
                for size in range(1, len(words))
            ),
            "covered_chars": sum(len(words[n]) for n in covered_positions),
        }


def test_thresholds_are_inclusive(spark):
    def make_repeated_passage(size, num_filler_words):
        return f"{make_numbered_words(size)} {make_numbered_words(num_filler_words, 1000)} {make_numbered_words(size)}"

    def make_short_repeats(num_filler_words):
        return (
            " ".join(f"a b c d e x{n}" for n in range(10))
            + " "
            + make_numbered_words(num_filler_words)
        )

    cases = [
        (make_numbered_words(50), False, True),
        (make_numbered_words(49), True, False),
        (make_short_repeats(40), False, True),
        (make_short_repeats(39), True, False),
        (make_repeated_passage(15, 70), False, True),
        (make_repeated_passage(15, 69), False, False),
        (make_repeated_passage(200, 3000), False, True),
        (make_repeated_passage(201, 3000), False, False),
        (None, True, False),
        ("", True, False),
    ]
    result_df = with_repetition_verdicts(
        make_documents_df(spark, [case[0] for case in cases])
    ).orderBy("doc_id")
    assert [
        (row.text, row.base_failed, row.kept) for row in result_df.collect()
    ] == cases


def test_long_texts_are_not_truncated(spark):
    texts = [
        f"{make_numbered_words(300)} {generate_text(400_000, 1)} {make_numbered_words(300)}",
        "again " * 200_000,
    ]
    rows = (
        with_repetition_verdicts(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.longest_repeat, row.n_maximal_repeats) for row in rows] == [
        (300, 2),
        (199_999, 2),
    ]


def test_filter_preserves_passing_rows_and_conflicting_columns(spark):
    rows = [(1, generate_text(80, 1))] * 2 + [
        (None, generate_text(80, 2)),
        (2, "spam " * 80),
        (3, None),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("kept", "n_words", "original", "a.b")
    }
    docs_df = make_documents_df(spark, rows).withColumns(conflicting_columns)
    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        row + ("mine",) * 4 for row in rows[:3]
    )
    assert with_repetition_verdicts(docs_df).filter("kept").count() == 3
    assert drop_repetitive(make_documents_df(spark, [])).collect() == []
