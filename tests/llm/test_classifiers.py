"""Tests for the toxicity lexicon and the rule ensemble.

The insults, their obfuscated spellings and the low-quality texts are synthetic.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, when

from lendwright.llm.folding import fold
from lendwright.llm.labels import is_held_out, training_sample
from lendwright.llm.lasso import fit_logistic, sigmoid
from lendwright.llm.lexicon_learning import fit_lexicon
from lendwright.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    drop_low_quality,
    fit_rule_ensemble,
    with_quality,
)
from lendwright.llm.text_statistics import STATISTICS, statistics
from lendwright.llm.toxicity import Lexicon, Matcher, with_toxicity
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def make_documents_and_labels(spark, examples):
    labels = [(n, label, label) for n, (_, label) in enumerate(examples)]
    return make_documents_df(spark, [text for text, _ in examples]), make_df(
        spark, labels, LABELS_SCHEMA
    )


def flip_held_out_labels(labels_df):
    flipped = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    return labels_df.withColumns({"toxic": flipped, "quality": flipped}).repartition(5)


def held_out_accuracy(scored_df, labels_df):
    held_out_df = scored_df.filter(is_held_out()).join(labels_df, "doc_id")
    return held_out_df.agg(expr("avg(int(predicted = toxic))")).first()[0]


@pytest.mark.parametrize(
    "disguise",
    [
        "SNOLBAT",
        "sn0Ib4t",
        "$no1b@t",
        "ѕnοlbаt",
        "ｓｎｏｌｂａｔ",
        "𝐬𝐧𝐨𝐥𝐛𝐚𝐭",
        "snō\u200blb\u0336at!!",
    ],
)
def test_matches_obfuscated_term(disguise):
    (folded,) = fold([f"Tú,\n{disguise}"])
    assert folded.startswith(" tú ")
    assert list(Matcher(Lexicon({"snolbat": 1.0})).matches(folded)) == [
        (4, 11, "snolbat")
    ]


def test_numbers_and_punctuation_are_not_folded_to_letters():
    texts = ["455 $5 wow! @you a$$$", "", "\n?\u200b"]
    assert fold(texts) == [" 455 $5 wow you a ", " ", " "]


def test_matcher_agrees_with_brute_force_search():
    terms = ["a", "a b", "b*", "c a c", "cab"]
    exceptions = ["a b c", "bc", "c a*", "cab"]
    matcher = Matcher(Lexicon(dict.fromkeys(terms, 1.0), exceptions))
    rng = random.Random(1)

    def find_spans(phrase, text):
        stem = phrase.rstrip("*")
        pattern = f" {stem}" if phrase.endswith("*") else f" {stem} "
        return [
            (n + 1, n + 1 + len(stem))
            for n in range(len(text))
            if text.startswith(pattern, n)
        ]

    words = ["a", "a", "b", "c", "bc", "ba", "ab", "cab"]
    for text in fold([" ".join(rng.choices(words, k=12)) for _ in range(500)]):
        exception_spans = [
            span for phrase in exceptions for span in find_spans(phrase, text)
        ]
        expected = [
            (start, end, term)
            for term in terms
            for start, end in find_spans(term, text)
            if not any(
                exc_start <= start and end <= exc_end
                for exc_start, exc_end in exception_spans
            )
        ]
        assert sorted(matcher.matches(text)) == sorted(expected)


def test_toxicity_scores_are_normalised_by_length(spark):
    lexicon = Lexicon({"snolbat*": 4.0, "grub": 1.0}, ["grub screw"], bias=-3.0)
    texts = [
        "Sn0lbats, grub! " + "so " * 298,
        "a grub screw",
        generate_text(399_899, 1) + " snolbat",
    ]
    docs_df = make_documents_df(
        spark, texts + EDGE_CASE_TEXTS + [(0, texts[0]), (None, None)]
    )
    scored_df = with_toxicity(docs_df.withColumn("score", lit("clash")), lexicon)
    rows = scored_df.orderBy(asc_nulls_last("doc_id")).collect()
    log_odds = [-0.5, -0.5, -3, 4 / 4000**0.5 - 3] + [-3] * (len(EDGE_CASE_TEXTS) + 1)
    assert [row.score for row in rows] == pytest.approx(sigmoid(np.array(log_odds)))
    assert (rows[0].n_matches, rows[0].matched_terms) == (2, {"snolbat*": 1, "grub": 1})
    assert with_toxicity(make_documents_df(spark, []), lexicon).collect() == []


def test_fitted_lexicon_matches_unseen_variants_and_ignores_benign_phrases(spark):
    rng = random.Random(1)
    examples = [(text, 0) for text in EDGE_CASE_TEXTS]
    for n in range(700):
        insults = [
            "grub",
            "skerv" + rng.choice(SYLLABLES),
            "skerv" + rng.choice(SYLLABLES),
        ]
        injected_terms = insults if n % 5 == 0 else ["grub screw"] * (n % 30 == 1)
        parts = [
            f"{generate_text(30, 9 * n + k)} {word}"
            for k, word in enumerate([*injected_terms, ""])
        ]
        examples.append((" ".join(parts), int(n % 5 == 0)))
    examples += [(f"grub skervka quoxing {generate_text(60, -1)}", 1)] * 100
    docs_df, labels_df = make_documents_and_labels(spark, examples)
    lexicon = fit_lexicon(docs_df, labels_df)
    assert "grub screw" in lexicon.exceptions and "quoxing" not in lexicon.weights
    assert held_out_accuracy(with_toxicity(docs_df, lexicon), labels_df) == 1
    unseen_df = with_toxicity(
        make_documents_df(spark, ["5KERVISH ѕkerving grub", "a grub screw"]), lexicon
    )
    assert dict(unseen_df.select("doc_id", "predicted").collect()) == {0: 1, 1: 0}
    assert fit_lexicon(docs_df.coalesce(1), flip_held_out_labels(labels_df)) == lexicon
    assert Lexicon.from_json(lexicon.to_json()) == lexicon


def test_statistics_match_hand_computed_values():
    actual = pa.table(
        statistics(pa.array(["Ab Ab 12$!\n\nAb Ab 12$!\nlonger\0", " "]))
    ).to_pylist()
    word_and_line_stats = [7, 23 / 7, 4 / 7, 4 / 7, 2 / 7, 2 / 7, 7 / 3, 1 / 3]
    char_ratios = [4 / 23, 4 / 23, 2 / 23, 2 / 23, 1 / 23]
    assert actual == [
        dict(zip(STATISTICS, word_and_line_stats + char_ratios)),
        dict.fromkeys(STATISTICS, 0),
    ]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(2000, 8)).clip(-2, 2) * (rng.random((2000, 8)) < 0.4)
    labels = rng.random(2000) < sigmoid(features[:, 0] * 2 - features[:, 1] - 0.5)
    sparse_columns = [
        (np.flatnonzero(column), column[column != 0]) for column in features.T
    ]
    intercept, weights = fit_logistic(sparse_columns, labels, np.ones(2000), lasso=40.0)
    residuals = labels - sigmoid(intercept + features @ weights)
    assert np.flatnonzero(weights).tolist() == [0, 1] and abs(residuals.sum()) < 1
    assert residuals @ features[:, :2] == pytest.approx([40, -40], abs=1)
    assert (np.abs(residuals @ features[:, 2:]) <= 40).all()


def test_rule_ensemble_learns_two_feature_interaction(spark):
    examples = []
    for n in range(800):
        is_uppercase, has_pipes, has_repeats = n % 2, n // 2 % 2, n % 9 == 0
        words = [
            word
            for word in generate_text(40 + n % 70, n).split()
            for _ in range(1 + 3 * has_repeats)
        ]
        text = (" | " if has_pipes else " ").join(words)
        is_high_quality = not (has_repeats or is_uppercase and has_pipes)
        examples.append((text.upper() if is_uppercase else text, int(is_high_quality)))
    docs_df, labels_df = make_documents_and_labels(spark, examples)
    model = fit_rule_ensemble(docs_df, labels_df)
    assert held_out_accuracy(with_quality(docs_df, model), labels_df) == 1
    assert len(model.rules) <= 12 and " and " in model.describe()
    assert (
        fit_rule_ensemble(docs_df.coalesce(1), flip_held_out_labels(labels_df)) == model
    )
    assert RuleEnsemble.from_json(model.to_json()) == model


def test_compiled_rules_score_and_filter_edge_case_rows(spark):
    is_short = Condition("word_count", False, 2.0)
    is_uppercase = Condition("upper_share", True, 0.5)
    model = RuleEnsemble(2.0, ((is_short,), (is_short, is_uppercase)), (-3.0, -1.0))
    texts = ["a b", "A B", "A B C", None, "", "a " * 500_000]
    docs_df = make_documents_df(spark, [*texts, (2, "A B C"), (None, "a b c")])
    docs_df = docs_df.withColumn("score", lit("?"))
    scored_rows = with_quality(docs_df, model).orderBy("doc_id").collect()
    log_odds = np.array([2, -1, -2, 2, 2, -1, -1, 2])
    assert [row.score for row in scored_rows] == pytest.approx(sigmoid(log_odds))
    filtered_rows = drop_low_quality(docs_df, model).orderBy("doc_id").collect()
    assert filtered_rows == [
        (row.doc_id, row.text, "?") for row in scored_rows if row.predicted
    ]
    assert (
        len(filtered_rows) == 4
        and drop_low_quality(make_documents_df(spark, []), model).collect() == []
    )


@pytest.mark.parametrize("label, score", [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_single_class_or_null_labels_produce_constant_model(spark, label, score):
    docs_df, labels_df = make_documents_and_labels(
        spark, [(generate_text(20 + n, n), label) for n in range(60)]
    )
    model = fit_rule_ensemble(docs_df, labels_df)
    assert not model.rules and sigmoid(model.intercept) == pytest.approx(
        score, abs=0.02
    )
    assert fit_lexicon(docs_df, labels_df) == Lexicon({})


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    rows = (
        [(n, 1, 0) for n in range(900)]
        + [(n, 0, 0) for n in range(900)]
        + [(None, 0, 0)]
    )
    labels_df = make_df(
        spark, rows + [(n, 7, None) for n in range(900, 1000)], LABELS_SCHEMA
    )
    sample_df = training_sample(
        make_documents_df(spark, map(str, range(1000))), labels_df, "quality", 50
    )
    sampled_rows = sample_df.select("label", is_held_out("text")).collect()
    assert sampled_rows == [(1, False)] * 50
