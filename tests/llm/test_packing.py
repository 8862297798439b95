"""Tests for sum-of-squares bin packing: the placement rule and a text-to-sequence round trip."""

import random
from collections import Counter

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lendwright.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from lendwright.llm.queries import tokenizer_path
from lendwright.streaming.runner import query_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    unpack_token_ids,
)

TOKENIZER_PATH = tokenizer_path("word_bpe_49k.json")


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(20)
    fill_levels = Counter()

    def compute_placement_cost(window, size):
        level_counts = Counter(
            fill
            for fill in (fill_levels + Counter({window: size})).values()
            if fill < 20
        )
        return sum(count**2 for count in level_counts.values())

    for _ in range(400):
        size = rng.choice([1, 3, 7, 8, 11, 12, 13, 13, 20])
        candidates = [
            window
            for window in (*fill_levels, len(fill_levels))
            if fill_levels[window] + size <= 20
        ]
        best_window = min(
            candidates,
            key=lambda window: (
                compute_placement_cost(window, size),
                -fill_levels[window],
            ),
        )
        window, offset = packer.place(size)
        assert offset == fill_levels[window] == fill_levels[best_window]
        fill_levels[window] += size


def test_padding_is_small_on_input_adversarial_to_best_fit():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(9)
    sizes = rng.choices([2, 3], k=20_000)
    assert 9 * len({packer.place(size)[0] for size in sizes}) - sum(sizes) < 60


def test_packs_each_token_exactly_once_without_gaps(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(n % 50, n) for n in range(900)]
        + ["a " * 127, generate_text(60_000, 1)]
    )
    docs_df = make_documents_df(spark, texts).withColumn("offset", lit("clash"))
    chunks_df = pack_documents(
        docs_df, TOKENIZER_PATH, end_id=2, window=128, stream_documents=400
    )
    with query_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        repacked_df = pack_documents(
            docs_df.coalesce(1), TOKENIZER_PATH, 2, window=128, stream_documents=400
        )
    assert_same_rows(chunks_df, repacked_df)

    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    rows = chunks_df.collect()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    reconstructed, sequences = [[] for _ in texts], {}
    for chunk in sorted(rows, key=lambda chunk: chunk.start):
        assert chunk.start == len(reconstructed[chunk.doc_id])
        assert chunk.doc_tokens == len(expected[chunk.doc_id])
        assert (
            chunk.length
            == len(unpack_token_ids(chunk.ids))
            == min(chunk.doc_tokens - chunk.start, 128)
        )
        reconstructed[chunk.doc_id] += unpack_token_ids(chunk.ids)
    assert reconstructed == expected
    for chunk in sorted(rows, key=lambda chunk: chunk.offset):
        assert chunk.offset == len(sequences.setdefault(chunk.sequence_id, []))
        sequences[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    assert max(map(len, sequences.values())) == 128
    assert sum(map(len, expected)) > 0.97 * 128 * len(sequences)

    for row in assemble_sequences(chunks_df, pad_id=70_000, window=128).collect():
        token_ids = sequences.pop(row.sequence_id)
        padding = 0 if len(token_ids).bit_count() == 1 else 128 - len(token_ids)
        assert unpack_token_ids(row.input_ids) == token_ids + [70_000] * padding
    assert not sequences


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (1, "a"), (None, "a b"), (None, None)]
    )
    chunks_df = pack_documents(docs_df, TOKENIZER_PATH, end_id=2)
    actual = Counter(map(tuple, chunks_df.select("doc_id", "length").collect()))
    assert actual == {(1, 2): 2, (None, 3): 1, (None, 1): 1}
    assert (
        len(unpack_token_ids(assemble_sequences(chunks_df, pad_id=0).first().input_ids))
        == 8
    )
    assert (
        pack_documents(make_documents_df(spark, []), TOKENIZER_PATH, end_id=2).collect()
        == []
    )
