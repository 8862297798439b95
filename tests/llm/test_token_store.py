"""Tests for tokenization, Elias-Fano encoding and the token store."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, pre_tokenizers

from lendwright.errors import MissingInputError
from lendwright.llm import tokenization
from lendwright.llm.elias_fano import EliasFano
from lendwright.llm.queries import tokenizer_path
from lendwright.llm.token_store import (
    read_documents_at,
    read_token_store,
    write_token_store,
)
from lendwright.llm.tokenization import Encoder
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    unpack_token_ids,
)

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")


def assert_encoding_matches_reference(tokenizer, texts):
    ids, offsets = Encoder(tokenizer).encode(pa.array(texts), end_id=7)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_CACHED_WORDS", 50)
    rng = random.Random(1)
    # These fragments exercise edge cases at the boundaries where texts are split into words.
    fragments = [
        *"   \n\n\t\r.,;:!?'\"-sStdaZ09éΣ中🙂\u0301\u00a0\u0085\u1680\u2028\u3000\x1c\ufeff"
    ]
    fragments += ["'ll", "the", "<|endoftext|>", "\u0338", "\u180e"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert_encoding_matches_reference(
        tokenizer, texts + [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert_encoding_matches_reference(tokenizer, ["", ""])


def test_long_runs_without_whitespace_do_not_fill_cache():
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    encoder = Encoder(tokenizer)
    for _ in range(3):
        texts = [
            f"of the {''.join(rng.choices('中文字', k=500))} end" for _ in range(20)
        ]
        ids, _ = encoder.encode(pa.array(texts), end_id=7)
        encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert ids.tolist() == [
            token for encoding in encodings for token in (*encoding.ids, 7)
        ]
    assert encoder.cached_bytes() < 2000


def test_encodes_full_text_when_tokenizer_does_not_support_splitting():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_encoding_matches_reference(tokenizer, [generate_text(200, 1), ""])


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1),
    st.data(),
)
def test_elias_fano_selects_any_slice(values, data):
    values = sorted(values * data.draw(st.sampled_from([1, 100])))
    encoded = EliasFano.from_bytes(EliasFano.encode(np.array(values)).to_bytes())
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_size_is_within_one_bit_per_value_of_lower_bound():
    values = np.cumsum(np.random.default_rng(1).integers(1, 3000, 20_000))
    min_bits_per_value = math.log2(math.e * values[-1] / len(values))
    assert (
        8 * len(EliasFano.encode(values).to_bytes()) / len(values)
        < min_bits_per_value + 1
    )


def test_elias_fano_rejects_unsorted_input_and_out_of_range_slices():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).select(2, 3)


def test_store_round_trips_in_id_order_and_supports_position_lookup(spark, tmp_path):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(n % 40, n) for n in range(2500)]
        + [generate_text(400_000, 1)]
    )
    rows = [(n * 7919 % 5003 - 9, text) for n, text in enumerate(texts)]
    rows += [
        (2**63 - 1, "last"),
        (-(2**63), "first"),
        (5, "tied"),
        (5, "tied"),
        (5, "also tied"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "nameless")]).withColumn(
        "start", lit("clash")
    )
    store_dir = str(tmp_path / "store")
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    manifest = write_token_store(docs_df, store_dir, TOKENIZER_PATH, end_id=0).collect()
    assert len(manifest) > 1 and sum(
        shard.boundary_bytes for shard in manifest
    ) < 2 * len(rows)

    expected, start = [], 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        expected.append((doc_id, len(expected), start, len(ids), ids))
        start += len(ids)

    def collect_documents(df):
        return [
            (*row[:4], unpack_token_ids(row.ids))
            for row in df.orderBy("position").collect()
        ]

    assert collect_documents(read_token_store(spark, store_dir)) == expected
    positions = [0, 1, 1, 255, 256, 1800, len(rows) - 1]
    positions_df = make_df(
        spark, [(n,) for n in [*positions, -1, len(rows), None]], "position bigint"
    )
    assert collect_documents(read_documents_at(positions_df, store_dir)) == [
        expected[n] for n in positions
    ]


def test_store_preserves_ids_over_16_bits_and_detects_corruption(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_store(
        make_documents_df(spark, ["a"]), store_dir, TOKENIZER_PATH, end_id=70_000
    )
    assert unpack_token_ids(read_token_store(spark, store_dir).first().ids) == [
        64,
        70_000,
    ]
    (shard_path,) = Path(store_dir).glob("*.tokens")
    shard_path.write_bytes(shard_path.read_bytes()[1:])
    with pytest.raises(Exception, match="is damaged"):
        read_token_store(spark, store_dir).collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    with pytest.raises(MissingInputError):
        read_token_store(spark, store_dir)
    write_token_store(make_documents_df(spark, []), store_dir, TOKENIZER_PATH, end_id=0)
    assert read_token_store(spark, store_dir).collect() == []
