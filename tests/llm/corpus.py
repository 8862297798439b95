"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SYLLABLES = ("ka", "mo", "ren", "tu", "vé", "sha", "dor", "pe", "wu", "zan", "bü", "ho")
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "two words",
    "  padded \n\n text,  with\ttabs.\r\n",
    "no\u00a0break\u2003and\x1cother\x85spaces",
    "nul\0byte and <|endoftext|> marker, <|startoftext|>",
    "中文没有空格 🙂🙂 e\u0301 ΟΔΟΣ. İstanbul it's 1,234.5",
    "x" * 5000,
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words separated by spaces, punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(
        rng.choice(VOCABULARY) + rng.choice(separators) for _ in range(num_words)
    ).strip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a three-partition DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_df(spark, rows, "doc_id bigint, text string").repartition(3)


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
