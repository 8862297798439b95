"""Encode texts with a ``tokenizers`` file, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendwright.llm.arrays import from_binary, to_binary

# Operators exchange token ids as binary columns of this dtype.
ID_TYPE = np.dtype("<u4")
# Cache limits that bound worker memory. Uncached words are re-encoded in each batch they occur in.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_LETTER = _byte_set(string.ascii_letters.encode())
_IS_PUNCTUATION = _byte_set(b".,;:!?")
# Bytes that can start a whitespace or control character in UTF-8.
_MAYBE_WHITESPACE = _byte_set(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))
_PROBE_TEXT = " It's 12,345.6,  isn't it?\n\n\"No.\"\nÉté \u0301x\u00a0 y, \t z...\r\n  ΟΔΟΣ. a.b 中 文 "


class Encoder:
    """Fast encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most tokenizers never emit a token that spans the start of a word or of its trailing
    punctuation. Texts are split at those boundaries and each segment's ids are cached. If splitting
    changes how a probe text is tokenized, the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Added tokens are split off first, so the whitespace before one does not start a word.
        self._opens_word = ~_MAYBE_WHITESPACE & ~_byte_set(
            bytes(token.encode()[0] for token in added_tokens)
        )
        probes = pa.array(
            [_PROBE_TEXT, *(f"a\n\n{token} b{token}, c" for token in added_tokens)]
        )
        self._cuts_safely = np.array_equal(
            self._by_word(probes)[0], self._whole(probes)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text."""
        ids, offsets = self._by_word(texts) if self._cuts_safely else self._whole(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def cached_bytes(self) -> int:
        """Return the size in bytes of the cached words and token ids."""
        return self._known_words.nbytes + self._known_ids.nbytes

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return from_binary(self._packed(texts), ID_TYPE)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, text_offsets = from_binary(texts, np.uint8)
        word_offsets = _word_bounds(text_bytes, text_offsets, self._opens_word)
        words = (
            to_binary(text_bytes, word_offsets).view(pa.string()).dictionary_encode()
        )
        ids, id_offsets = from_binary(
            self._recall(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        # Build the hash table on the batch and probe it with the cache; the batch is much smaller.
        batch_indices = pc.index_in(self._known_words, words)
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._packed(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(batch_indices.is_valid()), new_ids]
        )
        self._remember(new_words, new_ids)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Frequent words are short and appear early, so a full cache needs no eviction.
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        if len(to_cache := cacheable[: MAX_CACHED_WORDS - len(self._known_words)]):
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(to_cache)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids.take(to_cache)])

    def _packed(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        packed_ids = [array("I", encoding.ids).tobytes() for encoding in encodings]
        return pa.array(packed_ids, pa.large_binary())


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: bytes) -> Encoder:
    """Return the encoder for a tokenizer file's contents, cached per worker across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_buffer(tokenizer_file))


def _word_bounds(
    text_bytes: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    """Return the offsets of text boundaries and words' leading whitespace and trailing punctuation."""
    current_bytes = text_bytes[:-1]
    next_bytes = text_bytes[1:]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    space_idx = np.flatnonzero(
        (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
    )
    is_boundary[space_idx[is_word_start[next_bytes[space_idx]]]] = True
    # Whitespace at the end of a text never starts a word, regardless of how the next text begins.
    is_boundary[text_offsets - 1] = False
    punct_idx = np.flatnonzero((next_bytes > ord(" ")) & (next_bytes <= ord("?")))
    is_boundary[
        punct_idx[
            _IS_PUNCTUATION[next_bytes[punct_idx]]
            & _IS_LETTER[current_bytes[punct_idx]]
        ]
        + 1
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
