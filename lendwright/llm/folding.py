"""Normalize obfuscated spellings used to evade filters, such as homoglyphs and leetspeak."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

from lendwright.llm.arrays import lengths_to_offsets, code_points, from_code_points

# Maps each Latin letter to its Cyrillic, Greek and small-capital homoglyphs.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙь",
    "c": "сϲᴄ",
    "d": "ԁđᴅ",
    "e": "еєεᴇ",
    "g": "ɡɢ",
    "h": "нһΗʜ",
    "i": "іιıɪ",
    "j": "јᴊ",
    "k": "кκᴋ",
    "l": "łʟӏ",
    "m": "мΜᴍ",
    "n": "пηΝɴ",
    "o": "оοσøᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υμᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγΥʏ",
    "z": "Ζᴢ",
}
# Leetspeak digits and symbols, mapped to the letters they represent.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "$": "s",
    "@": "a",
    "!": "i",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SUBSTITUTION_TABLE = code_points(
    "".join(SUBSTITUTES.get(chr(code), chr(code)) for code in range(128))
)
_SPACE = ord(" ")


def fold(texts: list[str]) -> list[str]:
    """Normalize each text to words separated by single spaces, with one space at each end.

    Lowercases text, strips combining marks, letter styling and invisible characters, and maps
    homoglyphs to Latin letters. Western European accents are kept because they distinguish words.
    Digits are substituted only in words that contain letters, so numbers are preserved. ``@``,
    ``!`` and ``$`` are substituted inside a word, and ``$`` also at its start. All other
    non-alphanumeric characters are word separators.
    """
    texts = [unicodedata.normalize("NFC", text) for text in texts]
    raw_codes = code_points("".join(f" {text}  " for text in texts))
    lookup_table = np.bincount(raw_codes).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [
        _fold_character(chr(code)) for code in distinct_codes
    ]
    codes = lookup_table[raw_codes]
    codes[lengths_to_offsets([len(text) + 3 for text in texts])[1:] - 1] = ord("\n")
    codes = codes[codes > 0]
    _substitute(codes)
    is_space = codes == _SPACE
    return from_code_points(codes[~(is_space & np.roll(is_space, 1))]).split("\n")[:-1]


@cache
def _fold_character(character: str) -> int:
    """Return a character's normalized code point, or 0 if it should be removed."""
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return 0
    base_chars = [
        c
        for c in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(c)
    ]
    skip_decomposition = character in _HOMOGLYPH_TO_LATIN or "À" <= character <= "ÿ"
    base = (
        base_chars[0] if len(base_chars) == 1 and not skip_decomposition else character
    )
    folded = _HOMOGLYPH_TO_LATIN.get(base) or _HOMOGLYPH_TO_LATIN.get(
        base.lower(), base.lower()[0]
    )
    return ord(folded) if folded.isalnum() or folded in SUBSTITUTES else _SPACE


def _substitute(codes: np.ndarray) -> None:
    """Replace leetspeak digits and symbols with letters or spaces, in place."""
    positions = np.flatnonzero((codes > _SPACE) & (codes < ord("a")))
    symbols = positions[~_is_alphanumeric(codes[positions])]
    valid_left_context = _is_alphanumeric(codes[symbols - 1]) | (
        codes[symbols] == ord("$")
    )
    codes[symbols[~(valid_left_context & _is_alphanumeric(codes[symbols + 1]))]] = (
        _SPACE
    )

    positions = positions[codes[positions] != _SPACE]
    spaces = np.flatnonzero(codes == _SPACE)
    word_ids = np.searchsorted(spaces, positions)
    to_replace = positions[
        np.bincount(word_ids)[word_ids] < spaces[word_ids] - spaces[word_ids - 1] - 1
    ]
    codes[to_replace] = _SUBSTITUTION_TABLE[codes[to_replace]]


def _is_alphanumeric(codes: np.ndarray) -> np.ndarray:
    return (codes >= ord("a")) | ((codes >= ord("0")) & (codes <= ord("9")))
