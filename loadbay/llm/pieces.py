"""Vectorized pre-tokenization: split a batch of texts into the pieces that BPE encodes independently."""

from __future__ import annotations

import sys

import numpy as np
import regex

from loadbay.runtime import register_module_by_value

register_module_by_value(__name__)

# Pre-tokenization pattern of the public 50k vocabularies. ``find_piece_starts`` reproduces its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)

# Hex code points of the letters and numbers added after Unicode 16. tiktoken's tables stop at that
# version, so it splits these characters like punctuation.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
    1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F
"""


def build_character_classes() -> np.ndarray:
    """Build a lookup table that classifies each code point as letter, number, whitespace or other."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    class_table = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, property_name in (
        (_LETTER, "L"),
        (_NUMBER, "N"),
        (_WHITE, "White_Space"),
    ):
        for match in regex.finditer(rf"\p{{{property_name}}}+", all_chars):
            class_table[match.start() : match.end()] = char_class
    for hex_range in _NEWER_UNICODE_RANGES.split():
        first, _, last = hex_range.partition("-")
        class_table[int(first, 16) : int(last or first, 16) + 1] = _OTHER
    return class_table


def find_piece_starts(
    code_points: np.ndarray, text_starts: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the start offset of each piece in the code points of the concatenated texts.

    Both ``text_starts`` and the result end with the total number of code points.
    """
    char_classes = class_table.take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_text_start[1:-1]
    )
    is_piece_start[last_whitespace] = True
    is_piece_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
        False
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for letter in suffix:
            positions = positions[~is_text_start[positions + 1]] + 1
            positions = positions[code_points[positions] == ord(letter)]
        is_piece_start[positions + 1 - len(suffix)], is_piece_start[positions + 1] = (
            False,
            True,
        )
    return np.flatnonzero(is_piece_start)
