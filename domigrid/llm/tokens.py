"""Tokenize text for taggers into alphanumeric runs and single punctuation or symbol characters."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from domigrid.llm import arrays

LOWER = 1
UPPER = 2
DIGIT = 4
BEYOND_HEX = 8
MARK = 16
GLUED, SPACED, LINE_START = range(3)
# Number of context tokens on each side of a token, and of padding tokens between texts.
CONTEXT_RADIUS = 3
STEM_LENGTH = 6

# Inclusive upper bounds of the token length bins.
_LENGTH_LIMITS = [1, 2, 3, 4, 5, 6, 8, 11, 15, 19, 23, 31, 39, 63]
_LENGTH_CLASSES = np.searchsorted(_LENGTH_LIMITS, np.arange(_LENGTH_LIMITS[-1] + 2))
N_SHAPES = 3 * 4 * 16
N_SIZES = 16 * (len(_LENGTH_LIMITS) + 1)

_TEXT_SEPARATOR = "\n" + "\0" * CONTEXT_RADIUS + "\n"


def _character_flags(character: str) -> int:
    if character.isdecimal():
        return DIGIT
    if character.isalpha():
        return (UPPER if character.isupper() else LOWER) | (
            0 if character in "abcdefABCDEF" else BEYOND_HEX
        )
    return 0 if character.isspace() else MARK


def _character_to_byte(character: str) -> int:
    code = ord(character.lower()[0])
    return code if code < 128 else 128 + code % 127


_CHARACTERS = [chr(code) for code in range(2**16)]
_FLAGS = np.array([_character_flags(character) for character in _CHARACTERS], np.uint8)
_BYTES = np.array(
    [_character_to_byte(character) for character in _CHARACTERS], np.uint8
)
_FIRST_KINDS = np.array([(flags & 7).bit_length() for flags in range(32)])


class Tokens(NamedTuple):
    """Tokens for a batch of texts, separated by padding tokens whose ``text`` index is -1.

    ``start`` and ``end`` are code point offsets within the text. ``word`` and ``stems()`` give
    case-insensitive hashes. ``first`` and ``rest`` are the flags of a token's first and remaining
    characters; ``shape`` encodes them with the ``gap``, and ``size`` with the length bin.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    first: np.ndarray
    rest: np.ndarray
    gap: np.ndarray
    shape: np.ndarray
    size: np.ndarray
    spelling: np.ndarray
    place: np.ndarray

    def stems(self, selector: np.ndarray) -> np.ndarray:
        """Hash each selected token's first ``STEM_LENGTH`` characters, ignoring a trailing "s"."""
        length = (self.end - self.start)[selector]
        ends_with_s = (self.spelling[self.place[selector] + length - 1] == ord("s")) & (
            length > 1
        )
        length = np.minimum(length - ends_with_s, STEM_LENGTH)
        return arrays.hash_slices(self.spelling, self.place[selector], length)


def tokenize(texts: Sequence[str]) -> Tokens:
    joined = _TEXT_SEPARATOR.join(["", *texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    flags = _FLAGS.take(codes, mode="clip")
    normalized = _BYTES.take(codes, mode="clip")
    in_word, is_symbol = flags & 7 > 0, flags == MARK
    offsets = np.flatnonzero(in_word[1:] & ~in_word[:-1] | is_symbol[1:]) + 1
    end_offsets = np.flatnonzero(in_word[:-1] & ~in_word[1:] | is_symbol[:-1]) + 1

    first = flags[offsets]
    length = end_offsets - offsets
    gap = (flags[offsets - 1] == 0).astype(np.intp)
    gap[np.searchsorted(offsets, np.flatnonzero(normalized[:-1] == ord("\n")))] = (
        LINE_START
    )
    flags[offsets] = first & BEYOND_HEX
    rest = np.bitwise_or.reduceat(flags, offsets)
    shape = (gap * 4 + _FIRST_KINDS[first]) * 16 + rest
    size = _LENGTH_CLASSES.take(length, mode="clip") * 16 + ((first | rest) & 15)

    text_lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_offsets = arrays.lengths_to_offsets(text_lengths + len(_TEXT_SEPARATOR)) + len(
        _TEXT_SEPARATOR
    )
    first_token_indices = np.searchsorted(offsets, text_offsets)
    text_index = np.repeat(
        np.arange(-1, len(texts)), np.diff(first_token_indices, prepend=0)
    )
    start = offsets - text_offsets[text_index]
    text_index[first_token_indices[:, None] - np.arange(1, CONTEXT_RADIUS + 1)] = -1
    word_hash = arrays.hash_slices(normalized, offsets, length)
    return Tokens(
        text_index,
        start,
        start + length,
        word_hash,
        first,
        rest,
        gap,
        shape,
        size,
        normalized,
        offsets,
    )
