"""Normalise obfuscated text for lexicon matching: homoglyphs, leetspeak, invisible characters."""

import re
import unicodedata

import numpy as np

# Maps lowercase Cyrillic and Greek letters to the Latin letters they or their capitals resemble.
HOMOGLYPHS = dict(
    zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw", strict=True)
) | dict(zip("αβεικμνορτυχɡı", "abeikmnoptuxgi", strict=True))
# Leetspeak digit substitutions.
LEET_DIGITS = dict(zip("01345789", "oieastbg", strict=True))
# Leetspeak symbol substitutions. At the end of a word, these symbols are treated as punctuation.
LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}

_INNER_SYMBOL_RE = re.compile(r"[@$!](?=[@$]*[^\W_])(?<!\W!)(?<!\A!)")
_MAX_CODE_POINT = 0x1FFFF
_DROPPED_CODE = 0


def _fold_character(character: str) -> int:
    lower = character.lower()[0]
    category = unicodedata.category(character)
    if category == "Cf":
        return _DROPPED_CODE
    if category[0] not in "LMN":
        return ord(" ")
    return ord(HOMOGLYPHS.get(lower) or LEET_DIGITS.get(lower) or lower)


_FOLDED_CODES = np.array(
    [_fold_character(chr(code)) for code in range(_MAX_CODE_POINT + 1)], np.uint32
)


def fold(text: str) -> str:
    """Normalise text to lowercase words with a single space before, between and after them.

    Accents are preserved because they distinguish words.
    """
    text = _INNER_SYMBOL_RE.sub(
        lambda match: LEET_SYMBOLS[match[0]], unicodedata.normalize("NFKC", text)
    )
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    codes = _FOLDED_CODES.take(codes, mode="clip")
    codes = codes[codes != _DROPPED_CODE]
    is_word_char = codes != ord(" ")
    return " " + codes[1:][is_word_char[1:] | is_word_char[:-1]].tobytes().decode(
        "utf-32-le"
    )
