"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import codecs
import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from domigrid.llm import arrays

# Number of distinct words an encoder caches before it starts evicting.
REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 1000

# Matches a word of Latin-1 letters, which a byte-level tokenizer passes to its model unsplit.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level models map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def _is_plain_byte_level(tokenizer_json: str) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never span two words."""
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens_are_plain = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].isalpha()
        or set(token["content"]) & set(" \n.,")
        for token in spec["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not spec["normalizer"]
        and added_tokens_are_plain
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where a byte-level tokenizer splits regardless of the wider context."""
    is_space = data == ord(" ")
    is_graphic = data - np.uint8(ord("!")) < 94
    is_alphanumeric = ((data | 32) - np.uint8(ord("a")) < 26) | (
        data - np.uint8(ord("0")) < 10
    )
    # 0xC3 is the UTF-8 lead byte of Latin-1 accented letters, and of the multiply and divide signs.
    lead_offsets = np.flatnonzero(data == 0xC3)
    accented = lead_offsets[data[lead_offsets + 1] | 32 != 0xB7, None] + [0, 1]
    is_graphic[accented] = is_alphanumeric[accented] = True
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_graphic[:-1] & (is_space | (data == ord("\n")))[1:]
    is_boundary[1:-1] |= is_alphanumeric[:-1] & is_period_or_comma[1:]
    is_boundary[:-2] |= is_space[:-1] & is_alphanumeric[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """Produces the same ids as the tokenizer, caching the result for each distinct word."""

    def __init__(self, path: str, max_extra_id: int = 0):
        """Load a vocabulary file. ``dtype`` is the narrowest type that holds all ids."""
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        max_id = max(max_extra_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(tokenizer_json)
        self._words = pa.array([], pa.binary())
        self._has_recurred = np.zeros(0, bool)
        self._ids = np.zeros(0, self.dtype)
        self._counts = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Evict words that have had no cache hit since the last eviction."""
        keep_mask = self._has_recurred
        self._ids, self._counts = (
            self._ids[np.repeat(keep_mask, self._counts)],
            self._counts[keep_mask],
        )
        self._words, self._has_recurred = self._words.filter(keep_mask), np.zeros(
            keep_mask.sum(), bool
        )

    def _by_tokenizer(self, words: list[bytes]) -> tuple[list[int], np.ndarray]:
        """Encode arbitrary words, returning their token ids and the token count per word."""
        decoded = [word.decode() for word in words]
        encoded = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(decoded)
        )

    def _by_model(self, words: list[bytes]) -> tuple[list[int], np.ndarray]:
        """Encode plain words with the model, skipping pre-tokenization, which dominates runtime."""
        mapped, _ = codecs.charmap_decode(b"\0".join(words), "strict", _BYTE_TO_UNICODE)
        tokens = list(
            map(self._tokenizer.model.tokenize, mapped.split(_BYTE_TO_UNICODE[0]))
        )
        return [
            token.id for word_tokens in tokens for token in word_tokens
        ], np.fromiter(map(len, tokens), int)

    def _learn(self, words: pa.Array, encode: Callable[[list[bytes]], tuple]) -> None:
        ids, counts = [self._ids], [self._counts]
        for start in range(0, len(words), _WORDS_PER_CALL):
            new_ids, lengths = encode(
                np.asarray(words[start : start + _WORDS_PER_CALL]).tolist()
            )
            ids.append(np.array(new_ids, self.dtype))
            counts.append(lengths)
        self._words = pa.concat_arrays([self._words, words])
        self._has_recurred = np.append(self._has_recurred, np.zeros(len(words), bool))
        self._ids, self._counts = np.concatenate(ids), np.concatenate(counts)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any misses."""
        if (
            len(self._words) > REMEMBERED_WORDS
            or len(self._ids) > 16 * REMEMBERED_WORDS
        ):
            self._forget()
        entries = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        entries[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        self._has_recurred[entries[entries >= 0]] = True
        misses = np.flatnonzero(entries < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = np.asarray(is_plain) & self._by_word
        for mask, encode in (
            (is_plain, self._by_model),
            (~is_plain, self._by_tokenizer),
        ):
            entries[misses[mask]] = len(self._words) + np.arange(mask.sum())
            self._learn(words.take(misses[mask]), encode)
        return entries

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, without adding special tokens."""
        data, offsets = arrays.get_byte_buffers(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        entries = self._entries(words.dictionary)[words.indices.to_numpy()]
        counts = self._counts[entries]
        ids = self._ids[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(self._counts)[entries], counts
            )
        ]
        return (
            ids,
            arrays.lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )
