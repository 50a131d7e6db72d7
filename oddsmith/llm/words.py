"""Vectorised tokenisation of a batch of texts into hashed lowercase words."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddsmith.llm.corpus import ragged_range

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Longer tokens, such as encoded files, are split into words of this length plus a remainder.
MAX_WORD_LENGTH = 1024

_BLANK, _LETTER, _SYMBOL, _IDEOGRAPH = range(4)
# Kana and Han, which are written without spaces. Each character counts as a word.
_CJK_RANGE = slice(0x3040, 0xA000)
# Accents and vowel signs of the space-delimited scripts from Latin to Sinhala. They are treated as part of the word.
_COMBINING_MARKS = np.array(
    [code for code in range(0x0E00) if unicodedata.category(chr(code)).startswith("M")]
)

# Chunk size in code points. Bounds the temporary arrays that use eight bytes per code point, regardless of text length.
_CODES_AT_ONCE = 2**15


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text ``t`` spans the word indices ``bounds[t]:bounds[t + 1]``."""

    codes: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def in_one_text(self, window_starts: np.ndarray, length: int) -> np.ndarray:
        """Filter ``window_starts`` to the windows of ``length`` words that don't cross a text boundary."""
        return window_starts[
            window_starts + length <= self.bounds[self.text_of(window_starts) + 1]
        ]

    def between(self, start: int, stop: int) -> "Words":
        """Return the slice of words ``start:stop``, reindexed from 0."""
        spans = (values[start:stop] for values in (self.starts, self.ends, self.hashes))
        return Words(
            self.codes, self.text_starts, *spans, self.bounds.clip(start, stop) - start
        )

    def grams(self, offsets: Sequence[int]) -> np.ndarray:
        """Hash the n-gram at the given ascending ``offsets`` from each word, ignoring text boundaries."""
        count = max(len(self.hashes) - offsets[-1], 0)
        combined = np.full(count, sum(1 << offset for offset in offsets), np.uint64)
        for offset in offsets:
            combined += self.hashes[offset : offset + count]
            combined *= HASH_MULTIPLIER
        return combined


def split_words(texts: pa.Array, keep_symbols: bool = False) -> Words:
    """Tokenise into runs of letters, combining marks and digits. ``keep_symbols`` also keeps runs of punctuation.

    ``starts``, ``ends`` and ``text_starts`` are offsets into ``codes``, the concatenated code points of all texts
    with a space around each. Lowercasing preserves code point offsets.
    """
    codes, text_starts = _code_points(texts)
    starts, ends = _word_spans(codes, keep_symbols)
    hashes = np.empty(len(starts), np.uint64)
    for low, high in pairwise(
        np.unique(
            starts.searchsorted([*range(0, len(codes), _CODES_AT_ONCE), len(codes)])
        )
    ):
        offset = starts[low] - 1
        chunk = codes[offset : ends[high - 1]]
        hashes[low:high] = _hash_spans(
            chunk, starts[low:high] - offset, ends[low:high] - offset
        )
    return Words(
        codes, text_starts, starts, ends, hashes, starts.searchsorted(text_starts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high bits of each hash as a slot index into a table of ``2 ** bits`` entries."""
    return (hashes >> (64 - bits)).view(np.int64)


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowercased = pc.utf8_lower(texts).to_pylist()
    codes = np.frombuffer(
        " ".join(["", *lowercased, ""]).encode("utf-32-le"), np.uint32
    )
    return codes, np.cumsum([1, *(len(text) + 1 for text in lowercased)])


def _word_spans(codes: np.ndarray, keep_symbols: bool) -> tuple[np.ndarray, np.ndarray]:
    lookup = _char_classes(int(codes.max()) + 1, keep_symbols)
    classes = np.concatenate(
        [
            lookup.take(chunk)
            for chunk in np.array_split(codes, len(codes) // _CODES_AT_ONCE + 1)
        ]
    )
    is_boundary = (classes[1:] != classes[:-1]) | (classes[1:] == _IDEOGRAPH)
    in_word = classes != _BLANK
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    if (ends - starts).max(initial=0) <= MAX_WORD_LENGTH:
        return starts, ends
    counts = -(-(ends - starts) // MAX_WORD_LENGTH)
    starts = (
        np.repeat(starts, counts)
        + ragged_range(np.zeros_like(counts), counts) * MAX_WORD_LENGTH
    )
    return starts, np.minimum(starts + MAX_WORD_LENGTH, np.repeat(ends, counts))


def _char_classes(n_codes: int, keep_symbols: bool) -> np.ndarray:
    characters = np.arange(n_codes, dtype=np.uint32).view("U1")
    classes = np.full(n_codes, _SYMBOL if keep_symbols else _BLANK, np.uint8)
    classes[np.strings.isspace(characters)] = _BLANK
    classes[np.strings.isalnum(characters)] = _LETTER
    classes[_COMBINING_MARKS[_COMBINING_MARKS < n_codes]] = _LETTER
    classes[_CJK_RANGE] = _IDEOGRAPH
    return classes


def _hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute each span's polynomial hash from prefix sums, rescaled to be independent of the span's offset."""
    powers = np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(codes)))
    prefix_sums = powers * codes
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_power = np.uint64(pow(int(HASH_MULTIPLIER), -len(codes), 2**64))
    return mix64(
        (prefix_sums[ends - 1] - prefix_sums[starts - 1])
        * powers[len(codes) - starts]
        * inverse_power
    )
