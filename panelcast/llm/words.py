"""Hashes of words and word n-grams for whole texts, computed on character arrays."""

from __future__ import annotations

import unicodedata

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """Splits texts into lower-case words (runs of letters and digits of any script) and hashes them.

    Equal words have equal 64-bit hashes in every task and run. A word's hash
    is a polynomial in its characters, taken from running sums over the text,
    so no word is handled one by one.
    """

    def __init__(self) -> None:
        self._in_word = np.fromiter((chr(c).isalnum() for c in range(0x10000)), bool, 0x10000)
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        if len(self._powers) <= length:
            size = 2 * length + 1024
            self._powers, self._inverses = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
                for base in (_BASE, _BASE_INVERSE)
            )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, str]:
        """The hash, start and end of every word, and the normalised text that the positions refer to."""
        if not text.isascii() and not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        lower = text.lower()
        if len(lower) != len(text):  # a few capitals have two lower-case characters
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(codes):
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), text
        inside = np.zeros(len(codes) + 2, np.int8)
        beyond = codes > 0xFFFF
        if beyond.any():
            letters = self._in_word[np.where(beyond, 0, codes)]
            letters[beyond] = [chr(c).isalnum() for c in codes[beyond]]
            inside[1:-1] = letters
        else:
            inside[1:-1] = self._in_word[codes]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self._grow(len(codes))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * self._powers[: len(codes)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self._inverses[starts]), starts, ends, text

    def words(self, text: str | None) -> np.ndarray:
        """The hashes of all words of a text, in order; none for a null text."""
        return self.spans(text or "")[0]


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words; a shorter text with any words gives one hash of all of them."""
    if not len(words):
        return words
    n = min(n, len(words))
    count = len(words) - n + 1
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _BASE + words[k : k + count]
    return mixed(total)
