"""Hashed indicator features of whole texts, shared by the learned text scorers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerlens.llm.words import MIX, hashed_words, mixed

#: Shares of immediately repeated words from which on a text gets one more mark.
REPEAT_SHARES = (0.02, 0.05, 0.1, 0.2, 0.4, 0.7)


class KnownCodes:
    """A sorted set of codes, with a quick test that drops most others before they are looked up."""

    BITS = 22

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.seen = np.zeros(1 << self.BITS, bool)
        self.seen[codes & np.uint64((1 << self.BITS) - 1)] = True

    def positions(self, text: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of text number and position in the set; other codes are left out."""
        kept = self.seen[codes & np.uint64((1 << self.BITS) - 1)]
        text, codes = text[kept], codes[kept]
        if not len(codes) or not len(self.codes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        right = self.codes[at] == codes
        pairs = np.unique(text[right] * len(self.codes) + at[right])
        return pairs // len(self.codes), pairs % len(self.codes)


def term_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and codes of all words, without letter case and punctuation."""
    words = hashed_words(texts, shapes=True)
    return words.text, words.code


def ngram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of words, of their shapes, of word pairs, and marks for the share of immediately repeated words."""
    words = hashed_words(texts, shapes=True)
    inside = words.text[:-1] == words.text[1:]
    left, right, text = words.code[:-1][inside], words.code[1:][inside], words.text[:-1][inside]
    share = np.bincount(text[left == right], minlength=words.texts) / np.maximum(1, np.bincount(text, minlength=words.texts))
    marks = [(np.flatnonzero(share >= least), i) for i, least in enumerate(REPEAT_SHARES)]
    return (
        np.concatenate([words.text, words.text, text, *(m for m, _ in marks)]),
        np.concatenate([words.code, words.shape ^ MIX, mixed(left * np.uint64(3) + right), *(np.full(len(m), i, np.uint64) for m, i in marks)]),
    )


def by_text(text: np.ndarray, codes: np.ndarray, texts: int) -> list[np.ndarray]:
    """Distinct sorted codes of each text."""
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (text[1:] != text[:-1]) | (codes[1:] != codes[:-1])
    return np.split(codes[new], np.searchsorted(text[new], np.arange(1, texts))) if texts else []
