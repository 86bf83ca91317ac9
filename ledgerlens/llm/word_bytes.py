"""Words of whole text columns by their place in the column's bytes, and codes of those bytes.

A batch of texts is one byte array.  Words are coded column by column: first
bytes of all words at once, then second bytes, so a batch costs one array step
for each byte of its longer words instead of one Python step for each word.
"""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerlens.llm.words import BYTE_CODES, LOWER, mixed, text_bytes

#: Words of more bytes are coded one by one; the codes follow the same rule for every text.
LONG = 48
CRC_POLYNOMIAL = 0xEDB88320


@dataclass(frozen=True)
class Spans:
    """Words of a batch in order: the texts' bytes with A-Z lower-cased, each word's first byte, end and text number."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    texts: int

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def word_spans(texts: pa.Array, gap: np.ndarray) -> Spans:
    """Words between bytes of class ``gap`` (a table of 256 flags, looked up after lower-casing)."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    inside = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Spans(data, start, end, np.searchsorted(bounds, start, "right") - 1, len(texts))


def _by_column(words: Spans, codes: np.ndarray, step, of_long) -> np.ndarray:
    """Put each word's bytes through ``step`` one after the other; ``of_long`` codes a long word at once."""
    length = words.end - words.start
    order = np.argsort(-np.minimum(length, LONG + 1).astype(np.int8), kind="stable")
    n_long = int((length > LONG).sum())
    start, length = words.start[order], length[order]
    for i in range(n_long):
        codes[i] = of_long(words.word(order[i]))
    reach = np.searchsorted(-length[n_long:], -np.arange(LONG), "left")  # words with more than j bytes
    for j in range(int(length[n_long]) if n_long < len(length) else 0):
        part = slice(n_long, n_long + int(reach[j]))
        codes[part] = step(codes[part], words.data[start[part] + j])
    out = np.empty_like(codes)
    out[order] = codes
    return out


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(CRC_POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


CRC = _crc_table()


def word_crc32(words: Spans) -> np.ndarray:
    """Unsigned CRC-32 of each word's bytes."""
    begin = np.full(len(words.start), 0xFFFFFFFF, np.uint32)
    return ~_by_column(words, begin, lambda c, b: CRC[(c ^ b) & 0xFF] ^ (c >> np.uint32(8)), lambda w: ~np.uint32(zlib.crc32(w)))


def word_codes(words: Spans) -> np.ndarray:
    """A 64-bit code of each word's bytes."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    begin = np.zeros(len(words.start), np.uint64)
    return mixed(_by_column(words, begin, lambda c, b: (c ^ BYTE_CODES[b]) * factor, lambda w: np.uint64(int.from_bytes(hashlib.blake2b(w, digest_size=8).digest()))))
