"""Words of whole text columns as hashes, computed on the column's bytes at once.

Splitting and hashing words one by one in Python dominates the cost of every
text operator.  Here a batch of texts is one byte array: word bounds come from
a table of byte classes, and each word's polynomial hash is the difference of
two running sums.  Long batches are worked in segments cut between words, so
memory follows the segment, and a hash depends only on the word's own bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 17
BASE = 0x5851F42D4C957F2D
MIX = np.uint64(0xD6E8FEB86659FD93)

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that end a word: space and the ASCII controls from tab to carriage return.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: ASCII bytes that are neither letters nor digits; bytes of other characters count as letters.
SIGNS = ~SPACE & (np.arange(256) < 128) & ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of a code over all bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * MIX
    codes = (codes ^ (codes >> np.uint64(29))) * MIX
    return codes ^ (codes >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, as far as asked for so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                factors = np.full(max(n, SEGMENT + 1), base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset where each text begins (one more at the end); nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if texts.offset:
        texts = pa.concat_arrays([texts])
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    values = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(values, np.uint8, int(bounds[-1] - bounds[0]), int(bounds[0])) if values and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def _hashes(data: np.ndarray, counted: np.ndarray | None, table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end; with ``counted``, only of the bytes marked there."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    if counted is None:
        np.cumsum(table[data] * up[: len(data)], out=sums[1:])
        return (sums[ends] - sums[starts]) * down[starts]
    place = np.zeros(len(data) + 1, np.int32)
    np.cumsum(counted, out=place[1:])
    np.cumsum(table[data] * up[place[:-1]] * counted, out=sums[1:])
    return (sums[ends] - sums[starts]) * down[place[starts]]


@dataclass(frozen=True)
class Words:
    """Words of a batch in order: their text's number, their hash, and if asked for a hash of letter case and signs."""

    text: np.ndarray
    code: np.ndarray
    shape: np.ndarray | None
    texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.texts)


CODES_LOWER = BYTE_CODES[LOWER]


def hashed_words(texts: pa.Array, space: np.ndarray = SPACE, shapes: bool = False) -> Words:
    """Words between bytes of class ``space``, with A-Z lower-cased.

    With ``shapes``, signs such as punctuation don't count towards a word's
    hash; they and its letter case make up the second hash.
    """
    data, bounds = text_bytes(texts)
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    found: list[tuple[np.ndarray, ...]] = []
    at = 0
    while at < len(data):
        to = min(at + SEGMENT, len(data))
        while to < len(data):  # cut between words
            cuts = np.flatnonzero(space[data[at:to]] | first[at + 1 : to + 1])
            if len(cuts):
                to = at + int(cuts[-1]) + 1
                break
            to = min(to + SEGMENT, len(data))
        part, gap = data[at:to], space[data[at:to]]
        edge = first[at : to + 1]
        begins, closes = ~gap, ~gap
        begins[1:] &= gap[:-1] | edge[1:-1]
        closes[:-1] &= gap[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        if not shapes:
            found.append((starts + at, _hashes(part, None, CODES_LOWER, starts, ends)))
        else:
            signs = SIGNS[part]
            upper = np.zeros(len(part) + 1, np.int32)
            np.cumsum((part >= 65) & (part <= 90), out=upper[1:])
            letters = np.zeros(len(part) + 1, np.int32)
            np.cumsum(~signs, out=letters[1:])
            capitals, length = upper[ends] - upper[starts], letters[ends] - letters[starts]
            case = np.where(capitals == 0, 1, np.where((capitals > 1) & (2 * capitals > length), 3, 2)).astype(np.uint64)
            shape = _hashes(part, signs, BYTE_CODES, starts, ends) * np.uint64(4) + case
            found.append((starts + at, _hashes(part, ~signs, CODES_LOWER, starts, ends), shape))
        at = to
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)]
    number = np.searchsorted(bounds, columns[0], "right") - 1
    return Words(number, mixed(columns[1]), mixed(columns[2]) if shapes else None, len(texts))


def slices(texts: pa.Array, most: int = 8 << 20) -> list[slice]:
    """Row ranges of about ``most`` bytes each, so that the arrays made from a batch stay small."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    out, first = [], 0
    while first < len(texts):
        to = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        out.append(slice(first, to))
        first = to
    return out


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ...`` for each start, ``count`` numbers each."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(int(counts.sum()))
