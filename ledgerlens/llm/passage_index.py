"""FM-index over a sequence of word numbers: count and locate phrases by backward search."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling; a suffix sorts before its continuations."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - step)] = rank[step:]
        key = rank * (n + 2) + later
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[1:] = key[order][1:] != key[order][:-1]
        rank[order] = np.cumsum(new)
        if n == 0 or new.all():
            return order
        step *= 2


class PassageIndex:
    """Index over ``symbols`` (1 and up); all phrases of one length are searched together."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int64), 0)
        order = suffix_order(text)
        self.size = len(text)
        self.before = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))])
        self.bits = max(1, int(text.max()).bit_length())
        self.ones, self.zeros, level = [], [], self.before
        for bit in range(self.bits - 1, -1, -1):  # wavelet matrix: highest bit first
            high = (level >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(high)]).astype(np.int32))
            self.zeros.append(self.size - int(high.sum()))
            level = np.concatenate([level[high == 0], level[high == 1]])
        self.sampled = order % SAMPLE_EVERY == 0
        self.places = order[self.sampled]
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in zip(range(self.bits - 1, -1, -1), self.ones, self.zeros, strict=True):
            high = ((symbol >> bit) & 1).astype(bool)
            row = np.where(high, zeros + ones[row], row - ones[row])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that begin with each phrase (one phrase a row)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        open_ = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            s = symbol[open_]
            known = s < len(self.smaller) - 1
            high[open_[~known]] = low[open_[~known]] = 0
            open_, s = open_[known], s[known]
            low[open_] = self.smaller[s] + self.rank(s, low[open_])
            high[open_] = self.smaller[s] + self.rank(s, high[open_])
            open_ = open_[low[open_] < high[open_]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk backwards to the next sampled position."""
        place, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_, rows = np.arange(len(rows)), rows.copy()
        while len(open_):
            here = self.sampled[rows]
            place[open_[here]] = self.places[self.sample_rank[rows[here]]] + steps[open_[here]]
            open_, rows = open_[~here], rows[~here]
            steps[open_] += 1
            symbol = self.before[rows]
            rows = self.smaller[symbol] + self.rank(symbol, rows)
        return place
