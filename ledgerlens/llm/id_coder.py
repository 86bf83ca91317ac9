"""Context-mixing coder for blocks of token ids.

Two guesses are made for each id: the one that last followed the same two ids,
and the one that last followed the same id.  Whether a guess is right is coded
with a probability mixed from two adaptive estimates, whose weights are learned
as well; an id that nobody guessed is coded in one step by how often it stands
in all the blocks.  These frequencies are kept once, in front of the blocks.
Guesses and estimates start anew in every block, so many blocks are coded side
by side as columns of the same arrays.  All arithmetic is on integers, so
results are the same on every machine.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 512
SLOTS = 512
#: Number of ids, their checksum, and the checksum of the bytes that follow.
HEADER = struct.Struct("<III")
#: Chances of a right guess are in 65536ths.
CHANCE_BITS = 16

_LEAST = 1 << 31  # a coder's state stays from here to 2 ** 63
_WORD = (1 << 32) - 1
_STRETCH = np.round(np.log((np.arange(4096) + 0.5) / (4095.5 - np.arange(4096))) * 256).astype(np.int64)
_SQUASH = np.clip(np.round(65536 / (1 + np.exp(-np.arange(-2047, 2048) / 256))), 64, 65536 - 64).astype(np.int64)


class _Frequencies:
    """The distinct ids of some blocks, each with its share of ``2 ** bits``."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids, self.shares = ids, shares.astype(np.int64)
        self.starts = np.cumsum(self.shares) - self.shares
        self.bits = int(self.shares.sum()).bit_length() - 1

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray) -> _Frequencies:
        total = 1 << max(16, len(ids).bit_length() + 3)
        shares = 1 + counts * (total - len(ids)) // counts.sum()
        shares[np.argmax(shares)] += total - shares.sum()
        return cls(ids, shares)

    def packed(self) -> bytes:
        data = zlib.compress(np.concatenate([np.diff(self.ids, prepend=0), self.shares]).astype("<u4").tobytes(), 1)
        return HEADER.pack(len(self.ids), 0, zlib.crc32(data)) + data

    @classmethod
    def unpacked(cls, block: bytes) -> _Frequencies:
        steps, shares = np.frombuffer(zlib.decompress(_checked(block)), "<u4").astype(np.int64).reshape(2, -1)
        return cls(np.cumsum(steps), shares)


def _checked(block: bytes) -> bytes:
    data = block[HEADER.size :]
    if zlib.crc32(data) != HEADER.unpack_from(block)[2]:
        raise ValueError("a block's bytes don't match their checksum")
    return data


class _Writer:
    """Notes what is coded in each lane; the last is coded first, so that it is read last."""

    def __init__(self, frequencies: _Frequencies):
        self.frequencies = frequencies
        self.noted: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]] = []

    def _note(self, at: np.ndarray, start: np.ndarray, share: np.ndarray, bits: int) -> None:
        self.noted.append((at.astype(np.int32), start.astype(np.int32), share.astype(np.int32), bits))

    def flag(self, at: np.ndarray, chance: np.ndarray, value: np.ndarray) -> np.ndarray:
        self._note(at, np.where(value, 0, chance), np.where(value, chance, (1 << CHANCE_BITS) - chance), CHANCE_BITS)
        return value

    def symbol(self, at: np.ndarray, value: np.ndarray) -> np.ndarray:
        self._note(at, self.frequencies.starts[value], self.frequencies.shares[value], self.frequencies.bits)
        return value

    def finish(self, lanes: int, steps: int) -> list[bytes]:
        room = steps * (2 * CHANCE_BITS + self.frequencies.bits) // 32 + 4
        words = np.zeros((lanes, room), "<u4")
        place = np.full(lanes, room)
        state = np.full(lanes, _LEAST)
        while self.noted:
            at, start, share, bits = self.noted.pop()
            share = share.astype(np.int64)
            own = state[at]
            full = np.flatnonzero(own >= share << (63 - bits))
            if len(full):
                lane = at[full]
                place[lane] -= 1
                words[lane, place[lane]] = own[full] & _WORD
                own[full] >>= 32
            whole = own // share
            state[at] = (whole << bits) + (own - whole * share) + start
        return [int(s).to_bytes(8, "little") + row[p:].tobytes() for s, row, p in zip(state, words, place.tolist(), strict=True)]


class _Reader:
    """Gives back what was coded in each lane."""

    def __init__(self, frequencies: _Frequencies, data: list[bytes]):
        self.frequencies = frequencies
        self.symbols = np.repeat(np.arange(len(frequencies.ids), dtype=np.int32), frequencies.shares)
        self.state = np.array([int.from_bytes(d[:8], "little") for d in data], np.int64)
        self.words = np.zeros((len(data), max(map(len, data)) // 4), "<u4")
        for row, d in zip(self.words, data, strict=True):
            row[: len(d) // 4 - 2] = np.frombuffer(d, "<u4", offset=8)
        self.place = np.zeros(len(data), np.int64)

    def _advance(self, at: np.ndarray, state: np.ndarray) -> None:
        empty = np.flatnonzero(state < _LEAST)
        if len(empty):
            lane = at[empty]
            state[empty] = state[empty] << 32 | self.words[lane, self.place[lane]].astype(np.int64)
            self.place[lane] += 1
        self.state[at] = state

    def flag(self, at: np.ndarray, chance: np.ndarray, _) -> np.ndarray:
        state = self.state[at]
        low = state & ((1 << CHANCE_BITS) - 1)
        value = low < chance
        self._advance(at, np.where(value, chance, (1 << CHANCE_BITS) - chance) * (state >> CHANCE_BITS) + low - np.where(value, 0, chance))
        return value

    def symbol(self, at: np.ndarray, _) -> np.ndarray:
        state = self.state[at]
        low = state & ((1 << self.frequencies.bits) - 1)
        value = self.symbols[low]
        self._advance(at, self.frequencies.shares[value] * (state >> self.frequencies.bits) + low - self.frequencies.starts[value])
        return value


def _run(coder: _Writer | _Reader, sizes: np.ndarray, ids: np.ndarray | None = None) -> np.ndarray:
    """Code ``ids`` (places among the distinct ids, one block a column), or read and return them; ``sizes`` falls from block to block."""
    count = len(sizes)
    out = np.zeros((int(sizes.max(initial=0)), count), np.int32) if ids is None else ids
    guesses = np.full((2, count * SLOTS), -1, np.int32)
    right = np.full((2, count * SLOTS), 1 << 14, np.int32)  # by context
    overall = np.full((2, count), 1 << 14, np.int64)
    weights = np.full((2, 2, count), 1 << 15, np.int64)
    lanes = np.arange(count)
    last = before = np.zeros(count, np.int64)
    for step in range(len(out)):
        n = int(np.searchsorted(-sizes, -step, "left"))
        last, before = last[:n], before[:n]
        own = last * 40503
        slots = [(lanes[:n] * SLOTS) + (x & (SLOTS - 1)) for x in ((own + before * 30011 + 7) >> 3, own >> 2)]
        guessed = [guesses[order][slots[order]] for order in (0, 1)]
        now = out[step, :n]
        left = np.ones(n, bool)
        for order in (0, 1):
            tried = guessed[order] >= 0
            if order:
                tried &= left & (guessed[1] != guessed[0])
            at = np.flatnonzero(tried)
            if len(at):
                guess, slot = guessed[order][at], slots[order][at]
                by_context, all_ = right[order][slot], overall[order][at]
                a, b = _STRETCH[by_context >> 4], _STRETCH[all_ >> 4]
                wa, wb = weights[order, 0][at], weights[order, 1][at]
                chance = _SQUASH[np.clip((a * wa + b * wb) >> 16, -2047, 2047) + 2047]
                hit = coder.flag(at, chance, now[at] == guess)
                target = hit * 65535
                error = target - chance
                weights[order, 0][at], weights[order, 1][at] = wa + (a * error >> 14), wb + (b * error >> 14)
                right[order][slot] = by_context + ((target - by_context) >> 2)
                overall[order][at] = all_ + ((target - all_) >> 5)
                found = at[hit]
                now[found] = guess[hit]
                left[found] = False
        at = np.flatnonzero(left)
        if len(at):
            now[at] = coder.symbol(at, now[at])
        for order in (0, 1):
            guesses[order][slots[order]] = now
        before, last = last, now.astype(np.int64)
    return out


def encode_ids(ids: np.ndarray) -> list[bytes]:
    """The frequencies of the ids, then blocks of up to 512 ids."""
    if not len(ids):
        return []
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    frequencies = _Frequencies.of(distinct, counts[distinct])
    place = np.zeros(len(counts), np.int32)
    place[distinct] = np.arange(len(distinct))
    blocks = [ids[i : i + BLOCK_IDS].astype("<u4") for i in range(0, len(ids), BLOCK_IDS)]
    table = np.zeros((len(blocks), len(blocks[0])), np.int32)
    table.ravel()[: len(ids)] = place[ids]
    writer = _Writer(frequencies)
    _run(writer, np.array([len(b) for b in blocks]), np.ascontiguousarray(table.T))
    coded = writer.finish(*table.shape)
    return [frequencies.packed(), *(HEADER.pack(len(b), zlib.crc32(b), zlib.crc32(c)) + c for b, c in zip(blocks, coded, strict=True))]


def decode_ids(blocks: list[bytes]) -> np.ndarray:
    """All ids that :func:`encode_ids` made blocks of; a damaged block raises an error."""
    if not blocks:
        return np.zeros(0, "<u4")
    frequencies = _Frequencies.unpacked(blocks[0])
    sizes = [HEADER.unpack_from(b)[0] for b in blocks[1:]]
    table = _run(_Reader(frequencies, [_checked(b) for b in blocks[1:]]), np.array(sizes)).T
    parts = [frequencies.ids[row[:size]].astype("<u4") for row, size in zip(table, sizes, strict=True)]
    for i, (part, block) in enumerate(zip(parts, blocks[1:], strict=True)):
        if zlib.crc32(part) != HEADER.unpack_from(block)[1]:
            raise ValueError(f"block {i}: its ids don't match its checksum")
    return np.concatenate(parts)
