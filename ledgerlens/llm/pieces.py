"""SentencePiece segmentation: best and N-best encodings of whole texts, and exact decoding.

The pieces and scores come from a SentencePiece model file.  No piece crosses
the border before a run of spaces, so a text is cut there into units, and a
text's best encoding joins the best encodings of its units.  A forward Viterbi
pass runs over all distinct units of a batch at once and also gives the loss of
each unit's second-best path.

The N best encodings of a text can differ from the best one only in the N - 1
units where changing costs least.  A backward A* search over the lattice of
those units finds them; the forward scores are its exact heuristics, so paths
come out in order and none is expanded in vain.

A character without a piece is written as bytes.  Text that isn't null decodes
to exactly the same text; null and empty texts have no pieces.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import BASE, BYTE_CODES, SEGMENT, _hashes, mixed, slices, spread, text_bytes

BEST = 4
LONGEST = 64
CHUNK = 16_384
SPACE_MARK = "▁"
#: Bytes of text that a task encodes at a time, and id lists that it decodes at a time.
SLICE = 1 << 20
LISTS = 500
#: Bytes of units whose lattices a worker remembers; a lattice takes about a kilobyte for each.
UNITS_HELD = 1 << 15

Edge = tuple[int, int, tuple[int, ...], float]


class PieceModel:
    """Pieces, scores and look-up tables of a model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.bytes_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i).replace(SPACE_MARK, " ").encode(): (i, model.get_score(i)) for i in plain}
        if len(self.bytes_ids) != 256 or any(b" " in p.lstrip(b" ") for p in self.pieces):
            raise ValueError(f"{path}: needs byte pieces, and spaces only at the start of pieces")
        self.unknown = min((s for _, s in self.pieces.values() if s > -1e8), default=0.0) - 10
        surface = {i: p for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes_ids.items()}
        parts = [surface.get(i, b"") for i in every]
        self.surface = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        used = np.zeros(256, bool)
        used[np.frombuffer(b"".join(self.pieces), np.uint8)] = True
        self.alone = ~used & (np.arange(256) < 128)  # stand in no piece, so each is a unit
        self.seen = np.zeros(1 << 20, bool)
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in {len(p) for p in self.pieces if len(p) <= LONGEST}:
            rows = [(p, *v) for p, v in self.pieces.items() if len(p) == size]
            codes = np.zeros(len(rows), np.uint64)
            for column in np.frombuffer(b"".join(p for p, *_ in rows), np.uint8).reshape(-1, size).T:
                codes = codes * np.uint64(BASE) + BYTE_CODES[column]
            order = np.argsort(codes)
            self.by_size[size] = codes[order], np.array([i for _, i, _ in rows], np.int32)[order], np.array([s for *_, s in rows])[order]
            self.seen[self.slot(codes)] = True
        self.longest = max((len(p) for p in self.pieces), default=0)
        self.lattices: dict[bytes, tuple[list[list[Edge]], list[float]]] = {}
        self.held = 0

    @staticmethod
    def slot(codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(44)).view(np.int64)

    def lattice(self, unit: bytes) -> tuple[list[list[Edge]], list[float]]:
        """The lattice of a unit, remembered until those of too many bytes are held."""
        if unit not in self.lattices:
            if self.held + len(unit) > UNITS_HELD:
                self.lattices, self.held = {}, 0
            self.lattices[unit] = self._lattice(unit)
            self.held += len(unit)
        return self.lattices[unit]

    def _lattice(self, unit: bytes) -> tuple[list[list[Edge]], list[float]]:
        """Edges into each byte position (from, to, ids, score), and the best score up to it."""
        into: list[list[Edge]] = [[] for _ in range(len(unit) + 1)]
        for stop in range(1, len(unit) + 1):
            for start in range(max(0, stop - self.longest), stop):
                if found := self.pieces.get(unit[start:stop]):
                    into[stop].append((start, stop, (found[0],), found[1]))
        best = self._forward(into)
        if best[-1] == -np.inf:
            edge = [i for i in range(len(unit) + 1) if i == len(unit) or unit[i] & 0xC0 != 0x80]
            for start, stop in zip(edge, edge[1:]):
                if unit[start:stop] not in self.pieces:
                    into[stop].append((start, stop, tuple(self.bytes_ids[b] for b in unit[start:stop]), self.unknown))
            best = self._forward(into)
        return into, best

    @staticmethod
    def _forward(into: list[list[Edge]]) -> list[float]:
        best = [0.0]
        for edges in into[1:]:
            best.append(max((best[e[0]] + e[3] for e in edges), default=-np.inf))
        return best

    def n_best(self, units: list[bytes], n: int, within: float = np.inf) -> list[tuple[float, list[tuple[int, ...]]]]:
        """The ``n`` best joint segmentations of some units, best first: total score, and the ids of each unit.

        Paths that lose more than ``within`` against the best one are left out.
        """
        lattices = [self.lattice(u) for u in units]
        before = np.concatenate([[0.0], np.cumsum([best[-1] for _, best in lattices])]).tolist()
        order = count()
        least = before[-1] - within - 1e-6
        heap = [(-before[-1], next(order), 0.0, len(units) - 1, len(units[-1]) if units else 0, None)]
        visits: Counter[tuple[int, int]] = Counter()
        out = []
        while heap and len(out) < n:
            total, _, after, unit, place, path = heapq.heappop(heap)
            visits[unit, place] += 1
            if visits[unit, place] > n:  # n paths at least as good lead through here already
                continue
            while place == 0 and unit > 0:
                unit -= 1
                place = len(units[unit])
            if place == 0:
                ids: list[list[tuple[int, ...]]] = [[] for _ in units]
                while path:
                    (at, some), path = path
                    ids[at].append(some)
                out.append((-total, [tuple(chain.from_iterable(parts)) for parts in ids]))
                continue
            into, best = lattices[unit]
            for start, _, ids, score in into[place]:
                total = after + score + best[start] + before[unit]
                if total >= least and best[start] > -np.inf:
                    heapq.heappush(heap, (-round(total, 6), -next(order), after + score, unit, start, ((unit, ids), path)))
        return out

    def viterbi(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best encodings of distinct units: all ids, their number, score, and the loss of the second-best path, by unit."""
        order = np.argsort(-sizes, kind="stable")
        counts, score, loss = np.zeros(len(sizes), np.int64), np.zeros(len(sizes)), np.full(len(sizes), np.inf)
        owners, places, ids = [], [], []
        odd = order[: int((sizes > LONGEST).sum())]
        rest = order[len(odd) :]
        hard = [odd]
        for part in np.split(rest, range(CHUNK, len(rest), CHUNK)) if len(rest) else []:
            n, width = sizes[part], int(sizes[part[0]])
            best = np.full((width + 1, len(part)), -np.inf)
            second, piece, back = best.copy(), np.zeros(best.shape, np.int32), np.zeros(best.shape, np.int8)
            best[0] = 0.0
            codes: list[np.ndarray] = []  # of the 1, 2, ... bytes that end here
            for stop in range(1, width + 1):
                alive = int(np.searchsorted(-n, -stop, "right"))
                letter = BYTE_CODES[data[starts[part[:alive]] + stop - 1]]
                codes = [letter, *(c[:alive] * np.uint64(BASE) + letter for c in codes[: self.longest - 1])]
                for size, code in enumerate(codes, 1):
                    if size not in self.by_size:
                        continue
                    maybe = np.flatnonzero(self.seen[self.slot(code)])
                    known, known_ids, scores = self.by_size[size]
                    at = np.minimum(np.searchsorted(known, code[maybe]), len(known) - 1)
                    right = known[at] == code[maybe]
                    unit, at = maybe[right], at[right]
                    new = best[stop - size, unit] + scores[at]
                    old = best[stop, unit]
                    wins = new > old
                    second[stop, unit] = np.maximum(np.maximum(second[stop, unit], np.minimum(new, old)), second[stop - size, unit] + scores[at])
                    unit, at = unit[wins], at[wins]
                    best[stop, unit], piece[stop, unit], back[stop, unit] = new[wins], known_ids[at], size
            column = np.arange(len(part))
            reached = best[n, column] > -np.inf
            hard.append(part[~reached])
            score[part], loss[part] = best[n, column], np.subtract(best[n, column], second[n, column], out=np.full(len(part), np.inf), where=reached)
            column, place, step = column[reached], n[reached].copy(), 0
            while len(column):
                owners.append(part[column])
                places.append(np.full(len(column), step))
                ids.append(piece[place, column])
                place = place - back[place, column]
                counts[part[column]] += 1
                column, place, step = column[place > 0], place[place > 0], step + 1
        for i in np.concatenate(hard).tolist():
            found = self.n_best([data[starts[i] : starts[i] + sizes[i]].tobytes()], 2)
            path = found[0][1][0]
            score[i], counts[i] = found[0][0], len(path)
            loss[i] = found[0][0] - found[1][0] if len(found) > 1 else np.inf
            owners.append(np.full(len(path), i))
            places.append(np.arange(len(path))[::-1])
            ids.append(np.array(path, np.int32))
        flat = np.zeros(int(counts.sum()), np.int32)
        if len(flat):
            owner = np.concatenate(owners)
            flat[np.cumsum(counts)[owner] - 1 - np.concatenate(places)] = np.concatenate(ids)
        return flat, counts, score, loss

    def encode(self, texts: pa.Array, n: int = BEST) -> pa.Array:
        """Best ids and score of each text, and the next ``n - 1`` encodings as edits of the best one."""
        filled = texts.fill_null("")
        led = pc.if_else(pc.equal(pc.binary_length(filled), 0), filled, pc.binary_join_element_wise(pa.scalar(" ", filled.type), filled, pa.scalar("", filled.type)))
        data, bounds = text_bytes(led)
        space, alone = data == 32, self.alone[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[:-1] = alone
        begins[1:-1] |= alone[:-1] | (space[1:] & ~space[:-1])
        begins[bounds] = True
        edges = np.flatnonzero(begins)
        starts, sizes = edges[:-1], np.diff(edges)
        codes = np.zeros(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            to = max(first + 1, int(np.searchsorted(edges, starts[first] + SEGMENT, "right")) - 1)
            base = starts[first]
            codes[first:to] = _hashes(data[base : edges[to]], None, BYTE_CODES, starts[first:to] - base, edges[first + 1 : to + 1] - base)
            first = to
        _, example, which = np.unique(mixed(codes) + sizes.astype(np.uint64), return_index=True, return_inverse=True)
        flat, counts, score, loss = self.viterbi(data, starts[example], sizes[example])
        lengths = counts[which]
        ids = flat[spread((np.cumsum(counts) - counts)[which], lengths)]
        piece_of_unit = np.concatenate([[0], np.cumsum(lengths)])
        units = np.searchsorted(starts, bounds)
        total = np.concatenate([[0.0], np.cumsum(score[which])])[units]
        losses = loss[which]
        others = []
        for a, b, top in zip(units[:-1].tolist(), units[1:].tolist(), np.diff(total).tolist()):
            own = losses[a:b]
            least = np.arange(b - a) if b - a < n else np.sort(np.argpartition(own, n - 2)[: n - 1]) if n > 1 else []
            chosen = [a + i for i in least if own[i] < np.inf]
            within = float(own[list(least)].max()) if len(chosen) == n - 1 else np.inf  # changing any one of them gives n paths
            others.append(self._edits(data, starts, sizes, chosen, within, top, ids, piece_of_unit, piece_of_unit[a], n) if chosen else [])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(piece_of_unit[units], pa.int32()), pa.array(ids)), pa.array(np.diff(total)), pa.array(others, _OTHERS)],
            ["ids", "score", "others"],
        )

    def _edits(self, data, starts, sizes, chosen, within, top, ids, piece_of_unit, first, n) -> list[dict]:
        ranges = [(int(piece_of_unit[u]), int(piece_of_unit[u + 1])) for u in chosen]
        now = [tuple(ids[a:b].tolist()) for a, b in ranges]
        paths = self.n_best([data[starts[u] : starts[u] + sizes[u]].tobytes() for u in chosen], n, within)
        best = paths[0][0]
        return [
            {"score": top + score - best, "edits": [{"start": a - int(first), "stop": b - int(first), "ids": list(new)} for (a, b), old, new in zip(ranges, now, path) if old != new]}
            for score, path in paths
            if path != now
        ][: n - 1]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of id lists."""
        ids = ids.fill_null([]) if ids.null_count else ids
        flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))]).astype(np.int64)
        sizes = self.sizes[flat]
        data = self.surface[spread(self.starts[flat], sizes)]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[ends]
        led = np.zeros(len(data), bool)  # the space that encoding puts before each text
        firsts = bounds[:-1][np.diff(bounds) > 0]
        led[firsts] = data[firsts] == 32
        gone = np.concatenate([[0], np.cumsum(led)])
        text = pa.py_buffer(data[~led].tobytes())
        return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer((bounds - gone[bounds]).astype(np.int64).tobytes()), text).cast(pa.string())


_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
_EDIT = T.StructType().add("start", T.IntegerType()).add("stop", T.IntegerType()).add("ids", T.ArrayType(T.IntegerType()))
ENCODED = (
    T.StructType()
    .add("ids", T.ArrayType(T.IntegerType()))
    .add("score", T.DoubleType())
    .add("others", T.ArrayType(T.StructType().add("score", T.DoubleType()).add("edits", T.ArrayType(_EDIT))))
)


DECODED = T.StructType([*ENCODED.fields, T.StructField("text", T.StringType())])


@lru_cache(2)
def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once in each worker process."""
    return PieceModel(path)


def encoded_slices(path: str, batches: Iterator[pa.Array], n: int) -> Iterator[pa.Array]:
    """Encodings of all texts, passed on slice by slice, so that no more than one slice's are held."""
    model = piece_model(path)
    for texts in batches:
        for part in slices(texts, SLICE):
            yield model.encode(texts[part], n)


def decoded_slices(path: str, lists: pa.Array) -> Iterator[pa.Array]:
    """Texts of all id lists, some lists at a time."""
    model = piece_model(path)
    for first in range(0, len(lists), LISTS):
        yield model.decode(lists[first : first + LISTS])


def encode_pieces(path: str, text: Column, n: int = BEST) -> Column:
    """Best ids of each whole text, their score, and the next best encodings as edits."""

    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded_slices(path, batches, n)

    return encode(text)


def decode_pieces(path: str, ids: Column) -> Column:
    """The text that a list of ids stands for."""

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield from decoded_slices(path, lists)

    return decode(ids)


def encode_and_decode_pieces(path: str, text: Column, n: int = BEST) -> Column:
    """What :func:`encode_pieces` gives, and as ``text`` what :func:`decode_pieces` makes of the best ids.

    Each task needs one Python worker for both.  Two steps, one after the other,
    take two, and Spark keeps all workers with what they have loaded.
    """

    @F.arrow_udf(DECODED)
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in encoded_slices(path, batches, n):
            texts = pa.concat_arrays([pa.array([], pa.string()), *decoded_slices(path, encoded.field("ids"))])
            yield pa.StructArray.from_arrays([*encoded.flatten(), texts], DECODED.names)

    return both(text)
