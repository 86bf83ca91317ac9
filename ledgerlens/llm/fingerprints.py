"""Document fingerprints that show which passages differ between two versions.

A text's paragraphs, cut after every 24 words, are hashed into an invertible
Bloom lookup sketch: each digest is added to three cells that keep a count, the
exclusive or of the digests, and that of their checksums.  Subtracting the
sketches of two texts leaves only the digests in which they differ, and peeling
cells that hold a single digest recovers them.  Where that fails because too
much differs, it is tried again with larger sketches.

Equal texts have equal fingerprints.  A null text counts as empty; the empty
text has an empty sketch, which is fully like itself and unlike all others.
"""

from __future__ import annotations

import base64
import re
import struct
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSAGE_WORDS = 24
CELL = struct.Struct("<iQI")
_PASSAGE = re.compile(rf"(?:\S+[^\S\n]*){{1,{PASSAGE_WORDS}}}")

Sketch = list[tuple[int, int, int]]


def passage_digests(text: str) -> list[int]:
    """Digests of a text's passages; a repeated passage gets another digest each time."""
    seen: Counter[str] = Counter()
    out = []
    for passage in _PASSAGE.findall(text):
        passage = passage.rstrip()
        seen[passage] += 1
        out.append(int.from_bytes(blake2b(f"{seen[passage]}:{passage}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little"))
    return out


def _checksum(digest: int) -> int:
    return (digest * 0x9E3779B97F4A7C15 >> 29) & 0xFFFFFFFF


def _cells(digest: int, third: int) -> tuple[int, int, int]:
    """One cell in each third of the sketch."""
    return digest % third, third + (digest >> 21) % third, 2 * third + (digest >> 42) % third


def add(sketch: Sketch, digests: list[int], times: int = 1) -> Sketch:
    cells = list(sketch)
    for d in digests:
        for i in _cells(d, len(cells) // 3):
            count, keys, checks = cells[i]
            cells[i] = count + times, keys ^ d, checks ^ _checksum(d)
    return cells


def subtract(a: Sketch, b: Sketch) -> Sketch:
    return [(x[0] - y[0], x[1] ^ y[1], x[2] ^ y[2]) for x, y in zip(a, b, strict=True)]


def peel(sketch: Sketch) -> tuple[list[int], list[int]] | None:
    """Digests added and digests taken away; None if they can't all be recovered."""
    cells = list(sketch)
    found: tuple[list[int], list[int]] = ([], [])
    ready = list(range(len(cells)))
    while ready:
        count, digest, check = cells[ready.pop()]
        if count in (1, -1) and check == _checksum(digest):
            found[count < 0].append(digest)
            for i in _cells(digest, len(cells) // 3):
                cells[i] = cells[i][0] - count, cells[i][1] ^ digest, cells[i][2] ^ check
                ready.append(i)
    return None if any(c != (0, 0, 0) for c in cells) else found


def empty(third: int) -> Sketch:
    return [(0, 0, 0)] * (3 * third)


def sketch_text(text: str | None) -> Sketch:
    """The smallest sketch, by doubling, from which all of the text's own digests can be recovered."""
    digests = passage_digests(text or "")
    third = 2
    while 3 * third < 1.2 * len(digests) or peel(add(empty(third), digests)) is None:
        third *= 2
    return add(empty(third), digests)


def differing(a: Sketch, b: Sketch) -> tuple[list[int], list[int]]:
    """Digests that only the first or only the second text has, with larger sketches after each failure."""
    if len(a) == len(b) and (found := peel(subtract(a, b))) is not None:
        return found
    own, other = peel(a), peel(b)
    third = max(len(a), len(b)) // 3
    while True:
        found = peel(subtract(add(empty(third), own[0]), add(empty(third), other[0])))
        if found is not None:
            return found
        third *= 2


def likeness(a: Sketch, b: Sketch) -> float:
    """Shared passages as a part of all passages of two texts."""
    if a == b:
        return 1.0
    only_a, only_b = differing(a, b)
    total = (sum(c[0] for c in a) + sum(c[0] for c in b)) // 3
    apart = len(only_a) + len(only_b)
    return (total - apart) / (total + apart) if total + apart else 1.0


def written(sketch: Sketch) -> str:
    return base64.b64encode(b"".join(CELL.pack(*c) for c in sketch)).decode()


def read(fingerprint: str) -> Sketch:
    return list(CELL.iter_unpack(base64.b64decode(fingerprint)))


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The sketch of each whole text as base64."""
    return pa.array([written(sketch_text(t)) for t in texts.to_pylist()], pa.string())


@F.arrow_udf(T.DoubleType())
def fingerprint_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprints, 0 to 1; null if either is missing."""
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([None if x is None or y is None else 1.0 if x == y else likeness(read(x), read(y)) for x, y in pairs], pa.float64())
