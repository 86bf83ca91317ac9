"""Find and cut out benchmark passages in training documents.

A window is ten consecutive words of a benchmark item (the whole item if it has
fewer).  Words are runs of ASCII letters and digits and of all characters beyond
ASCII, with A-Z lower-cased.  Each batch of documents is a shard with an
FM-index of its own over the stretches made only of words that some item uses;
other words can't be part of a window.  All windows are searched at once and
their occurrences merge into spans.

The benchmark is sent to the tasks in blocks of a fixed size; with several
blocks the documents are passed over once for each.  A null or wordless text or
item matches nothing.  An item without an id marks words but isn't listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.passage_index import PassageIndex
from ledgerlens.llm.stages import stored
from ledgerlens.llm.words import hashed_words, spread

WINDOW = 10
BLOCK_BYTES = 32 << 20
#: Bytes between words: all ASCII but letters and digits.
BETWEEN = (np.arange(256) < 128) & ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

SPANS = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("stop", T.IntegerType()))
FOUND = T.StructType().add("n_words", T.LongType()).add("n_hit", T.LongType()).add("items", T.ArrayType(T.StringType())).add("spans", SPANS)


@dataclass(frozen=True)
class Windows:
    """Distinct windows by length as word numbers, and the items that hold each."""

    words: np.ndarray
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    items: list[str | None]


def benchmark_windows(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Windows:
    hashed = hashed_words(pa.array([text for _, text in items], pa.string()), BETWEEN)
    words, numbers = np.unique(hashed.code, return_inverse=True)
    lengths: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
    for i, part in enumerate(np.split(numbers + 2, np.cumsum(hashed.counts())[:-1]) if items else []):
        if len(part):
            k = min(window, len(part))
            rows = np.lib.stride_tricks.sliding_window_view(part, k)
            phrases, owners = lengths.setdefault(k, ([], []))
            phrases.append(rows)
            owners.append(np.full(len(rows), i))
    by_length = []
    for phrases, owners in lengths.values():
        distinct, which = np.unique(np.concatenate(phrases), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)]), axis=1)
        by_length.append((distinct, np.searchsorted(pairs[0], np.arange(len(distinct) + 1)), pairs[1]))
    return Windows(words, by_length, [None if i is None else str(i) for i, _ in items])


def find_in_shard(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, dict[int, np.ndarray], dict[int, set[str]]]:
    """Words of each text; for texts with hits, which of their words are hit and the ids of the items found."""
    hashed = hashed_words(texts, BETWEEN)
    counts = hashed.counts()
    if not len(windows.words) or not len(hashed.code):
        return counts, {}, {}
    at = np.minimum(np.searchsorted(windows.words, hashed.code), len(windows.words) - 1)
    used = windows.words[at] == hashed.code
    # Stretches of used words inside one text, long enough for the shortest window.
    breaks = np.ones(len(used) + 1, bool)
    breaks[1:-1] = (used[1:] != used[:-1]) | (hashed.text[1:] != hashed.text[:-1])
    edges = np.flatnonzero(breaks)
    starts, sizes = edges[:-1], np.diff(edges)
    long = used[starts] & (sizes >= min(rows.shape[1] for rows, _, _ in windows.by_length))
    starts, sizes = starts[long], sizes[long]
    if not len(starts):
        return counts, {}, {}
    origin = spread(starts, sizes + 1)  # the place after each stretch holds a separator
    symbols = at[np.minimum(origin, len(at) - 1)] + 2
    symbols[np.cumsum(sizes + 1) - 1] = 1
    index = PassageIndex(symbols)
    change = np.zeros(len(symbols) + 1, np.int64)
    found: dict[int, set[str]] = {}
    for rows, bounds, owners in windows.by_length:
        low, high = index.search(rows)
        window = np.repeat(np.arange(len(rows)), high - low)
        places = index.locate(spread(low, high - low))
        np.add.at(change, places, 1)
        np.add.at(change, places + rows.shape[1], -1)
        held = bounds[window + 1] - bounds[window]
        pairs = np.unique(np.stack([np.repeat(hashed.text[origin[places]], held), owners[spread(bounds[window], held)]]), axis=1)
        for text, item in pairs.T.tolist():
            found.setdefault(text, set()).add(windows.items[item])
    hit = origin[np.cumsum(change[:-1]) > 0]
    first = np.concatenate([[0], np.cumsum(counts)])
    numbers, begins = np.unique(hashed.text[hit], return_index=True)
    return counts, {int(t): part - first[t] for t, part in zip(numbers, np.split(hit, begins[1:]))}, found


def _word_places(text: str) -> np.ndarray:
    return np.array([m.span() for m in _WORD.finditer(text)], np.int64).reshape(-1, 2)


def search_documents(windows: Windows, text: Column, earlier: Column) -> Column:
    """Words, hit words, item ids and character spans to remove, joined with what earlier blocks found."""

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            counts, hits, found = find_in_shard(texts, windows)
            out = [{"n_words": int(n), "n_hit": 0, "items": [], "spans": []} for n in counts]
            past = {i: x for i, x in enumerate(before.to_pylist()) if x and x["n_hit"]} if before.null_count < len(before) else {}
            for i in sorted({*hits, *past}):
                places = _word_places(texts[i].as_py())
                hit = np.zeros(len(places), bool)
                hit[hits.get(i, np.zeros(0, np.int64))] = True
                for span in past.get(i, out[i])["spans"]:
                    hit |= (places[:, 0] >= span["start"]) & (places[:, 1] <= span["stop"])
                edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                out[i]["n_hit"] = int(hit.sum())
                out[i]["items"] = sorted((found.get(i, set()) | set(past.get(i, out[i])["items"])) - {None})
                out[i]["spans"] = [{"start": int(places[a, 0]), "stop": int(places[b - 1, 1])} for a, b in zip(edge[::2], edge[1::2])]
            yield pa.array(out, texts_type)

    texts_type = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
    return search(text, earlier)


def find_passages(docs: DataFrame, benchmark: DataFrame, name: str = "found", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with column ``name``: words, hit words, items found, and spans of ``text`` to remove."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("words"))
    size = items.agg(F.sum(F.octet_length("words") + 1)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    docs = docs.withColumn(name, F.lit(None).cast(FOUND))
    for block in range(blocks):
        if block:
            docs = stored(docs, "searched-documents")
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        docs = docs.withColumn(name, search_documents(benchmark_windows(sorted(((r["item"], r["words"]) for r in rows), key=str)), F.col("text"), F.col(name)))
    return docs


@F.arrow_udf(T.StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the characters in their spans."""
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        for cut in reversed(cuts or []):
            text = text[: cut["start"]] + text[cut["stop"] :]
        out.append(text)
    return pa.array(out, pa.string())
