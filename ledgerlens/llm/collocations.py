"""Phrases whose words stand together far more often than by chance.

Counting every phrase of a large collection would shuffle several times the
text.  A phrase can't be frequent unless its words and word pairs are, so words
are counted first, then pairs of frequent words, then longer phrases made of
frequent pairs.  These counts are kept by hashed slot, at two or three bytes for
each slot that a task has seen, and what is frequent goes into a filter of fixed
size.  It never misses a frequent phrase; at worst it lets others through, which
the last pass counts exactly, by their text, and drops.

The counts of frequent phrases are then kept in two orders: by their first words
and by their last words.  Merge joins read both in step and give each phrase the
counts of its two parts at every cut, and the largest count of the phrases that
extend it by a word on either side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stages import stored
from ledgerlens.llm.word_bytes import word_codes, word_spans
from ledgerlens.llm.words import mixed, slices

LONGEST = 5
SLICE = 4 << 20
#: Slots or phrases held by a task before they are passed on.
HELD = 4_000_000
#: A slot is the first 28 bits of a phrase's code: 10 for its block, 2 for its row there, 16 for its column.
BLOCKS, ROWS, COLUMNS = 1 << 10, 1 << 2, 1 << 16
SLOT_BITS = 28
#: The filter of frequent slots has ``2 ** FILTER_BITS`` bits, 16 MB, whatever the size of the collection.
FILTER_BITS = 27
#: Salts of a language's ranking: each keeps its own best before they meet.
SALTS = 32
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
GAP = BREAKS | np.isin(np.arange(256), [9, 32])


class _Phrases:
    """All words of some texts, and which of them follow each other within a piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.words = word_spans(texts, GAP)
        names = langs.dictionary_encode()
        self.langs = names.dictionary.to_pylist()
        self.lang = names.indices.to_numpy()[self.words.text] if len(texts) else np.zeros(0, np.int64)
        salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in self.langs], np.uint64)
        own = mixed(word_codes(self.words) + salts[self.lang]) if len(self.lang) else np.zeros(0, np.uint64)
        self.codes = {1: own}
        seen = np.concatenate([[0], np.cumsum(BREAKS[self.words.data], dtype=np.int64)])
        follows = np.zeros(len(own), bool)  # whether the next word belongs to the same piece
        follows[:-1] = (self.words.text[1:] == self.words.text[:-1]) & (seen[self.words.start[1:]] == seen[self.words.end[:-1]])
        self.whole = {1: np.ones(len(own), bool), 2: follows}

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, whether a phrase of ``n`` words begins there, and the phrase's code."""
        if n not in self.codes:
            whole, code = self.of(n - 1)
            self.codes[n] = mixed(code * np.uint64(3) + np.concatenate([self.codes[1][n - 1 :], np.zeros(min(n - 1, len(code)), np.uint64)]))
            if n not in self.whole:
                self.whole[n] = whole & np.concatenate([self.whole[2][n - 2 :], np.zeros(min(n - 2, len(code)), bool)])
        return self.whole[n], self.codes[n]


class _Filter:
    """A set of codes in a bit field of fixed size: it may hold too much, never too little."""

    def __init__(self, sizes: tuple[int, ...], blocks: pa.Table, places: int):
        self.sizes, self.shift = sizes, np.uint64(64 - places)
        self.bits = np.zeros((BLOCKS, (1 << places) // BLOCKS // 8), np.uint8)
        for block, bits in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist(), strict=True):
            self.bits[block] = np.frombuffer(bits, np.uint8)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> self.shift
        return (self.bits.ravel()[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _open(phrases: _Phrases, n: int, filters: list[_Filter]) -> np.ndarray:
    """Where phrases of ``n`` words begin that may be frequent, and so may all their parts that the filters know."""
    at = np.flatnonzero(phrases.of(n)[0])
    for known in filters:
        for size in known.sizes:
            for shift in range(n - size + 1):
                at = at[known.holds(phrases.of(size)[1][at + shift])]
    return at


def _blocks(held: list[np.ndarray]) -> pa.RecordBatch:
    """Counts of slots as one row for each block: how many slots its rows have, their columns, their counts."""
    slots, counts = np.unique(np.concatenate(held), return_counts=True)
    sizes = np.bincount(slots >> np.uint32(16), minlength=BLOCKS * ROWS).astype(np.uint32).reshape(BLOCKS, ROWS)
    ends = np.cumsum(sizes.sum(axis=1))
    parts = [np.split(x, ends[:-1]) for x in (slots.astype(np.uint16), counts.astype(np.uint32))]
    columns = [pa.array([x.tobytes() for x in part], pa.binary()) for part in (sizes, *parts)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(BLOCKS)), *columns], ["block", "sizes", "columns", "counts"])


def _frequent(docs: DataFrame, sizes: tuple[int, ...], filters: list[_Filter], least: int, places: int, most_held: int) -> _Filter:
    """A filter of the phrases of the given sizes that stand at least ``least`` times in the texts of one language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch.column(0), SLICE):
                phrases = _Phrases(batch.column(0)[part], batch.column(1)[part])
                held += [(phrases.of(n)[1][_open(phrases, n, filters)] >> np.uint64(64 - SLOT_BITS)).astype(np.uint32) for n in sizes]
                if sum(map(len, held)) > most_held:
                    yield _blocks(held)
                    held = []
        if held:
            yield _blocks(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits() -> pa.RecordBatch:
            frequent = np.zeros((1 << places) // BLOCKS, bool)
            frequent[np.flatnonzero(counts >= least) * len(frequent) // len(counts)] = True
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([np.packbits(frequent, bitorder="little").tobytes()])], ["block", "bits"])

        current, counts = None, np.zeros(0, np.int64)
        for batch in batches:
            for block, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != current:
                    if current is not None:
                        yield bits()
                    current, counts = block, np.zeros(ROWS * COLUMNS, np.int64)
                rows, columns, n = (np.frombuffer(x, kind) for x, kind in zip(parts, (np.uint32, np.uint16, np.uint32), strict=True))
                counts[np.repeat(np.arange(ROWS) * COLUMNS, rows) + columns] += n
        if current is not None:
            yield bits()

    counted = docs.select("_text", "_lang").mapInArrow(count, "block long, sizes binary, columns binary, counts binary")
    summed = counted.repartition("block").sortWithinPartitions("block").mapInArrow(add, "block long, bits binary")
    return _Filter(sizes, summed.toArrow(), places)


def phrase_counts(docs: DataFrame, filters: list[_Filter], least: int, most_held: int) -> DataFrame:
    """Exact counts by text: ``lang``, ``words`` (an array) and ``n`` of each frequent phrase; no words: all words of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            kinds = pa.string(), pa.list_(pa.string()), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in held.values()], kind) for i, kind in enumerate(kinds)], ["lang", "words", "n"])

        held: dict[object, list] = {}  # by code of the phrase, or by language for all its words
        for batch in batches:
            for part in slices(batch.column(0), SLICE):
                phrases = _Phrases(batch.column(0)[part], batch.column(1)[part])
                for lang, n in zip(phrases.langs, np.bincount(phrases.lang, minlength=len(phrases.langs)).tolist(), strict=True):
                    held.setdefault(lang, [lang, [], 0])[2] += n
                for size in range(1, LONGEST + 1):
                    at = _open(phrases, size, filters)
                    codes, first, counts = np.unique(phrases.of(size)[1][at], return_index=True, return_counts=True)
                    for code, i, n in zip(codes.tolist(), at[first].tolist(), counts.tolist(), strict=True):
                        if code not in held:
                            held[code] = [phrases.langs[phrases.lang[i]], [phrases.words.word(j).decode() for j in range(i, i + size)], 0]
                        held[code][2] += n
                if len(held) > most_held // 10:
                    yield rows()
                    held = {}
        yield rows()

    counts = docs.select("_text", "_lang").mapInArrow(count, "lang string, words array<string>, n long")
    return counts.groupBy("lang", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.size("words") == 0))


def collocations(docs: DataFrame, least: int = 100, most: int = 2_000, filter_bits: int = FILTER_BITS, most_held: int = HELD) -> DataFrame:
    """The ``most`` best phrases of two to five words of each language.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of its parts at the cut with the lowest score, the number ``n`` of words
    of the language, and ``score = floor(1000 * a * n / (l * r))``.  Phrases
    stand ``least`` times or more, and more often than every longer phrase around
    them.  Null and empty texts have no words, a null language is ``und``, and
    repeated rows count each.  Tasks pass on their counts
    when they hold ``most_held`` codes; collections with more than some ten million
    frequent pairs gain from a larger filter, ``2 ** filter_bits`` bits.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("_text"), F.coalesce("lang", F.lit("und")).alias("_lang"))
    filters: list[_Filter] = []
    for sizes in ((1,), (2,), tuple(range(3, LONGEST + 1))):
        filters.append(_frequent(docs, sizes, filters, least, filter_bits, most_held))
    counts = stored(phrase_counts(docs, filters, least, most_held), "phrase-counts")

    size = F.size("words")
    known = counts.where(size > 0)
    phrases = known.where(size > 1)
    by_first, by_last = (known.select("lang", F.col("words").alias(part), F.col("n").alias(name)) for part, name in (("_first", "l"), ("_last", "r")))
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("_cut"))
    cuts = cuts.select("*", F.slice("words", 1, F.col("_cut")).alias("_first"), F.slice("words", F.col("_cut") + 1, size - F.col("_cut")).alias("_last"))
    cuts = cuts.join(by_first.hint("merge"), ["lang", "_first"]).join(by_last.hint("merge"), ["lang", "_last"])

    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    totals = counts.where(size == 0).select("lang", "n")
    cuts = cuts.join(totals, "lang").withColumn("_above", exact["a"] * exact["n"].cast("decimal(16,0)") * 1000).withColumn("_below", exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(F.expr("_above div _below").alias("score"), "_cut", "l", "r")).alias("_best"))

    inner = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)))
    around = phrases.where(size > 2).select("lang", inner.alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("_around"))
    scored = scored.join(around.hint("merge"), ["lang", "words"], "left").where(F.coalesce("_around", F.lit(0)) < F.col("a"))

    rows = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "_best.l", "_best.r", "n", "_best.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*best)
    few = rows.withColumn("_place", F.row_number().over(salted)).where(F.col("_place") <= most)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
