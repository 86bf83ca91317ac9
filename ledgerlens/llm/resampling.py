"""Draw documents whose words are distributed like those of a target collection.

Every hashed word has a gain: the log ratio of its share in the target to its
share in all documents.  A document's weight is the sum of its words' gains,
looked up in one array.  Adding repeatable Gumbel noise to the weights and
keeping the highest scores draws documents without replacement with odds that
follow their weights.

The cut is found by distributed quickselect: random rows serve as pivots, one
aggregate counts the rows before each and equal to it, and only the rows between
two pivots stay in question.  Nothing but the drawn rows is ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_rank
from ledgerlens.llm.stages import stored
from ledgerlens.llm.word_bytes import word_crc32, word_spans
from ledgerlens.llm.words import slices

BUCKETS = 10_000
SLICE = 4 << 20
PIVOTS = 32
#: ASCII bytes other than digits and a-z; texts are lower-cased first.
GAP = (np.arange(256) < 128) & ~np.isin(np.arange(256), [*range(48, 58), *range(97, 123)])


def _features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Text number and bucket of every word, slice by slice, with the number of texts in the slice."""
    for part in slices(texts, SLICE):
        words = word_spans(texts[part], GAP)
        yield words.text, word_crc32(words) % np.uint32(buckets), words.texts


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket, _ in _features(batch.column(0), buckets):
                total += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's smoothed shares in target and source."""
    goal, held, n = int(target.sum()), int(source.sum()), len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * (held + n) / ((s + 1) * (goal + n)))) for t, s in zip(target.tolist(), source.tolist(), strict=True)], np.int64)


def importance(gains: np.ndarray, text: Column) -> Column:
    """Struct of a text's number of words ``n_features`` and its ``weight``, the sum of their gains (no words: 0)."""

    @F.arrow_udf("struct<n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        counts, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for number, bucket, n in _features(texts, len(gains)):
            ends = np.cumsum(np.bincount(number, minlength=n))
            sums = np.concatenate([[0], np.cumsum(gains[bucket])])
            counts.append(np.diff(ends, prepend=0))
            weights.append(np.diff(sums[ends], prepend=0))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(weights))], ["n_features", "weight"])

    return weigh(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Whole thousandths of a Gumbel variable that depends on seed and id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def nth_key(rows: DataFrame, n: int, key: str = "doc_id", score: str = "score") -> tuple[int, int] | None:
    """Score and key of the ``n``-th row by falling score, then rising key; null if there are fewer rows.

    Each turn takes ``PIVOTS`` random rows that are still in question and counts
    exactly how many rows come before each and how many equal it.
    """

    def before(s, k) -> Column:
        return (F.col(score) > s) | ((F.col(score) == s) & (F.col(key) < k))

    def equal(s, k) -> Column:
        return (F.col(score) == s) & (F.col(key) == k)

    open_rows, passed, turn = rows, 0, 0
    while n > 0:
        picked = open_rows.orderBy(F.xxhash64(key, F.lit(turn)), key, score).limit(PIVOTS).select(score, key).collect()
        pivots = sorted({(-r[0], r[1]) for r in picked})
        if not pivots:
            return None
        counts = open_rows.agg(*(F.count_if(c) for s, k in pivots for c in (before(-s, k), equal(-s, k)))).first()
        low = high = None
        for (s, k), less, same in zip(pivots, counts[::2], counts[1::2], strict=True):
            if passed + less >= n:
                high = (-s, k)
                break
            if passed + less + same >= n:
                return -s, k
            low, skipped = (-s, k), less + same
        if low:
            open_rows = open_rows.where(~before(*low) & ~equal(*low))
            passed += skipped
        if high:
            open_rows = open_rows.where(before(*high))
        turn += 1
    return None


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null: not drawn).

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    highest scores first, ties to the smaller id.  Null and empty texts have no
    words and weight 0.  Rows without an id have no score and are never drawn.
    Repeated rows count and are ranked one by one.
    """
    gains = bucket_gains(bucket_counts(target, buckets), bucket_counts(docs, buckets))
    weighed = docs.select("doc_id", importance(gains, F.col("text")).alias("_i")).select("doc_id", "_i.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "importance")
    eligible = (F.col("n_features") >= least_words) & F.col("score").isNotNull()
    rows = scored.where(eligible)
    drawn = rows.count() * percent // 100
    last = nth_key(rows, drawn)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = last
    wins = F.coalesce(eligible & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id))), F.lit(False))
    ranked = global_rank(scored.where(wins), [F.desc("score"), F.asc("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))  # repeated rows at the cut
    return ranked.unionByName(scored.where(~wins).withColumn("rank", F.lit(None).cast("long")))
