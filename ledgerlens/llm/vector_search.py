"""Exact nearest vectors by inner product, with most candidates ruled out by a table of distances to pivots.

The distances of every vector to a few pivots are computed once and stored.  By
the triangle inequality the largest difference between a query's and a
candidate's distance to the same pivot is a lower bound on how far apart the two
are, and so an upper bound on their inner product.  Candidates are scored in the
order of that bound until it falls below the worst score still kept.

Queries are taken in blocks of a fixed size, which go to all tasks; the vectors
themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stages import stored
from ledgerlens.storage import work_dir

SCALE = 256
PIVOTS = 16
#: Rows from which the pivots are chosen; they also give each query its first bound.
SAMPLE = 1_000
#: Queries sent to the tasks at a time, and candidates scored at a time at first.
BLOCK = 20_000
STEP = 32
LARGEST = (1 << 63) - 1


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole components, one row per vector; missing components at the end are 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; any beyond 64 bits are held at the largest or smallest number."""
    if np.sqrt((rows**2).sum(axis=1).max(initial=0) * (query @ query)) < 2**53:
        return (rows @ query).astype(np.int64)
    ints = [int(x) for x in query]
    return np.array([max(-LARGEST, min(LARGEST, sum(int(a) * b for a, b in zip(row, ints, strict=True)))) for row in rows], np.int64)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in pivots]) if len(pivots) else np.zeros((0, len(rows)))


def _far_apart(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different rows, each the farthest from those before it."""
    chosen: list[int] = []
    nearest = (sample**2).sum(axis=1) + 1
    while len(chosen) < n and len(sample) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


class _Best:
    """The ``k`` best scores and ids of every query so far; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray | None = None):
        self.queries, self.ids, self.k = queries, ids, k
        self.least = np.full(len(ids), -LARGEST, np.int64) if least is None else least
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def fresh(self) -> _Best:
        """The same queries and bounds without what was found."""
        return _Best(self.queries, self.ids, self.k, self.least.copy())

    def start(self, rows: np.ndarray, ids: np.ndarray) -> None:
        """Bound each query's worst kept score from below by that among some of the rows."""
        for i, query in enumerate(self.queries):
            scores = _products(rows[ids != self.ids[i]], query)
            if len(scores) >= self.k:
                self.least[i] = np.partition(scores, -self.k)[-self.k]

    def add(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = (scores >= self.least[i]) & (ids != self.ids[i])
        if not keep.any():
            return
        scores, ids = np.concatenate([self.found[i][0], scores[keep]]), np.concatenate([self.found[i][1], ids[keep]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[i] = scores[best], ids[best]
        if len(best) == self.k:
            self.least[i] = max(self.least[i], int(scores[best[-1]]))

    def search(self, rows: np.ndarray, ids: np.ndarray, to_pivots: np.ndarray, query_to_pivots: np.ndarray) -> None:
        """Score the candidates of a batch that can still be among the best."""
        squares = (rows**2).sum(axis=1)
        for i, query in enumerate(self.queries):
            both = squares + query @ query
            apart = np.abs(to_pivots - query_to_pivots[:, i, None]).max(axis=0, initial=0)
            bound = (both - apart**2) / 2 + 1 + 1e-9 * both  # the last terms cover rounding
            open_rows = np.flatnonzero(bound >= self.least[i])
            open_rows = open_rows[np.argsort(-bound[open_rows])]
            at, step = 0, STEP
            while at < len(open_rows) and bound[open_rows[at]] >= self.least[i]:
                part = open_rows[at : at + step]
                self.add(i, _products(rows[part], query), ids[part])
                at, step = at + step, 2 * step


def _usable(vector: Column) -> Column:
    """Whether all components are there, finite, and small enough for their squares to be finite."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < 1e150, F.lit(False))), F.lit(False))


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", block: int = BLOCK) -> DataFrame:
    """For every row that ``is_query`` marks, the ``k`` other rows with the largest inner products.

    Returns ``query_id``, ``rank`` from 1, the found row's key and its ``score``.
    Each component counts as ``floor(256 * x)``.  Rows without a key or with a
    null vector, or one that holds null, NaN or infinity, take no part.  Shorter
    vectors count as filled up with zeros.  Repeated rows are candidates each; a
    query id that stands on several rows is searched once, with its largest vector.  Scores beyond 64 bits are held at the
    largest or smallest number.
    """
    spark = vectors.sparkSession
    rows = vectors.where(_usable(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("_id"), F.col(vector).alias("_vector"), F.coalesce(is_query, F.lit(False)).alias("_query"))
    width = rows.agg(F.max(F.size("_vector"))).first()[0] or 0
    picked = rows.orderBy(F.xxhash64("_id"), "_id", "_vector").limit(SAMPLE).toArrow()
    sample, sample_ids = _matrix(picked["_vector"].combine_chunks(), width), picked["_id"].to_numpy()
    pivots = _far_apart(sample, PIVOTS)

    @F.arrow_udf("array<double>")
    def to_pivots(column: pa.Array) -> pa.Array:
        found = _distances(_matrix(column, width), pivots)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * len(pivots), pa.int32()), pa.array(found.T.ravel()))

    table = stored(rows.withColumn("_to_pivots", to_pivots("_vector")), "pivot-table")
    queries = stored(table.where("_query").groupBy("_id").agg(F.max("_vector").alias("_vector")), "queries")
    folder = work_dir(spark, "nearest")
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    blocks = -(-queries.count() // block)
    for number in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("_id"), F.lit(blocks)) == number).toArrow()
        best = _Best(_matrix(chosen["_vector"].combine_chunks(), width), chosen["_id"].to_numpy(), k)
        best.start(sample, sample_ids)
        _search_block(table, best, pivots, schema).write.mode("append").parquet(folder)
    found = spark.read.schema(schema).parquet(folder)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), F.col("vec_id").alias(key), "score").where(F.col("rank") <= k)


def _search_block(table: DataFrame, block: _Best, pivots: np.ndarray, schema: str) -> DataFrame:
    """Each task's best candidates for the queries of one block."""
    query_to_pivots = _distances(block.queries, pivots)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = block.fresh()
        for batch in batches:
            near = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(pivots)).T
            best.search(_matrix(batch.column(1), block.queries.shape[1]), batch.column(0).to_numpy(), near, query_to_pivots)
        counts = [len(scores) for scores, _ in best.found]
        columns = [np.repeat(best.ids, counts), *(np.concatenate([f[i] for f in best.found]) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return table.select("_id", "_vector", "_to_pivots").mapInArrow(search, schema)
