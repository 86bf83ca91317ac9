import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import vector_search


def plain_nearest(rows, k, every):
    """Score every pair in Python."""
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v in whole:
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i)
            out |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)}
    return out


def vectors(n, width, chance):
    centres = [[chance.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    return [(i, [c + chance.gauss(0, 0.1) for c in chance.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("block", [7, 10_000])
def test_nearest_rows_equal_all_pairs(spark, block):
    chance = random.Random(3)
    rows = vectors(1_500, 8, chance)
    rows += [(2_000 + i, rows[10][1]) for i in range(12)]  # more equal vectors than places
    rows += [(3_000, None), (3_001, [float("nan")] * 8), (3_002, [None] * 8), (3_003, [math.inf] * 8), (3_010, [1.0] * 3), (3_020, []), (None, [1.0] * 8)]
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, embedding array<double>, score int, rank string").repartition(5)
    found = [tuple(r) for r in vector_search.nearest_by_product(table, F.col("vec_id") % 30 == 0, block=block).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_nearest(rows, 5, 30)


def test_few_rows_large_numbers_and_no_rows(spark):
    rows = [(0, [1e4, -1e4]), (1, [3e8 + 1, 1.0]), (2, [1e8, 2.0]), (3, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in vector_search.nearest_by_product(table, F.col("vec_id") == 0).collect()} == plain_nearest(rows, 5, 30)
    huge = spark.createDataFrame([(0, [1e30]), (1, [1e30])], "vec_id long, embedding array<double>")
    assert [r["score"] for r in vector_search.nearest_by_product(huge, F.col("vec_id") == 0).collect()] == [2**63 - 1]
    assert vector_search.nearest_by_product(table.where("false"), F.lit(True)).collect() == []


def test_bounds_rule_out_most_candidates(spark, monkeypatch):
    rows = vectors(3_000, 8, random.Random(4))
    scored = spark.sparkContext.accumulator(0)
    plain = vector_search._Best.add

    def counted(self, i, scores, ids):
        scored.add(len(ids))
        plain(self, i, scores, ids)

    best = vector_search._Best(vector_search._matrix(spark_free(rows[:50]), 8), vector_search.np.arange(50), 5)
    table = vector_search._matrix(spark_free(rows), 8)
    pivots = vector_search._far_apart(table[:200], 16)
    monkeypatch.setattr(vector_search._Best, "add", counted)
    best.search(table, vector_search.np.arange(len(rows)), vector_search._distances(table, pivots), vector_search._distances(best.queries, pivots))
    assert scored.value < 0.5 * 50 * len(rows)


def spark_free(rows):
    return vector_search.pa.array([v for _, v in rows], vector_search.pa.list_(vector_search.pa.float64()))
