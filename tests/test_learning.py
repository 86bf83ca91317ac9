"""Vector views: index recall, clusters and the value classifier, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerlens.operators.learning import cluster_passage_vectors, ivf_nearest, score_passages, train_value_classifier


@pytest.fixture(scope="module")
def vectors(spark):
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(8, 12))
    rows = [(i, "k", "m", [float(x) for x in centres[i // 2 % 8] + 0.3 * chance.normal(size=12)]) for i in range(1200)]
    rows += [(2000, "k", "m", [0.0] * 12), (2001, "k", "m", [float("nan")] * 12), (2002, "k", "m", [1.0] * 5), (2003, "k", "m", None)]
    return spark.createDataFrame(rows, "rec_id long, chunk_key string, model string, vector array<double>").cache()


def test_index_finds_nearly_all_of_the_nearest(vectors):
    rows = {r.rec_id: np.array(r.vector) for r in vectors.where("rec_id < 1200").collect()}
    keys = [Row(feature="T", keyword=str(i), vector=[float(x) for x in rows[i]]) for i in range(8)]
    keys.append(Row(feature="T", keyword="zero", vector=[0.0] * 12))
    got = {}
    for r in ivf_nearest(vectors, keys).collect():
        got.setdefault(r.keyword, {})[r.rec_id] = r.cosine
    assert sorted(got["zero"]) == list(range(10))
    found = 0
    for key in keys[:8]:
        q = np.array(key.vector)
        exact = {i: float(v @ q / np.linalg.norm(v) / np.linalg.norm(q)) for i, v in rows.items()}
        best = sorted(exact, key=lambda i: -exact[i])[:10]
        found += len(set(best) & set(got[key.keyword]))
        assert all(abs(exact[i] - c) < 1e-9 for i, c in got[key.keyword].items())
    assert found >= 72


def test_clusters_and_classifier(vectors):
    assigned, _ = cluster_passage_vectors(vectors, k=8)
    rows = assigned.collect()
    assert len(rows) == 1200 and all(-1 <= r.centroid_cosine <= 1 + 1e-9 for r in rows)
    labelled = vectors.selectExpr("*", "rec_id div 2 % 8 < 3 AS label")
    keys = [Row(feature="T", keyword="a", vector=[1.0] * 12)]
    model, auc = train_value_classifier(labelled, keys)
    assert auc > 0.95
    scored = {r.rec_id: r.prob for r in score_passages(model, vectors, keys).collect()}
    assert len(scored) == 1204 and scored[2000] is not None
    assert [scored[i] for i in (2001, 2002, 2003)] == [None] * 3


def test_training_computes_the_labelled_rows_once(spark, vectors):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def label(i):
        computed.add(1)
        return i // 2 % 8 < 3

    labelled = vectors.where("rec_id < 1200").withColumn("label", label("rec_id"))
    train_value_classifier(labelled, [Row(feature="T", keyword="a", vector=[1.0] * 12)])
    assert computed.value == 1200
