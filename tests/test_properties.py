"""Properties that hold whatever the layout: partition counts, grid size, cosine forms."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.functions.replies import OK
from ledgerlens.functions.vectors import cosines, safe_cosine
from ledgerlens.operators.semantic import KeywordSet, cosine_pairs, with_max_score


def _rounded(rows):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)


@pytest.mark.parametrize("name", ["lexical_candidates", "tfidf_weights", "resolve_feature_values", "semantic_gate"])
def test_results_do_not_depend_on_partition_count(spark, medium, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rounded(getattr(jobs, name)(spark, medium).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rounded(getattr(jobs, name)(spark, medium).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many and len(few) > 0


def test_value_grid_is_documents_times_targets(spark, medium):
    selected = jobs.select_filings_for_year(spark, medium).filter(F.col("filename").isNotNull())
    grid = jobs.complete_value_grid(spark, medium)
    assert grid.count() == selected.count() * 3
    assert grid.select("filename", "feature").distinct().count() == grid.count()


def test_accepted_replies_are_the_current_ok_replies(spark, medium):
    accepted = jobs.accepted_replies(spark, medium)
    keys = accepted.select("filename", "chunk_key", "feature")
    assert keys.distinct().count() == accepted.count() > 0
    parsed = jobs.parse_model_replies(spark, medium).select("reply_id", "status")
    statuses = {r["status"] for r in accepted.join(parsed, "reply_id").collect()}
    assert statuses == {OK}
    resolved = jobs.resolve_feature_values(spark, medium).select("reply_id")
    assert resolved.join(accepted, "reply_id", "left_anti").count() == 0


# Rows with the awkward vectors the scoring must survive: exact, opposite,
# zero, NaN, a null element, a short and a long vector, and no vector at all.
KEYWORD = [0.6, 0.8, 0.0]
ODD_VECTORS = [
    (1, [0.6, 0.8, 0.0]),
    (2, [-0.6, -0.8, 0.0]),
    (3, [0.0, 0.0, 0.0]),
    (4, [float("nan"), 1.0, 0.0]),
    (5, [1.0, None, 0.0]),
    (6, [1.0, 0.0]),
    (7, [1.0, 0.0, 0.0, 0.0]),
    (8, [0.1, 0.2, 0.3]),
    (9, None),
]


def _odd(spark):
    return spark.createDataFrame(ODD_VECTORS, "id long, vector array<float>")


def test_batch_cosines_equal_the_lambda_form(spark):
    df = _odd(spark)
    kv = F.array(*[F.lit(x) for x in KEYWORD])
    lam = {r["id"]: r["c"] for r in df.select("id", safe_cosine(F.col("vector"), kv).alias("c")).collect()}
    batch = cosines(pa.array([v for _, v in ODD_VECTORS], pa.list_(pa.float32())), [KEYWORD])[:, 0]
    for (i, _), c in zip(ODD_VECTORS, batch):
        assert lam[i] == c, i
    assert lam[1] == pytest.approx(1.0) and lam[2] == pytest.approx(-1.0)
    assert [lam[i] for i in (3, 4, 5, 6, 7)] == [0.0] * 5


def test_scores_of_wide_vectors_equal_numpy(spark, capsys):
    chance = np.random.default_rng(1)
    vectors, keys = chance.normal(size=(50, 384)), chance.normal(size=(7, 384))
    rows = [(i, "T", [float(x) for x in v]) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "rec_id long, feature string, vector array<double>")
    scored = with_max_score(df, [KeywordSet("T", 0.5, tuple((str(i), tuple(k)) for i, k in enumerate(keys)))])
    scored.explain()
    assert "Join" not in capsys.readouterr().out
    unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    best = (unit(vectors) @ unit(keys).T).max(axis=1)
    assert np.allclose([r.max_score for r in scored.orderBy("rec_id").collect()], best)


def test_max_score_takes_the_best_keyword_and_keeps_missing_vectors(spark):
    df = _odd(spark).select(
        F.col("id").alias("rec_id"), F.lit("k").alias("chunk_key"), F.lit("T").alias("feature"), "vector"
    )
    sets = [KeywordSet("T", 0.5, (("a", tuple(KEYWORD)), ("b", (0.0, 0.0, 1.0))))]
    scored = {r["rec_id"]: r for r in with_max_score(df, sets).collect()}
    assert len(scored) == len(ODD_VECTORS)
    assert scored[9]["max_score"] is None
    assert scored[1]["max_score"] == pytest.approx(1.0)
    best8 = max(0.3 / math.sqrt(0.14), (0.06 + 0.16) / math.sqrt(0.14))
    assert scored[8]["max_score"] == pytest.approx(best8, rel=1e-6)
    assert all(r["threshold"] == 0.5 for r in scored.values())
    pairs = cosine_pairs(df.filter(F.col("vector").isNotNull()), sets).count()
    assert pairs == 2 * (len(ODD_VECTORS) - 1)
    none = with_max_score(df, [KeywordSet("T", 0.5, ())]).filter("rec_id = 1").first()
    assert none["max_score"] == 0.0


def test_wide_values_equal_the_long_grid(spark, medium):
    grid = jobs.complete_value_grid(spark, medium).collect()
    want = {}
    for r in grid:
        want.setdefault(r["filename"], {"Year": r["year"]})[r["feature"]] = r["feature_value"]
    got = {
        r["Filename"]: {"Year": r["Year"], "REVENUE": r["REVENUE"], "LOSS": r["LOSS"], "INDUSTRY": r["INDUSTRY"]}
        for r in jobs.pivot_values_wide(spark, medium).collect()
    }
    assert got == want and len(got) > 0
    csv_rows = jobs.write_values_csv(spark, medium).collect()
    assert {(r["Feature"], r["Filename"], r["Year"], r["Feature_Value"]) for r in csv_rows} == {
        (r["feature"], r["filename"], r["year"], r["feature_value"]) for r in grid
    }
