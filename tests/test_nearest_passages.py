"""The exact search for the passages nearest to each keyword, on vectors made up here."""

from ledgerlens.operators.semantic import DEFAULT_MODEL, nearest_passages_per_keyword


def test_only_the_best_pairs_leave_a_batch_and_ties_go_by_key(spark):
    rows = [(i // 3, f"c{i % 3}", DEFAULT_MODEL, [1.0, float(i % 5)]) for i in reversed(range(60))]
    passages = spark.createDataFrame(rows, "rec_id long, chunk_key string, model string, vector array<float>")
    keywords = spark.createDataFrame([("T", "a", DEFAULT_MODEL, [1.0, 0.0]), ("T", "none", DEFAULT_MODEL, [0.0, 0.0])], "feature string, keyword string, model string, vector array<float>")
    got = nearest_passages_per_keyword(passages, keywords, k=4)
    assert "Generate" not in got._jdf.queryExecution().executedPlan().toString()  # no row for every pair
    found = sorted((r.keyword, r["rank"], r.rec_id, r.chunk_key) for r in got.collect())
    assert found == [
        *[("a", n + 1, i // 3, f"c{i % 3}") for n, i in enumerate((0, 5, 10, 15))],
        *[("none", n + 1, i // 3, f"c{i % 3}") for n, i in enumerate(range(4))],
    ]
