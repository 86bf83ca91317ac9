import corpus_pipeline


def test_documents_without_text_stay_and_bad_ones_go(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "  ")], "doc_id long, text string")
    given = docs.unionByName(extra, allowMissingColumns=True)
    kept = corpus_pipeline.keep_good_documents(spark, given, medium)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.where("doc_id < 0").collect()} == {-1, -2, -3}
    assert 0 < kept.where("doc_id >= 0").count() < docs.count()
