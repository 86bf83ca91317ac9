"""Learned views of the stored passage vectors: clusters, an IVF index, a classifier.

All three use Spark MLlib estimators, so training and scoring run as
distributed jobs.  Vectors are L2-normalized first, which makes Euclidean
k-means order passages by cosine.  Vectors with a NaN, a null element or another
width than most are left out and scored as null; those of zero length stay zero
in the classifier and are left out of the clusters, which have no place for them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.vectors import cosines, norm, safe_cosine

DEFAULT_SEED = 7


# Cells of the search index, and how many of them a keyword probes.
CELLS, PROBES = 64, 12


def usual_width(vectors: DataFrame) -> int:
    """The width that most stored vectors have."""
    row = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return row["width"] if row else 0


def complete(v: Column, width: int) -> Column:
    """The vector has the given width and no missing or NaN element."""
    return F.coalesce((F.size(v) == width) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x)), F.lit(False))


def scorable(v: Column, width: int) -> Column:
    return complete(v, width) & (norm(v) > 0)


def unit_features(df: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Add ``features``: the vector scaled to unit length, as an MLlib vector."""
    v = F.col(vector_col)
    n = norm(v)
    return df.withColumn("features", array_to_vector(F.transform(v, lambda x: x.cast("double") / n)))


def cluster_passage_vectors(vectors: DataFrame, k: int = 8, max_iter: int = 30, seed: int = DEFAULT_SEED) -> tuple[DataFrame, object]:
    """k-means topic clusters of passage vectors.

    Returns ``(assignments, model)``; assignments are ``(rec_id, chunk_key,
    model, cluster, centroid_cosine)`` for every scorable vector.
    """
    good = unit_features(vectors.filter(scorable(F.col("vector"), usual_width(vectors)))).persist()
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster").fit(good)
    centers = [c.tolist() for c in model.clusterCenters()]
    centre_lit = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    out = model.transform(good).select(
        "rec_id", "chunk_key", "model", F.col("cluster").cast("int").alias("cluster"),
        safe_cosine(vector_to_array("features"), F.element_at(centre_lit, F.col("cluster") + 1)).alias("centroid_cosine"),
    )
    return out, model


def ivf_nearest(
    vectors: DataFrame,
    keywords: list,
    k: int = 10,
    n_cells: int = CELLS,
    n_probe: int = PROBES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate top-``k`` passages per keyword with an inverted-file index.

    k-means cells partition the unit vectors; each keyword probes the cells
    whose centroids are closest to it, and exact cosines are computed only for
    passages in those cells (an equi-join on the cell id against a broadcast
    probe table of keywords x probes).  ``keywords`` are rows with
    ``feature``, ``keyword`` and ``vector`` (a settings-sized list).  All
    scorable vectors take part in the fit.  A keyword vector of zero length
    probes every cell, as all its cosines are 0.
    """
    spark = vectors.sparkSession
    good = unit_features(vectors.filter(scorable(F.col("vector"), usual_width(vectors)))).persist()
    if good.isEmpty() or not keywords:
        return spark.createDataFrame([], "feature string, keyword string, rec_id bigint, chunk_key string, cosine double")
    model = KMeans(k=n_cells, maxIter=20, seed=seed, featuresCol="features", predictionCol="cell").fit(good)
    centers = np.array([c for c in model.clusterCenters()])
    probe_rows = []
    for r in keywords:
        q = np.array(r["vector"], dtype=float)
        qn = np.linalg.norm(q)
        known = len(q) == centers.shape[1] and np.isfinite(qn) and qn > 0
        cells = np.argsort(-(centers @ (q / qn)))[:n_probe] if known else np.arange(len(centers))
        for cell in cells:
            probe_rows.append((int(cell), r["feature"], r["keyword"], [float(x) for x in r["vector"]]))
    probe = spark.createDataFrame(probe_rows, "cell int, feature string, keyword string, kvec array<double>")
    assigned = model.transform(good).select("rec_id", "chunk_key", "vector", F.col("cell").cast("int").alias("cell"))
    scored = assigned.join(F.broadcast(probe), "cell").select(
        "feature", "keyword", "rec_id", "chunk_key", safe_cosine(F.col("vector"), F.col("kvec")).alias("cosine")
    )
    w = Window.partitionBy("feature", "keyword").orderBy(F.col("cosine").desc(), "rec_id", "chunk_key")
    return scored.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def keyword_cosine_features(vectors: DataFrame, keyword_rows: list) -> DataFrame:
    """``features`` = unit vector followed by its cosine to every keyword vector; all vectors have one width."""
    keys = [[float(x) for x in r["vector"]] for r in keyword_rows]

    @F.arrow_udf("array<double>")
    def features(batch: pa.Array) -> pa.Array:
        own = batch.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        lengths = np.sqrt(sum((x * x for x in own.T), np.zeros(len(own))))[:, None]
        unit = np.divide(own, lengths, out=np.zeros_like(own), where=lengths > 0)
        rows = np.hstack([unit, cosines(batch, keys)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))

    return vectors.withColumn("features", array_to_vector(features(F.col("vector"))))


def train_value_classifier(labelled: DataFrame, keyword_rows: list, seed: int = DEFAULT_SEED):
    """Logistic regression of ``label`` on vector and keyword-cosine features.

    Trains on even ``rec_id`` and reports the area under the ROC curve on odd
    ``rec_id``.  Returns ``(model, auc)``.  The labelled vectors are kept while
    they are read for the width, the training and the evaluation.
    """
    labelled = labelled.select("rec_id", "vector", F.col("label").cast("double").alias("label")).persist()
    data = keyword_cosine_features(labelled.filter(complete(F.col("vector"), usual_width(labelled))), keyword_rows)
    train = data.filter(F.col("rec_id") % 2 == 0)
    held = data.filter(F.col("rec_id") % 2 == 1)
    model = LogisticRegression(maxIter=100, regParam=0.01, featuresCol="features", labelCol="label").fit(train)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC")
    auc = evaluator.evaluate(model.transform(held)) if held.limit(1).count() else float("nan")
    labelled.unpersist()
    return model, auc


def score_passages(model, vectors: DataFrame, keyword_rows: list) -> DataFrame:
    """``(rec_id, chunk_key, prob)`` for every vector; null for incomplete vectors."""
    whole = complete(F.col("vector"), model.numFeatures - len(keyword_rows))
    good = vectors.filter(whole)
    bad = vectors.filter(~whole).select("rec_id", "chunk_key", F.lit(None).cast("double").alias("prob"))
    scored = model.transform(keyword_cosine_features(good, keyword_rows)).select(
        "rec_id", "chunk_key", vector_to_array("probability")[1].alias("prob")
    )
    return scored.unionByName(bad)
