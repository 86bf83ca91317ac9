"""The semantic gate and its tuning reports over stored embeddings.

A candidate's score is its best cosine against the keyword vectors of its
target, computed in double precision; a zero norm, a missing element or a NaN
scores 0.  It passes when the score is strictly above the target's threshold.

Keyword vectors are settings (targets x keywords), so they travel with the task,
and each Arrow batch of passage vectors is scored against all of them at once,
in the same stage as the join that brought the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.vectors import cosines
from ledgerlens.targets import Target, feature_names

DEFAULT_MODEL = "encoder-mini-384"
SWEEP = [round(i * 0.05, 2) for i in range(20)]


@dataclass(frozen=True)
class KeywordSet:
    """One target's threshold and the vectors of its keywords for one encoder."""

    feature: str
    threshold: float
    vectors: tuple[tuple[str, tuple[float, ...]], ...]


def keyword_vector_sets(keyword_vectors: DataFrame, targets: Sequence[Target], model: str = DEFAULT_MODEL) -> list[KeywordSet]:
    """Per target its threshold and keyword vectors, collected with a size check.

    Every stored keyword vector of the target's name and the model counts;
    copies of a (feature, keyword) row are dropped.  The table holds settings,
    one row per target keyword.
    A target with no vector for the model gets none and therefore scores 0.
    """
    names = [t.feature for t in targets]
    rows = (
        keyword_vectors.filter((F.col("model") == model) & F.col("feature").isin(*names))
        .dropDuplicates(["feature", "keyword"])
        .select("feature", "keyword", "vector")
        .collect()
    )
    by_feature: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["feature"], r["keyword"])):
        by_feature.setdefault(r["feature"], []).append((r["keyword"], tuple(float(x) for x in r["vector"])))
    return [KeywordSet(t.feature, t.threshold, tuple(by_feature.get(t.feature, ()))) for t in targets]


def _named_cosines(sets: Sequence[KeywordSet], feature: Column, vector: Column) -> Column:
    """``array<struct<keyword, cosine>>``: the row's cosine to every keyword vector of its feature."""
    known = {s.feature: s.vectors for s in sets}

    @F.arrow_udf("array<struct<keyword:string,cosine:double>>")
    def score(features: pa.Array, vectors: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(features))]
        names = np.array(features.to_pylist(), object)
        for name, keys in known.items():
            rows = np.flatnonzero(names == name)
            for i, row in zip(rows.tolist(), cosines(vectors.take(pa.array(rows)), [v for _, v in keys]).tolist(), strict=True):
                out[i] = [{"keyword": k, "cosine": c} for (k, _), c in zip(keys, row, strict=True)]
        return pa.array(out, pa.list_(pa.struct([("keyword", pa.string()), ("cosine", pa.float64())])))

    return score(feature, vector)


def cosine_pairs(rows: DataFrame, sets: Sequence[KeywordSet], vector: str = "vector") -> DataFrame:
    """Each row once for every keyword vector of its ``feature``, with ``keyword`` and ``cosine``."""
    return rows.select("*", F.inline(_named_cosines(sets, F.col("feature"), F.col(vector))))


def with_max_score(df: DataFrame, sets: Sequence[KeywordSet], vector: str = "vector") -> DataFrame:
    """Add ``max_score`` (null where ``vector`` is null) and ``threshold``.

    The best cosine is computed within the row, so nothing is joined or
    grouped.  A target without keyword vectors scores 0.
    """
    known = {s.feature: [v for _, v in s.vectors] for s in sets if s.vectors}

    @F.arrow_udf("double")
    def best(features: pa.Array, vectors: pa.Array) -> pa.Array:
        out, names = np.zeros(len(features)), np.array(features.to_pylist(), object)
        for name, keys in known.items():
            rows = np.flatnonzero(names == name)
            if len(rows):
                out[rows] = cosines(vectors.take(pa.array(rows)), keys).max(axis=1)
        return pa.array(out, mask=np.array(vectors.is_null()))

    threshold = F.lit(None).cast("double")
    for s in reversed(list(sets)):
        threshold = F.when(F.col("feature") == F.lit(s.feature), F.lit(float(s.threshold))).otherwise(threshold)
    return df.withColumn("max_score", best(F.col("feature"), F.col(vector))).withColumn("threshold", threshold)


def current_vectors(passage_vectors: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """One stored vector per passage for ``model``."""
    return (
        passage_vectors.filter(F.col("model") == model)
        .select("rec_id", "chunk_key", "vector")
        .dropDuplicates(["rec_id", "chunk_key"])
    )


def score_candidates(candidates: DataFrame, vectors: DataFrame, sets: Sequence[KeywordSet]) -> DataFrame:
    """Candidates with ``has_vector``, ``max_score`` and their target's ``threshold``."""
    joined = candidates.join(vectors, ["rec_id", "chunk_key"], "left")
    return with_max_score(joined.withColumn("has_vector", F.col("vector").isNotNull()), sets)


def semantic_gate(scored: DataFrame) -> DataFrame:
    """Scored candidates strictly above their target's threshold."""
    return scored.filter(F.col("has_vector") & (F.col("max_score") > F.col("threshold")))


def missing_vector_counts(scored: DataFrame) -> DataFrame:
    """Side output: candidates dropped per target because no vector was stored."""
    return scored.groupBy("feature").agg(F.count_if(~F.col("has_vector")).alias("n_missing_vector"))


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = SWEEP) -> DataFrame:
    """Candidates kept per target at each threshold, from one aggregation pass."""
    with_vec = scored.filter("has_vector")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if(F.col("max_score") > F.lit(t)).alias(f"k{i}"))
        aggs.append(F.count_if((F.col("max_score") > F.lit(t)) & F.col("is_fallback")).alias(f"f{i}"))
    per_feature = with_vec.groupBy("feature").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).cast("double").alias("threshold"),
                F.col(f"k{i}").alias("n_kept"),
                F.col(f"f{i}").alias("n_fallback_kept"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return per_feature.select("feature", "n", F.inline(rows)).select(
        "feature", "threshold", "n_kept", "n_fallback_kept", (F.col("n_kept") / F.col("n")).alias("share")
    )


def semantic_gate_agreement(hits: DataFrame, vectors: DataFrame, sets: Sequence[KeywordSet], targets: Sequence[Target]) -> DataFrame:
    """Counts of (lexical hit, semantic pass) per target over passages with a vector.

    ``hits`` are long passages with ``hit_features``.
    """
    rows = hits.join(vectors, ["rec_id", "chunk_key"]).select(
        "rec_id", "chunk_key", "vector", "hit_features", F.explode(feature_names(targets)).alias("feature")
    )
    scored = with_max_score(rows, sets).select(
        "feature",
        F.array_contains(F.col("hit_features"), F.col("feature")).alias("lexical"),
        (F.col("max_score") > F.col("threshold")).alias("semantic"),
    )
    counts = scored.groupBy("feature", "lexical", "semantic").agg(F.count(F.lit(1)).alias("n"))
    spark = hits.sparkSession
    grid = spark.createDataFrame(
        [(t.feature, lx, sm) for t in targets for lx in (False, True) for sm in (False, True)],
        "feature string, lexical boolean, semantic boolean",
    )
    return grid.join(counts, ["feature", "lexical", "semantic"], "left").select(
        "feature", "lexical", "semantic", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def keyword_vector_rows(keyword_vectors: DataFrame, model: str = DEFAULT_MODEL) -> list:
    rows = (
        keyword_vectors.filter(F.col("model") == model).dropDuplicates(["feature", "keyword"]).select(
            "feature", "keyword", "vector"
        )
        .collect()
    )
    return sorted(rows, key=lambda r: (r["feature"], r["keyword"]))


def _best_of_batches(df: DataFrame, rows: list, k: int) -> DataFrame:
    """The ``k`` passages of each Arrow batch nearest to each keyword: ``feature``, ``keyword``, ``rec_id``, ``chunk_key``, ``cosine``."""
    features, names, keys = (pa.array([r[c] for r in rows], t) for c, t in (("feature", pa.string()), ("keyword", pa.string()), ("vector", pa.list_(pa.float64()))))
    keys = keys.to_pylist()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [("rec_id", "ascending"), ("chunk_key", "ascending")], null_placement="at_start"))
            scores = cosines(batch["vector"], keys)
            first = np.argsort(-scores, axis=0, kind="stable")[:k]  # equal cosines stay in the order of their keys
            at, of = first.T.ravel(), np.repeat(np.arange(len(keys)), len(first))
            yield pa.RecordBatch.from_pydict(
                {
                    "feature": features.take(pa.array(of)),
                    "keyword": names.take(pa.array(of)),
                    "rec_id": batch["rec_id"].take(pa.array(at)),
                    "chunk_key": batch["chunk_key"].take(pa.array(at)),
                    "cosine": pa.array(scores[at, of]),
                }
            )

    return df.select("rec_id", "chunk_key", "vector").mapInArrow(best, "feature string, keyword string, rec_id long, chunk_key string, cosine double")


def nearest_passages_per_keyword(
    passage_vectors: DataFrame, keyword_vectors: DataFrame, model: str = DEFAULT_MODEL, k: int = 10
) -> DataFrame:
    """Exact top-``k`` stored passages per keyword by cosine; ties by rec_id, chunk_key.

    Each batch of passages is scored against all keywords at once and gives only
    its own ``k`` best per keyword, so the cosines of all other pairs are never
    sorted or exchanged.
    """
    rows = keyword_vector_rows(keyword_vectors, model)
    if not rows:
        return passage_vectors.sparkSession.createDataFrame(
            [], "feature string, keyword string, rank int, rec_id bigint, chunk_key string, cosine double"
        )
    pairs = _best_of_batches(passage_vectors.filter(F.col("model") == model), rows, k)
    w = Window.partitionBy("feature", "keyword").orderBy(F.col("cosine").desc(), "rec_id", "chunk_key")
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("feature", "keyword", F.col("rank").cast("int").alias("rank"), "rec_id", "chunk_key", "cosine")
    )


def threshold_calibration(labelled: DataFrame, thresholds: Sequence[float] = SWEEP) -> DataFrame:
    """Per target the threshold with the best F1 at telling valued passages apart.

    ``labelled`` has ``feature``, ``max_score`` and boolean ``label``.  Every
    threshold is counted in one aggregation pass; ties go to the smaller one.
    Targets without a positive label give no row.
    """
    aggs = [F.count(F.lit(1)).alias("n_labelled"), F.count_if("label").alias("n_pos")]
    for i, t in enumerate(thresholds):
        pred = F.col("max_score") > F.lit(t)
        aggs += [
            F.count_if(F.col("label") & pred).alias(f"tp{i}"),
            F.count_if(~F.col("label") & pred).alias(f"fp{i}"),
            F.count_if(F.col("label") & ~pred).alias(f"fn{i}"),
        ]
    per = labelled.groupBy("feature").agg(*aggs).filter(F.col("n_pos") > 0)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).cast("double").alias("threshold"),
                F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    scored = per.select("feature", "n_labelled", F.inline(rows)).select(
        "feature", "n_labelled", "threshold",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0).alias("precision"),
        (F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
        (2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).alias("f1"),
    )
    best = scored.groupBy("feature", "n_labelled").agg(
        F.max_by(F.struct("threshold", "precision", "recall", "f1"), F.struct(F.col("f1"), -F.col("threshold"))).alias("b")
    )
    return best.select("feature", "b.threshold", "b.precision", "b.recall", "b.f1", "n_labelled")
