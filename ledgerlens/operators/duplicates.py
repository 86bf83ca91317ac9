"""Near-duplicate filings by MinHash with banding, verified exactly.

A filing's shingles are the distinct texts of its long passages.  Its MinHash
signature is a set of minima of seeded 64-bit hashes over those shingles,
computed as ordinary aggregates (partial on the map side, so a very long
filing never sits whole in one task).  Signatures are cut into bands; filings
sharing a band bucket are candidates, and every candidate pair's Jaccard is
then counted exactly by joining the two shingle sets on the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS = 20
ROWS_PER_BAND = 5


def shingles(long_chunks: DataFrame) -> DataFrame:
    """Distinct ``(filename, content)`` of long passages."""
    return long_chunks.select("filename", "content").distinct()


def minhash_signatures(sh: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    n = bands * rows
    mins = [F.min(F.xxhash64(F.lit(i), F.col("content"))).alias(f"m{i}") for i in range(n)]
    return sh.groupBy("filename").agg(*mins)


def band_buckets(sig: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    keyed = F.array(
        *[
            F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"m{b * rows + j}") for j in range(rows)]).alias("bucket"))
            for b in range(bands)
        ]
    )
    return sig.select("filename", F.inline(keyed))


def copy_groups(sh: DataFrame) -> DataFrame:
    """``(filename, rep)``: filings with the same shingle set share a representative.

    The set fingerprint is the shingle count and two order-free XORs of seeded
    64-bit hashes, all partial aggregates; ``rep`` is the smallest filename of
    its group.
    """
    prints = sh.groupBy("filename").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64(F.lit(-1), F.col("content"))).alias("_x1"),
        F.bit_xor(F.xxhash64(F.lit(-2), F.col("content"))).alias("_x2"),
    )
    reps = prints.groupBy("_n", "_x1", "_x2").agg(F.min("filename").alias("rep"))
    return prints.join(reps, ["_n", "_x1", "_x2"]).select("filename", "rep")


def _candidate_pairs(sh: DataFrame) -> DataFrame:
    buckets = band_buckets(minhash_signatures(sh))
    a = buckets.select(F.col("filename").alias("filename_a"), "band", "bucket")
    b = buckets.select(F.col("filename").alias("filename_b"), "band", "bucket")
    return a.join(b, ["band", "bucket"]).filter(F.col("filename_a") < F.col("filename_b")).select(
        "filename_a", "filename_b"
    ).distinct()


def _exact_jaccard(candidates: DataFrame, sh: DataFrame) -> DataFrame:
    sizes = sh.groupBy("filename").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        candidates.join(sh.withColumnRenamed("filename", "filename_a"), "filename_a")
        .join(sh.withColumnRenamed("filename", "filename_b"), ["filename_b", "content"])
        .groupBy("filename_a", "filename_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    with_sizes = shared.join(
        sizes.select(F.col("filename").alias("filename_a"), F.col("n").alias("na")), "filename_a"
    ).join(sizes.select(F.col("filename").alias("filename_b"), F.col("n").alias("nb")), "filename_b")
    jaccard = F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))
    return with_sizes.select("filename_a", "filename_b", jaccard.alias("jaccard"))


def near_duplicate_filings(long_chunks: DataFrame, min_jaccard: float = 0.8) -> DataFrame:
    """Pairs ``filename_a < filename_b`` with exact Jaccard of at least ``min_jaccard``.

    ``long_chunks`` holds ``filename`` and ``content`` of the documents to
    compare.  Exact copies are collapsed to one representative first, so band
    buckets hold distinct documents only and a large group of copies does not
    multiply the candidate join; the pairs found among representatives, and
    the copies of each (Jaccard 1), are then expanded to every member.
    """
    return near_duplicate_pairs(shingles(long_chunks), min_jaccard)


def near_duplicate_pairs(sh: DataFrame, min_jaccard: float = 0.8) -> DataFrame:
    """:func:`near_duplicate_filings` from the shingle table ``(filename, content)``.

    The shingles are read several times (fingerprints, signatures, exact
    counts); callers that can should pass them materialized.
    """
    groups = copy_groups(sh)
    rep_sh = sh.join(groups.filter(F.col("filename") == F.col("rep")).select("filename"), "filename", "left_semi")
    rep_pairs = _exact_jaccard(_candidate_pairs(rep_sh), rep_sh).filter(F.col("jaccard") >= min_jaccard)
    members_a = groups.select(F.col("rep").alias("filename_a"), F.col("filename").alias("m_a"))
    members_b = groups.select(F.col("rep").alias("filename_b"), F.col("filename").alias("m_b"))
    across = rep_pairs.join(members_a, "filename_a").join(members_b, "filename_b").select(
        F.least("m_a", "m_b").alias("filename_a"), F.greatest("m_a", "m_b").alias("filename_b"), "jaccard"
    )
    ga = groups.select("rep", F.col("filename").alias("filename_a"))
    gb = groups.select("rep", F.col("filename").alias("filename_b"))
    within = ga.join(gb, "rep").filter(F.col("filename_a") < F.col("filename_b")).select(
        "filename_a", "filename_b", F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(within) if min_jaccard <= 1.0 else across
