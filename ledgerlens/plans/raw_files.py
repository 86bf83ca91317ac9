"""From a manifest and raw JSON-lines files to one value per year, filing and target.

A manifest names files by year, and years may share files.  All years are served
by one scan: the file names are matched first, without opening a file, and every
file that some year needs is read and parsed once.  A filing's passages pass the
gates once, however many years select it.

Stored vectors and a log of model replies take the place of live models, so a
run costs no model call and can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.replies import OK
from ledgerlens.functions.text import chunk_order
from ledgerlens.operators import lexical, replies, semantic
from ledgerlens.sources import manifest as mf
from ledgerlens.sources.jsonl import list_files, scan_jsonl
from ledgerlens.sources.records import source_order
from ledgerlens.targets import BUILT_IN_TARGETS, Target, feature_names

YEARS = tuple(str(y) for y in range(1993, 2021))


@dataclass(frozen=True)
class RawRun:
    """What a run over raw files leaves behind, each a table in its folder."""

    values: DataFrame
    evidence: DataFrame
    malformed: DataFrame
    unmatched_entries: DataFrame


def stable_id(rec_id: Column) -> Column:
    """The record's id, or for a record without one a negative number made from its file and line."""
    place = F.xxhash64("src_file", "src_line").bitwiseAND(F.lit((1 << 63) - 1))
    return F.coalesce(rec_id, -1 - place)


def filings_by_year(records: DataFrame, file_years: DataFrame) -> DataFrame:
    """``(year, filename, rec_id)``: per year and filename the last matching record in source order.

    ``file_years`` says which years a file belongs to.  A record matches a year
    that occurs in its filename or its year field.
    """
    heads = records.where(F.col("filename").isNotNull()).select("rec_id", "filename", F.col("year").alias("_stated"), "src_file", "src_line")
    dated = heads.join(file_years, "src_file").where(F.col("filename").contains(F.col("year")) | F.coalesce(F.col("_stated").contains(F.col("year")), F.lit(False)))
    return dated.groupBy("year", "filename").agg(F.max_by("rec_id", source_order()).alias("rec_id"))


def answers(gated: DataFrame, log: DataFrame) -> DataFrame:
    """Gated passages with the logged reply that stands for each, null where none was given."""
    parsed = replies.current_replies(replies.parse_model_replies(log))
    current = parsed.select("filename", "chunk_key", "feature", "feature_info", "feature_value", "status")
    return gated.select("rec_id", "filename", "chunk_key", "feature").join(current, ["filename", "chunk_key", "feature"], "left")


def extract_from_raw_files(
    spark: SparkSession,
    corpus: str,
    schema: StructType,
    entries: DataFrame,
    keyword_vectors: DataFrame,
    passage_vectors: DataFrame,
    log: DataFrame,
    folder: str,
    years: Iterable[str] = YEARS,
    targets: Sequence[Target] = BUILT_IN_TARGETS,
    split: str = "test",
    model: str = semantic.DEFAULT_MODEL,
) -> RawRun:
    """Extract every target from the filings that the manifest names for each year.

    ``corpus`` holds the JSON-lines files and ``schema`` declares their fields.
    Everything is written under ``folder``: the parsed ``records``, ``malformed``
    lines with file and line number, ``unmatched_entries`` of the manifest, the
    ``values`` (one per year, filing and target, ``""`` where no passage gave
    one) and the ``evidence``, the analysis of every answered passage.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    manifests = {year: mf.parse_manifest(entries, year) for year in years}
    matched = kept(mf.match_files(list_files(spark, corpus), manifests), "file_years")
    usable = {e.line_no for manifest in manifests.values() for e in manifest}
    unmatched = kept(entries.where(F.col("line_no").isin(usable)).join(matched.select("line_no"), "line_no", "left_anti"), "unmatched_entries")

    wanted = dict.fromkeys(mf.glob_to_regex(e.path) for manifest in manifests.values() for e in manifest if e.split == split)
    good, bad = scan_jsonl(spark, corpus, schema, wanted="|".join(wanted) or "^$")
    records = kept(good.withColumn("rec_id", stable_id(F.col("rec_id"))), "records")
    malformed = kept(bad, "malformed")

    filings = kept(filings_by_year(records, matched.where(F.col("split") == split).select("src_file", "year").distinct()), "filings")
    texts = records.join(filings.select("rec_id"), "rec_id", "left_semi")
    candidates = lexical.lexical_candidates(texts, targets, keep=("filename",)).drop("content")
    scored = semantic.score_candidates(candidates, semantic.current_vectors(passage_vectors, model), semantic.keyword_vector_sets(keyword_vectors, targets, model))
    answered = kept(answers(semantic.semantic_gate(scored), log), "answers")

    accepted = F.when(F.col("status") == OK, chunk_order(F.col("chunk_key")))
    found = answered.groupBy("rec_id", "feature").agg(F.count("*").alias("n_requests"), F.max_by(F.struct("feature_value", "chunk_key"), accepted).alias("w"))
    grid = filings.select("year", "filename", "rec_id", F.explode(feature_names(targets)).alias("feature"))
    values = grid.join(found, ["rec_id", "feature"], "left").select(
        "year", "filename", "feature",
        F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests"),
        F.coalesce("w.feature_value", F.lit("")).alias("feature_value"),
        "w.chunk_key",
    )
    evidence = filings.join(answered.where("status IS NOT NULL").drop("filename"), "rec_id").drop("rec_id")
    return RawRun(kept(values, "values"), kept(evidence, "evidence"), malformed, unmatched)
