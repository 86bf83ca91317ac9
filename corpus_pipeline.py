"""From raw documents to encoded training text, in five stages.

Each stage is written as Parquet under the session's shared folder and read
again as the next one's input.  All but the last keep the columns of
``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.  Null and
empty texts pass the filters that can't judge them and are encoded as no pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, near_duplicates, personal_data, pieces, quality
from ledgerlens.llm.stages import stored

SIMILAR_FROM_PERCENT = 80


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _with_text(docs: DataFrame, rows: DataFrame, text) -> DataFrame:
    """``rows`` with the columns of ``docs``, a new text, and its length where the column is there."""
    new = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return new.select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold; those without text can't be judged and stay."""
    model = quality.fit_quality(docs, _table(spark, sf_dir, "labels"))
    no_text = F.trim(F.coalesce("text", F.lit(""))) == ""
    return docs.where(no_text | (quality.quality_score(model, F.col("text")) >= quality.KEEP_FROM))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose shingle sets share 80% or more."""
    groups = near_duplicates.near_duplicate_components(docs, SIMILAR_FROM_PERCENT)
    dropped = groups.where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    found = decontamination.find_passages(docs, _table(spark, sf_dir, "benchmark"), "_found")
    text = F.when(F.col("_found.n_hit") > 0, decontamination.without_spans("text", "_found.spans")).otherwise(F.col("text"))
    return _with_text(docs, found, text)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets."""
    spans = personal_data.personal_data(personal_data.fit_personal_data(docs), F.col("text"))
    return _with_text(docs, docs, personal_data.masked(F.col("text"), spans))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Best and next best piece ids of each text, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", pieces.encode_and_decode_pieces(path, F.col("text")).alias("_pieces")).select("doc_id", "_pieces.*")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("MinHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("PII", mask_personal_data),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
