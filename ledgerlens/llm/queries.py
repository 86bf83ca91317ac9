"""The operators of this package applied to whole tables kept as Parquet under one folder.

Every function takes the session and the folder and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import collocations, decontamination, fingerprints, key_order, near_duplicates, personal_data, pieces, quality, resampling, sharding, token_files, toxicity, url_filter, vector_search
from ledgerlens.llm.labelled import fold
from ledgerlens.storage import work_dir

TOXIC_FROM = 0.5


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _scored(docs: DataFrame, score, least: float) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = _read(spark, root, "documents")
    model = quality.fit_quality(docs, _read(spark, root, "labels"))
    return _scored(docs, quality.quality_score(model, F.col("text")), quality.KEEP_FROM)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = _read(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, _read(spark, root, "labels"))
    return _scored(docs, toxicity.toxicity_score(model, F.col("text")), TOXIC_FROM)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates each document belongs to, and the one of each group that stays."""
    return near_duplicates.near_duplicate_components(_read(spark, root, "documents"))


def benchmark_passages_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and the items they come from."""
    found = decontamination.find_passages(_read(spark, root, "documents").select("doc_id", "text"), _read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.items", "found.spans",
    )


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts and digest of the base patterns' spans, and all spans."""
    docs = _read(spark, root, "documents")
    found = docs.select("doc_id", personal_data.personal_data(personal_data.fit_personal_data(docs), F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined_spans(base), 256).alias("base_sha256"), _joined_spans(F.col("found")).alias("spans"))


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Best and next best SentencePiece encodings of each document, and whether decoding gives its text back."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = _read(spark, root, "documents").select("doc_id", "text", pieces.encode_and_decode_pieces(path, F.col("text")).alias("e"))
    return encoded.select(
        "doc_id", F.size("e.ids").cast("long").alias("n_pieces"), "e.ids", "e.score", "e.others",
        (F.col("e.text") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page, by rule or by the learned score of its URL."""
    return url_filter.judge_urls(_read(spark, root, "pages"), url_filter.fit_urls(url_filter.labelled_urls(spark)))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts share a shard."""
    return sharding.shard_by_bytes(_read(spark, root, "documents"), 8)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited version of it, and how alike they and the next document's are.

    The edited version ends with the beginning of the next document instead of its own second half.
    """
    docs = _read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = key_order.with_next(docs, "doc_id", {"text": "next_text"})
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), F.col("next_text").substr(F.lit(1), half))
    pairs = pairs.withColumn("edited", edited).select(
        "doc_id", "text", "edited",
        fingerprints.fingerprint("text").alias("fingerprint"),
        fingerprints.fingerprint("edited").alias("edited_fingerprint"),
        fingerprints.fingerprint("next_text").alias("next_fingerprint"),
    )
    return pairs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        fingerprints.fingerprint_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.fingerprint_likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def document_token_ids(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as coded token ids and describe each document from what the files hold."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = token_files.write_token_files(_read(spark, root, "documents"), path, work_dir(spark, "token-ids"))
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return collocations.collocations(_read(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors, by exact inner product, of every fiftieth vector."""
    return vector_search.nearest_by_product(_read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Importance weights of all documents towards the benchmark's words, and the tenth drawn by them."""
    return resampling.resample(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
