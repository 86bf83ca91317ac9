"""The two model stages and the whole extraction run.

* Embedding runs as an iterator pandas UDF: the encoder is built once per
  Python worker and fed Arrow batches in bounded sub-batches.
* Model calls run in ``mapInPandas`` over ``repartition(concurrency)``, which
  caps concurrent calls at ``concurrency`` tasks.  A failed call becomes a log
  row.  Requests and replies are kept by batch (``call_log``), and every later
  output is derived from that log, so a lazy plan never repeats a paid call.  A
  run that stops loses one batch at most; a new run asks what has no logged
  success.
* Both stages import this package on the workers, so it must be on their path.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerlens.functions.replies import is_failed_call
from ledgerlens.models.encoders import encode_batches
from ledgerlens.operators import lexical, replies, semantic, values
from ledgerlens.operators.vectors import text_digest
from ledgerlens.plans import call_log
from ledgerlens.plans import requests as req
from ledgerlens.sources import manifest as mf
from ledgerlens.sources import records as rec
from ledgerlens.storage import exists
from ledgerlens.targets import Target, keywords_frame

BATCH_SIZE = 2_000
CALL_SCHEMA = (
    "request_id string, filename string, chunk_key string, feature string, model string, "
    "requested_at timestamp, latency_ms int, raw_reply string, error string"
)


def embedding_udf(factory: Callable[[], object]):
    """An ``array<float>`` pandas UDF that encodes a text column."""
    body = encode_batches(factory)

    @pandas_udf("array<float>")
    def embed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from body(texts)

    return embed


def embed_passages(passages: DataFrame, factory: Callable[[], object], model_name: str) -> DataFrame:
    """``(rec_id, chunk_key, model, vector)`` for passages with ``content``."""
    embed = embedding_udf(factory)
    return passages.select("rec_id", "chunk_key", F.lit(model_name).alias("model"), embed(F.col("content")).alias("vector"))


def _call_partition(factory: Callable[[], object]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = factory()
        model = getattr(client, "model", "unknown")
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                started = datetime.now(timezone.utc)
                t0 = time.monotonic()
                try:
                    raw = client.complete(row.feature, row.system_text, row.user_text)
                    err = None
                except Exception as exc:  # a failed call is data: it is logged, not raised
                    raw, err = None, f"{type(exc).__name__}: {exc}"
                latency = int((time.monotonic() - t0) * 1000)
                out.append((row.request_id, row.filename, row.chunk_key, row.feature, model, started.replace(tzinfo=None),
                            latency if err is None else None, raw, err))
            yield pd.DataFrame(out, columns=["request_id", "filename", "chunk_key", "feature", "model", "requested_at",
                                             "latency_ms", "raw_reply", "error"])

    return run


def call_extraction_model(
    requests: DataFrame,
    client_factory: Callable[[], object],
    log_path: str,
    run_id: str,
    concurrency: int = 7,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Send every request once, log replies and failures batch by batch, return this run's rows.

    Called again with the same ``run_id``, it goes on with the batches of that
    run that aren't complete; the requests given then don't count.
    """

    def send(batch: DataFrame) -> DataFrame:
        calls = batch.repartition(concurrency).mapInPandas(_call_partition(client_factory), CALL_SCHEMA)
        return calls.withColumn("reply_id", F.xxhash64("request_id", F.lit(run_id), "requested_at"))

    stored = call_log.store_requests(requests, log_path, run_id, batch_size)
    return call_log.log_in_batches(requests.sparkSession, stored, log_path, run_id, send)


def pending(requests: DataFrame, log: DataFrame | None) -> DataFrame:
    """Requests without a logged success (all of them when there is no log yet)."""
    if log is None:
        return requests
    done = log.filter(~is_failed_call(F.col("raw_reply"), F.col("error"))).select("filename", "chunk_key", "feature").distinct()
    return requests.join(done, ["filename", "chunk_key", "feature"], "left_anti")


def manifest_records(records: DataFrame, entries: DataFrame, year: str, split: str) -> DataFrame:
    """Records named by the manifest's entries of ``split``, tagged with that split."""
    matched = mf.scan_manifest_records(records.select("rec_id", "src_file"), mf.parse_manifest(entries, year))
    ids = matched.filter(F.col("split") == split).select("rec_id").distinct()
    return records.join(ids, "rec_id", "left_semi").withColumn("split", F.lit(split))


def extract_features(
    records: DataFrame,
    entries: DataFrame,
    targets: Sequence[Target],
    year: str,
    encoder_factory: Callable[[], object],
    encoder_name: str,
    client_factory: Callable[[], object],
    log_path: str,
    run_id: str,
    split: str = "test",
    concurrency: int = 7,
    vectors_path: str | None = None,
) -> dict[str, DataFrame]:
    """Filings of a year to one value per filing and target, with the evidence.

    Stages: manifest -> one record per filename -> long passages -> keyword
    gate with fallback -> embed the surviving texts that have no stored
    vector yet, and the keywords -> semantic gate -> requests -> model calls (resumable) -> parse ->
    resolve -> value grid.  Returns ``values``, ``evidence``, ``log`` and ``requests``.

    Vectors are kept by text in ``vectors_path`` (default: beside the log): a
    line that stands in many filings is encoded once, and later runs with the
    same encoder reuse it.
    """
    spark = records.sparkSession
    corpus = manifest_records(records, entries, year, split)
    selected = rec.select_filings_for_year(corpus, split, year)
    docs = corpus.join(selected.select("rec_id"), "rec_id", "left_semi")
    cands = lexical.lexical_candidates(docs, targets, keep=("filename",))

    cands = cands.withColumn("text_key", text_digest(F.col("content")))
    embed = embedding_udf(encoder_factory)
    vectors_path = vectors_path or f"{log_path}.vectors"
    texts = cands.groupBy("text_key").agg(F.first("content").alias("content"))
    if exists(spark, vectors_path):
        known = spark.read.parquet(vectors_path)
        texts = texts.join(known.filter(F.col("model") == encoder_name), "text_key", "left_anti")
    texts.select("text_key", F.lit(encoder_name).alias("model"), embed("content").alias("vector")).write.mode("append").parquet(vectors_path)
    vectors = spark.read.parquet(vectors_path).filter(F.col("model") == encoder_name).select("text_key", "vector").dropDuplicates(["text_key"])
    kw = keywords_frame(spark, targets).withColumn("vector", embed(F.col("keyword")))
    kw_sets = semantic.keyword_vector_sets(kw.withColumn("model", F.lit("current")), targets, "current")

    scored = semantic.with_max_score(cands.join(vectors, "text_key"), kw_sets)
    gated = scored.filter(F.col("max_score") > F.col("threshold"))
    requests = req.build_requests(gated, targets, year)
    requests_path = f"{log_path}.requests-{run_id}"
    requests.write.mode("overwrite").parquet(requests_path)
    requests = spark.read.parquet(requests_path)

    existing = call_log.read_log(spark, log_path)
    call_extraction_model(pending(requests, existing), client_factory, log_path, run_id, concurrency)
    log = call_log.read_log(spark, log_path)
    parsed = replies.parse_model_replies(log)
    resolved = replies.resolve_feature_values(parsed)
    features = [t.feature for t in targets]
    grid = values.complete_value_grid(selected, resolved, features, year)
    evidence = replies.collect_evidence(parsed).join(selected.select("filename").distinct(), "filename", "left_semi")
    return {"values": grid, "evidence": evidence, "log": log, "requests": requests}
