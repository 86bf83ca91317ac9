"""A log of model calls that never pays for a finished batch twice.

A run first stores its requests by batch.  Each batch is then read from its own
folder, sent, and its replies are written to a folder of their own::

    <log>.requests/<run>/batch=<n>/     what to ask
    <log>/run_id=<run>/batch=<n>/       what came back

Spark marks a folder as complete when its job commits, and that mark is the
ledger: a run that is started again skips batches that have it.  So a stopped run
repeats one batch at most, and every request is read once however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.storage import exists

REQUESTS = "request_id string, filename string, chunk_key string, feature string, system_text string, user_text string"
REPLIES = (
    "reply_id long, filename string, chunk_key string, feature string, model string, requested_at timestamp, "
    "latency_ms int, raw_reply string, error string, request_id string"
)


def read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """All logged calls with their ``run_id`` and ``batch``; null if there is no log yet."""
    return spark.read.schema(f"{REPLIES}, run_id string, batch int").parquet(log_path) if exists(spark, log_path) else None


def _complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


def store_requests(requests: DataFrame, log_path: str, run_id: str, batch_size: int) -> str:
    """Store the requests of a run in batches of about ``batch_size``, unless an earlier start of the run did."""
    if not re.fullmatch(r"[\w.-]+", run_id):
        raise ValueError(f"a run id may hold letters, digits, '_', '.' and '-' only: {run_id!r}")
    folder = f"{log_path}.requests/{run_id}"
    if not _complete(requests.sparkSession, folder):
        batches = -(-requests.count() // batch_size) or 1
        numbered = requests.select("request_id", "filename", "chunk_key", "feature", "system_text", "user_text", F.pmod(F.xxhash64("request_id"), F.lit(batches)).cast("int").alias("batch"))
        numbered.repartition("batch").write.mode("overwrite").partitionBy("batch").parquet(folder)
    return folder


def log_in_batches(spark: SparkSession, stored: str, log_path: str, run_id: str, send: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Send every batch that has no complete replies yet; returns all calls of the run."""
    batches = spark.read.schema(f"{REQUESTS}, batch int").parquet(stored).select("batch").distinct().collect()
    for batch in sorted(row["batch"] for row in batches):
        folder = f"{log_path}/run_id={run_id}/batch={batch}"
        if not _complete(spark, folder):
            send(spark.read.schema(REQUESTS).parquet(f"{stored}/batch={batch}")).write.mode("overwrite").parquet(folder)
    found = read_log(spark, log_path)
    return spark.createDataFrame([], f"{REPLIES}, run_id string, batch int") if found is None else found.where(F.col("run_id") == run_id)
