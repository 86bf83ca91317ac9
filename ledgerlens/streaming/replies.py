"""Keep final values current while the reply log arrives as a stream.

Each micro-batch of log rows is parsed, deduplicated by ``reply_id`` and merged
into two stored tables (current reply per request, value per filing and
target) by :mod:`ledgerlens.plans.incremental`.  The merge takes the later of
the stored and new reply for every touched request and recomputes only the
touched (filing, target) pairs, so replies that arrive after later ones, and
rows written twice, leave the same result as a full recomputation.

The source's offsets are kept in the checkpoint folder: a restarted query
skips committed batches, and a batch replayed after a failure merges
idempotently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import replies
from ledgerlens.plans import incremental
from ledgerlens.storage import exists

REPLY_LOG_SCHEMA = (
    "reply_id bigint, run_id string, filename string, chunk_key string, feature string, model string, "
    "requested_at timestamp, latency_ms int, raw_reply string, error string"
)
STATE_SCHEMA = "filename string, chunk_key string, feature string, reply_id bigint, requested_at timestamp, status string, feature_value string"
VALUES_SCHEMA = "filename string, feature string, feature_value string, chunk_key string, reply_id bigint"


def ensure_table(spark: SparkSession, path: str, schema: str, group: Sequence[str]) -> None:
    """Create an empty stored table unless there is one."""
    if not exists(spark, f"{path}/versions"):
        incremental.write_table(spark.createDataFrame([], schema), path, group)


def start_reply_resolution(
    spark: SparkSession,
    source_dir: str,
    state_path: str,
    values_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops after the files present."""
    ensure_table(spark, state_path, STATE_SCHEMA, incremental.REQUEST)
    ensure_table(spark, values_path, VALUES_SCHEMA, incremental.VALUE)

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = replies.parse_model_replies(batch).persist()
        incremental.merge_values(parsed, state_path, values_path)
        parsed.unpersist()

    stream = spark.readStream.schema(REPLY_LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_values(spark: SparkSession, values_path: str) -> DataFrame:
    return incremental.read_table(spark, values_path).select("filename", "feature", "feature_value", "chunk_key", "reply_id")
