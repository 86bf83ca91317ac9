"""Ingest delivered records as a stream: quarantine bad ones, keep the latest per filing.

Valid records are deduplicated by ``rec_id`` and aggregated per filename in
Spark's state store (latest by arrival time, ties to the larger id, and the
delivery count), in update mode; each micro-batch replaces the rows of the
filenames it updated in a stored current-record table (the batch is
checkpointed first, so the merge plans over stored rows, not the stateful plan).  A record arriving
after a newer one of the same filing therefore never replaces it.  Invalid
records go to a quarantine table through a file sink.  Both queries keep
offsets and state in their checkpoint folders and resume after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans import incremental
from ledgerlens.sources.records import delivery_order, validity_columns
from ledgerlens.streaming.replies import ensure_table

CURRENT_SCHEMA = "filename string, rec_id bigint, ingested_at timestamp, n_deliveries bigint"


def start_record_ingest(
    spark: SparkSession,
    source_dir: str,
    schema,
    current_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the ingest and quarantine queries (available-now triggers)."""
    ensure_table(spark, current_path, CURRENT_SCHEMA, ("filename",))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    checked = stream.select("*", *[c.alias(n) for n, c in validity_columns(stream).items()])

    bad = checked.filter(~F.col("valid")).drop("valid")
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True)
        .start()
    )

    latest = (
        checked.filter("valid")
        .dropDuplicates(["rec_id"])
        .groupBy("filename")
        .agg(
            F.max_by(F.struct("rec_id", "ingested_at"), delivery_order()).alias("h"),
            F.count(F.lit(1)).alias("n_deliveries"),
        )
        .select("filename", "h.rec_id", "h.ingested_at", "n_deliveries")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.checkpoint(eager=True)
        incremental.replace_groups(spark, current_path, rows, rows)

    current = (
        latest.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint_dir}/current")
        .trigger(availableNow=True)
        .start()
    )
    return current, quarantine


def current_records(spark: SparkSession, current_path: str) -> DataFrame:
    return incremental.read_table(spark, current_path).select("filename", "rec_id", "ingested_at", "n_deliveries")
