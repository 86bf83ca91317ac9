"""How long replies wait until a batch updates a final value with them.

The reply log is read as a stream that keeps a slim row per logged call (no
texts) in a table.  The report is computed from that table, so neither the order
nor the pieces in which the stream was read can change it, and a restarted query
goes on where its checkpoint ends.

For every batch the report needs the winning passage among all replies that had
arrived by then, of filings with any number of replies.  A reply stands for its
request from its batch until a later reply takes over.  That span of batches is
cut into blocks whose lengths are powers of two, each block keeps its best
passage only, and a batch looks at the few blocks that hold it.  So no task ever
sees all replies of a filing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.replies import API_ERROR, OK, with_parsed_reply
from ledgerlens.functions.text import chunk_order
from ledgerlens.operators.replies import REQUEST_KEY, call_order
from ledgerlens.streaming.replies import REPLY_LOG_SCHEMA

DAY = 86_400
CALLS = "reply_id long, filename string, chunk_key string, feature string, requested_at timestamp, status string"


def start_call_ingest(spark: SparkSession, source_dir: str, calls_path: str, checkpoint_dir: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Keep what the report needs of every logged call; stops after the files that are there."""
    log = spark.readStream.schema(REPLY_LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    calls = with_parsed_reply(log).select("reply_id", "filename", "chunk_key", "feature", "requested_at", "status")
    return calls.writeStream.format("parquet").option("path", calls_path).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def stored_calls(spark: SparkSession, calls_path: str) -> DataFrame:
    """The calls read so far, one row each."""
    return spark.read.schema(CALLS).parquet(calls_path).dropDuplicates(["reply_id"])


def _blocks(first: Column, end: Column, levels: int) -> Column:
    """The fewest blocks ``(level, number)`` of ``2 ** level`` batches that make up the batches from ``first`` to before ``end``."""

    def at(level: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low, high = F.ceil(first / width), F.floor(end / width)
        left = F.when((low < high) & (low % 2 == 1), F.struct(level.alias("level"), low.alias("block")))
        right = F.when((low < high) & (high % 2 == 1), F.struct(level.alias("level"), (high - 1).alias("block")))
        return F.array(left, right)

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at)))


def reply_lag(calls: DataFrame, arrivals: DataFrame, seconds: int = DAY) -> DataFrame:
    """Per batch the replies that updated a value, and how old they were at its end.

    ``arrivals`` says when each reply landed; replies without a row there take no
    part.  Batches are ``seconds`` long, counted from 1970.  A reply updates its
    value if it landed in the batch and is the final value's source among all
    replies that had landed by the batch's end.
    """
    step = seconds * 1_000_000
    landed = F.unix_micros("landed_at")
    rows = calls.where(F.col("status") != API_ERROR).join(arrivals.select("reply_id", "landed_at"), "reply_id")
    rows = rows.withColumn("batch", F.floor((landed - F.pmod(landed, F.lit(step))) / step)).withColumn("_call", call_order())

    request = Window.partitionBy(*REQUEST_KEY).orderBy("batch")
    current = rows.withColumn("_latest", F.max("_call").over(request)).where("_call = _latest").withColumn("_until", F.lead("batch").over(request))
    valid = current.where(F.col("status") == OK).withColumn("_place", chunk_order(F.col("chunk_key")))

    first, last = rows.agg(F.min("batch"), F.max("batch")).first()
    if first is None:
        first = last = 0
    levels = (last - first + 1).bit_length()
    begin = F.col("batch") - first
    spans = valid.select("filename", "feature", "_place", F.inline(_blocks(begin, F.coalesce("_until", F.lit(last + 1)) - first, levels)))
    best = spans.groupBy("filename", "feature", "level", "block").agg(F.max("_place").alias("_best"))

    newest = valid.groupBy("filename", "feature", "batch").agg(F.max(F.struct("_place", "requested_at", "landed_at")).alias("r"))
    around = F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda level: F.struct(level.alias("level"), F.call_function("shiftright", begin.cast("long"), level).alias("block")))
    winners = newest.select("*", F.inline(around)).join(best, ["filename", "feature", "level", "block"]).groupBy("filename", "feature", "batch").agg(F.max("_best").alias("_best"), F.first("r").alias("r"))

    end = (F.col("batch") + 1) * step
    lag, wait = (end - F.unix_micros("r.requested_at")) / 1e6, (end - F.unix_micros("r.landed_at")) / 1e6
    return (
        winners.where("_best = r._place")
        .groupBy("batch")
        .agg(F.count("*").alias("n_updates"), F.avg(lag).alias("mean_lag_s"), F.max(lag).alias("max_lag_s"), F.avg(wait).alias("mean_wait_s"))
        .select(F.timestamp_seconds(F.col("batch") * seconds).alias("batch_start"), "n_updates", "mean_lag_s", "max_lag_s", "mean_wait_s")
    )
