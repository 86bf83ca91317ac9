"""Tables kept up to date by merging new batches.

Two pairs of tables are kept as change files: resolved values (by filing and
target) with the current reply per request behind them, and the chunk table (by
filing) with the latest delivery of each filing.  A merge reads what it needs of
the stored tables and writes only what it changes.  Merging is idempotent, so
replaying a batch after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.replies import API_ERROR, OK
from ledgerlens.functions.text import chunk_order
from ledgerlens.operators import chunks as chunk_ops
from ledgerlens.operators import replies
from ledgerlens.plans.change_files import read_table, replace_groups, write_table
from ledgerlens.sources.records import delivery_order
from ledgerlens.storage import checkpoint_root

REQUEST = ("filename", "chunk_key", "feature")
VALUE = ("filename", "feature")


# ----------------------------------------------------------------- values from replies

def current_from(parsed: DataFrame) -> DataFrame:
    """Current reply per request: latest non-failed call (idempotent to repeats)."""
    return replies.current_replies(parsed.filter(F.col("status") != API_ERROR)).select(
        "filename", "chunk_key", "feature", "reply_id", "requested_at", "status", "feature_value"
    )


def winners(current: DataFrame) -> DataFrame:
    win = F.max_by(F.struct("feature_value", "chunk_key", "reply_id"), chunk_order(F.col("chunk_key")))
    return current.filter(F.col("status") == OK).groupBy("filename", "feature").agg(win.alias("w")).select(
        "filename", "feature", "w.feature_value", "w.chunk_key", "w.reply_id"
    )


def store_values(parsed: DataFrame, state_path: str, values_path: str) -> None:
    """Write the current-reply table and the values table for a first batch."""
    spark = parsed.sparkSession
    write_table(current_from(parsed), state_path, REQUEST)
    write_table(winners(read_table(spark, state_path)), values_path, VALUE)


def merge_values(parsed: DataFrame, state_path: str, values_path: str) -> None:
    """Merge a new batch of parsed replies so the values equal a full recomputation.

    Touched requests get the later of their stored and new current reply;
    touched (filing, target) pairs get their winner recomputed from the
    current replies of those pairs only.
    """
    spark = parsed.sparkSession
    batch = current_from(parsed)
    touched_requests = parsed.select("filename", "chunk_key", "feature").distinct()
    stored = read_table(spark, state_path).join(touched_requests, ["filename", "chunk_key", "feature"], "left_semi")
    merged = replies.latest_per_request(stored.unionByName(batch))
    replace_groups(spark, state_path, merged, touched_requests)

    touched_pairs = parsed.select("filename", "feature").distinct()
    pair_state = read_table(spark, state_path).join(touched_pairs, ["filename", "feature"], "left_semi")
    replace_groups(spark, values_path, winners(pair_state), touched_pairs)


# ----------------------------------------------------------------- chunks of the latest delivery

HEAD_COLUMNS = ("filename", "rec_id", "ingested_at")


def latest_heads(records: DataFrame) -> DataFrame:
    named = records.filter(F.col("filename").isNotNull())
    return named.groupBy("filename").agg(F.max_by(F.struct(*HEAD_COLUMNS[1:]), delivery_order()).alias("h")).select(
        "filename", "h.rec_id", "h.ingested_at"
    )


def _chunks_of(records: DataFrame, heads: DataFrame) -> DataFrame:
    picked = records.join(heads.select("rec_id"), "rec_id", "left_semi")
    return chunk_ops.chunk_documents(picked, keep=("filename",)).select("filename", "rec_id", "chunk_key", "content", "is_long")


def store_chunks(records: DataFrame, heads_path: str, chunks_path: str) -> None:
    """Write the chunk table of the latest delivery per filing, and the delivery heads."""
    spark = records.sparkSession
    write_table(latest_heads(records), heads_path, ("filename",))
    write_table(_chunks_of(records, read_table(spark, heads_path)), chunks_path, ("filename",))


def merge_chunks(records: DataFrame, heads_path: str, chunks_path: str) -> None:
    """Replace all chunks of every filing whose latest delivery is now newer."""
    spark = records.sparkSession
    checkpoint_root(spark)
    new_heads = latest_heads(records)
    old = read_table(spark, heads_path).select(
        "filename", F.struct("ingested_at", "rec_id").alias("old_order")
    )
    newer = new_heads.join(old, "filename", "left").filter(
        F.col("old_order").isNull() | (F.struct("ingested_at", "rec_id") > F.col("old_order"))
    ).drop("old_order").checkpoint(eager=True)
    replace_groups(spark, chunks_path, _chunks_of(records, newer), newer)
    replace_groups(spark, heads_path, newer, newer)
