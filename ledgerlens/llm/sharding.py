"""Shards of nearly equal bytes that never part equal texts.

Equal texts form an atomic group.  Groups stand in an order given by their hash,
and each shard takes a contiguous run of them.  The smallest shard capacity for
which greedy filling needs no more shards than asked for is found by a search
that tries several capacities at once; the cuts are where greedy filling with it
ends each shard.

A null text counts as empty.  A group may hold a large share of all rows, so its
rows are numbered in salted cells.  Repeated rows get slots of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stages import stored

BUCKETS = 4096
SALTS = 256
PROBES = 24


def greedy_ends(groups: DataFrame, capacities: list[int], shards: int) -> list[list[int]]:
    """For each capacity, the running byte count at which greedy filling ends each shard."""
    ends = [[0] for _ in capacities]
    for _ in range(shards):
        full = [e[-1] + c for e, c in zip(ends, capacities, strict=True)]
        reach = groups.where(F.col("until") <= max(full)).agg(*(F.max(F.when(F.col("until") <= f, F.col("until"))).alias(f"c{i}") for i, f in enumerate(full))).first()
        for e, at in zip(ends, reach, strict=True):
            e.append(max(e[-1], at or 0))
    return [e[1:] for e in ends]


def smallest_capacity(groups: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """Ends of the shards for the smallest feasible capacity."""
    low = max(largest, -(-total // shards)) - 1  # infeasible or untried
    high = -(-total // shards) + largest
    best = greedy_ends(groups, [high], shards)[0]
    while high - low > 1:
        step = max(1, -(-(high - low) // (PROBES + 1)))
        tried = list(range(low + step, high, step))
        for capacity, ends in zip(tried, greedy_ends(groups, tried, shards), strict=True):
            if ends[-1] == total:
                high, best = capacity, ends
                break
            low = capacity
    return best


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every row of ``docs`` (``doc_id``, ``text``), with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("k1"),
            F.xxhash64(F.lit("second"), text).alias("k2"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
        ),
        "sized-rows",
    )
    bucket = F.pmod(F.xxhash64("k1", "k2"), F.lit(BUCKETS)).alias("bucket")
    groups = rows.groupBy("k1", "k2").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).select("*", bucket)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each bucket
    offsets = groups.groupBy("bucket").agg(F.sum("rows").alias("r"), F.sum("bytes").alias("b")).select(
        "bucket", F.coalesce(F.sum("r").over(before), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("b").over(before), F.lit(0)).alias("bytes_before")
    )
    running = Window.partitionBy("bucket").orderBy("k1", "k2").rowsBetween(Window.unboundedPreceding, 0)
    placed = groups.select("*", F.sum("rows").over(running).alias("r"), F.sum("bytes").over(running).alias("b")).join(offsets, "bucket")
    groups = stored(
        placed.select("k1", "k2", "bytes", (F.col("rows_before") + F.col("r") - F.col("rows")).alias("first_row"), (F.col("bytes_before") + F.col("b")).alias("until")),
        "text-groups",
    )
    total, largest = groups.agg(F.max("until"), F.max("bytes")).first()
    ends = smallest_capacity(groups, total or 0, largest or 0, shards)
    shard = sum((F.col("until") > e).cast("int") for e in ends[:-1]) if shards > 1 else F.lit(0)
    groups = groups.select("k1", "k2", "first_row", shard.alias("shard"))
    starts = {r["shard"]: r["start"] for r in groups.groupBy("shard").agg(F.min("first_row").alias("start")).collect()}
    start = F.coalesce(*(F.when(F.col("shard") == s, F.lit(n)) for s, n in starts.items()), F.lit(0))
    earlier = Window.partitionBy("k1", "k2").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("k1", "k2", "salt").agg(F.count("*").alias("n")).select("k1", "k2", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("cell_row"))
    cells = cells.join(groups, ["k1", "k2"]).select("k1", "k2", "salt", "shard", (F.col("first_row") - start + F.col("cell_row")).alias("first_slot"))
    number = F.row_number().over(Window.partitionBy("k1", "k2", "salt").orderBy("doc_id"))
    return rows.withColumn("number", number).join(cells, ["k1", "k2", "salt"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first_slot") + F.col("number") - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
