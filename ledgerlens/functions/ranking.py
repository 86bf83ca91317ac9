"""Order-dependent helpers that stay distributed.

``global_rank`` numbers rows 1..n in a total order without funnelling them
through one partition: rows are range-partitioned and sorted, the layout is
fixed with a reliable checkpoint so that recomputation after an executor loss
cannot renumber them, and each partition adds the row count of the partitions
before it (a table with one row per partition, broadcast by construction).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.storage import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    checkpoint_root(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_off", "_first")
    )


# Salts per key for joins of per-record facts back onto passage rows.
SALTS = 32


def join_key_facts(rows: DataFrame, facts: DataFrame, key: str, spread: list[str], how: str = "left", salts: int = SALTS) -> DataFrame:
    """Join ``facts`` (one row per ``key``) onto ``rows`` (many per ``key``), salted.

    A plain join on ``key`` sends every row of one key to one task, and one
    filing can hold a large share of all passages.  Each row instead takes a
    salt from a hash of its ``spread`` columns, and the facts are repeated for
    every salt, so a hot key is split over ``salts`` tasks while the facts
    table grows only by that factor.
    """
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(salts)).cast("int"))
    salted_facts = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_rows.join(salted_facts, [key, "_salt"], how).drop("_salt")
