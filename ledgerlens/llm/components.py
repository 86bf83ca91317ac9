"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.stages import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id that isn't itself the smallest.

    ``links`` has the id columns ``a`` and ``b``; the result has ``id`` and
    ``root``.  Links are rewired in turns to the smallest neighbour of each of
    their ends until every component is a star around its smallest id.  Only
    minima are aggregated, so an id with very many links is no burden.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("low")).withColumn("low", F.least("id", "low"))
        outer = both.where("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("low").alias("root")).distinct()
        outer = stored(outer, "links-outer")
        least = outer.groupBy("id").agg(F.min("root").alias("low"))
        inner = outer.join(least, "id").where("root != low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        edges = stored(inner.unionByName(least.withColumnRenamed("low", "root")).distinct(), "links-inner")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root")), F.sum(F.col("root") % 1_000_003)).first()
        if state == before or not state[0]:
            return edges
