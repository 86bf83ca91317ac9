"""Work that needs rows in the order of a key, without one task seeing them all."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_range(docs: DataFrame, key: str) -> tuple[DataFrame, list[float]]:
    """Add ``_value``, the key as a number, and ``_range``, its place among ranges that begin at the returned keys.

    There is about one range for each shuffle partition.  Rows without a key
    come first.  Large keys may share a number: order rows by the key itself.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(parts)]
    bounds = sorted({float(b) for b in docs.agg(F.percentile_approx(key, shares, 10 * parts)).first()[0] or []})[1:]
    ranged = docs.withColumn("_value", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    if not bounds:
        return ranged.withColumn("_range", F.lit(0.0)), bounds
    edges = [float("-inf"), *bounds, float("inf")]
    return Bucketizer(splits=edges, inputCol="_value", outputCol="_range").transform(ranged), bounds


def with_next(docs: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add columns of the next row by ``key`` (after the last row: of the first one).

    The first row of each range also goes, marked, to the end of the range
    before, so a window over one range sees every row's successor.  Rows that
    repeat a key are ordered by the given columns.
    """
    rows, bounds = with_range(docs, key)
    least = rows.agg(F.min("_value")).first()[0]
    own = F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest"))
    turn = F.struct(F.lit(float(len(bounds))).alias("range"), F.lit(2).alias("guest"))
    before = F.struct((F.col("_range") - 1).alias("range"), F.lit(1).alias("guest"))
    at = F.when(F.col("_value") == least, F.array(own, turn)).when(F.col("_value").isin(bounds), F.array(own, before)).otherwise(F.array(own))
    window = Window.partitionBy("_at.range").orderBy("_at.guest", key, *columns)
    following = rows.select("*", F.explode(at).alias("_at")).select("*", *(F.lead(c).over(window).alias(name) for c, name in columns.items()))
    return following.where("_at.guest = 0").drop("_value", "_range", "_at")
