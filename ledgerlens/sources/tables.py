"""Readers for the filing tables kept as Parquet under one folder.

Tables: ``report_records`` (delivered filings), ``manifest_entries``,
``target_specs`` (extraction targets), ``keyword_vectors``,
``passage_vectors`` (stored passage embeddings) and ``model_replies``
(the chat-model call log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SECTION_PREFIX = "section_"


# Keys that spread each growing table over tasks: the record, the stored
# passage, the logged call.  Hashing on them is deterministic, so a lost task
# recomputes the same rows.
SPREAD_KEYS = {
    "report_records": ("rec_id",),
    "passage_vectors": ("rec_id", "chunk_key"),
    "model_replies": ("reply_id",),
}
SPREAD_SETTING = "spark.ledgerlens.spreadScans"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections push into the scan.

    Files that hold a whole table in one row group scan as one task.  For such
    files, set ``spark.ledgerlens.spreadScans`` to a number of partitions, and
    the growing tables are dealt over them by key.  Unset, tables are read as
    they lie.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    parts = spark.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(parts), *SPREAD_KEYS[name]) if parts and name in SPREAD_KEYS else df


def section_columns(df: DataFrame) -> list[str]:
    """Section text columns of a record table, found by their name prefix."""
    return [c for c in df.columns if c.startswith(SECTION_PREFIX)]
