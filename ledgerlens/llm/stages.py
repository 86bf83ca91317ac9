"""Intermediate tables that cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.storage import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it from there."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
