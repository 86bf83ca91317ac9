"""Write ordered text lines as one file through Spark.

Lines are produced and sorted by Spark (range-partitioned, in parallel) and
written as one part file per range into a staging folder made for this run.
The parts are then concatenated in range order with the Hadoop file system
API into the requested path, as a single file, so that the result has exactly
the requested bytes (for instance no final line break).  The copy streams
bytes; it never materializes the file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_lines(lines: DataFrame, order: list[Column], path: str, line_sep: str = "\n", final_sep: bool = False) -> None:
    """Write column ``text`` of ``lines`` in ``order`` as one UTF-8 file at ``path``.

    Lines are joined with ``line_sep``; ``final_sep`` adds one after the last.
    An earlier file at ``path`` is replaced.
    """
    spark = lines.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    (
        lines.orderBy(*order)
        .select("text")
        .write.option("lineSep", line_sep)
        .option("encoding", "UTF-8")
        .mode("errorifexists")
        .text(staging)
    )
    fs, staging_path = _fs(spark, staging)
    parts = sorted(
        (s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    jvm = _jvm(spark)
    _, target = _fs(spark, path)
    out = fs.create(target, True)
    try:
        total = 0
        for part in parts:
            total += fs.getFileStatus(part).getLen()
        keep = total if (final_sep or total == 0) else total - len(line_sep.encode("utf-8"))
        for part in parts:
            n = fs.getFileStatus(part).getLen()
            if keep <= 0:
                break
            stream = fs.open(part)
            try:
                jvm.org.apache.commons.io.IOUtils.copyLarge(stream, out, 0, min(n, keep))
            finally:
                stream.close()
            keep -= n
    finally:
        out.close()
    fs.delete(staging_path, True)
