"""Scan delivered JSON-lines files with a declared schema and keep malformed lines.

Files are read as text (``\\n`` line ends only, so tabs and ``\\r`` inside a
record are kept) and parsed with ``from_json`` against the declared schema: no
inference pass, and a line that does not parse lands in a quarantine frame
with its file and line number instead of failing the scan.

Line numbers stay distributed: every file split is counted (one small row per
split), the counts of the splits before it within the same file give its
offset, and a row's number is that offset plus its position in the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def _relative(spark: SparkSession, root: str, path: Column) -> Column:
    prefix = _qualified(spark, root) + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def list_files(spark: SparkSession, root: str, glob: str = "*.jsonl") -> DataFrame:
    """``src_file`` of every file under ``root``, relative to it; no file is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
    return found.select(_relative(spark, root, F.col("path")).alias("src_file"))


def numbered_lines(spark: SparkSession, root: str, glob: str = "*.jsonl", wanted: str | None = None) -> DataFrame:
    """``(src_file, src_line, value)`` for every line under ``root``; ``src_file`` is relative.

    ``wanted`` is a regular expression for relative paths: other files are left
    out when the scan is planned, so they aren't read.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n").text(root)
    if wanted is not None:
        text = text.where(_relative(spark, root, F.col("_metadata.file_path")).rlike(wanted))
    text = (
        text.select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("mid"),
        )
    )
    splits = text.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("first"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return text.join(F.broadcast(offsets.select("path", "block", "offset", "first")), ["path", "block"]).select(
        _relative(spark, root, F.col("path")).alias("src_file"),
        (F.col("offset") + F.col("mid") - F.col("first") + 1).cast("int").alias("src_line"),
        "value",
    )


def scan_jsonl(spark: SparkSession, root: str, schema: StructType, wanted: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(records, malformed)``: parsed rows with source file and line, and the lines that failed.

    A corrupt-record column is added to the declared schema so that a line
    that does not parse is recognized as such, not read as a row of nulls.
    ``wanted`` limits the files read, as in :func:`numbered_lines`.
    """
    corrupt = "_corrupt_line"
    declared = StructType(list(schema.fields) + [StructField(corrupt, StringType())])
    opts = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": corrupt}
    lines = numbered_lines(spark, root, wanted=wanted)
    parsed = lines.withColumn("r", F.from_json("value", declared, opts))
    failed = F.col("r").isNull() | F.col(f"r.{corrupt}").isNotNull()
    good = parsed.filter(~failed).select("src_file", "src_line", *[F.col(f"r.`{f.name}`").alias(f.name) for f in schema.fields])
    bad = parsed.filter(failed).select("src_file", "src_line", F.col("value").alias("line"))
    return good, bad
