"""The two text reports of a run: analyses per passage, and final values.

Both are built as Spark rows with explicit sort keys (target in requested
order, filename, then passage in document order), so they are assembled in
parallel and only the final single-file write is sequential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_rank
from ledgerlens.functions.text import chunk_order
from ledgerlens.sinks.files import write_lines

BAR = "=" * 60
_KEYS = "block int, rank int, filename string, kind int, ord struct<odd:boolean,section_no:bigint,suffix:string,line_no:bigint,key:string>, text string"


def _rank(features: Sequence[str]):
    return F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature")).cast("int")


def _head(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    rows = [(0, i, None, 0, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, _KEYS)


def _order():
    return [F.col("block"), F.col("rank"), F.col("filename"), F.col("kind"), F.col("ord")]


def analysis_report_lines(counts: DataFrame, evidence: DataFrame, features: Sequence[str]) -> DataFrame:
    """Lines of the analysis report.

    Per target (requested order) and filename: a heading, the passage count,
    then ``--<full_key>: <analysis>`` per passage in document order.
    """
    spark = counts.sparkSession
    head = _head(spark, ["", f"{BAR}FINAL ANALYSIS:{BAR}"])
    grid = counts.filter(F.col("feature").isin(*features)).withColumn("rank", _rank(features))
    null_ord = F.lit(None).cast(_head(spark, []).schema["ord"].dataType)
    title = grid.select(
        F.lit(1).alias("block"), "rank", "filename", F.lit(0).alias("kind"), null_ord.alias("ord"),
        F.concat(F.lit("=== "), F.col("feature"), F.lit(" Results for file "), F.col("filename"), F.lit("===")).alias("text"),
    )
    count_line = grid.select(
        F.lit(1).alias("block"), "rank", "filename", F.lit(1).alias("kind"), null_ord.alias("ord"),
        F.concat(F.lit("Number of processed chunks: "), F.col("n_chunks").cast("string")).alias("text"),
    )
    entries = evidence.join(grid.select("filename", "feature", "rank"), ["filename", "feature"]).select(
        F.lit(1).alias("block"), "rank", "filename", F.lit(2).alias("kind"), chunk_order(F.col("chunk_key")).alias("ord"),
        F.concat(F.lit("--"), F.col("full_key"), F.lit(": "), F.coalesce(F.col("feature_info"), F.lit(""))).alias("text"),
    )
    return head.unionByName(title).unionByName(count_line).unionByName(entries)


def values_report_lines(grid: DataFrame, features: Sequence[str]) -> DataFrame:
    """Lines of the values report: per target a heading, a blank line, one sentence per filing."""
    spark = grid.sparkSession
    head = _head(spark, ["", f"{BAR}FINAL VALUES:{BAR}"])
    null_ord = F.lit(None).cast(_head(spark, []).schema["ord"].dataType)
    per_target = spark.createDataFrame(
        [(1, i + 1, None, k, None, t) for i, f in enumerate(features) for k, t in ((0, f"=== {f} Results ==="), (1, ""))],
        _KEYS,
    )
    sentences = grid.filter(F.col("feature").isin(*features)).select(
        F.lit(1).alias("block"), _rank(features).alias("rank"), "filename", F.lit(2).alias("kind"), null_ord.alias("ord"),
        F.concat(
            F.lit("--File: "), F.col("filename"), F.lit(" has "), F.col("feature"), F.lit(" in year "),
            F.col("year"), F.lit(": "), F.coalesce(F.col("feature_value"), F.lit("")),
        ).alias("text"),
    )
    return head.unionByName(per_target).unionByName(sentences)


def write_report(lines: DataFrame, path: str) -> DataFrame:
    """Write one UTF-8 text file, lines joined by ``\\n``, with no final line break.

    Returns the file's lines as ``(line_no, text)``, ``line_no`` from 1.  Texts
    are split at their line breaks and numbered before they are written, so the
    single file is never read back.
    """
    texts = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    split = lines.select("block", "rank", "filename", "kind", "ord", F.posexplode(texts).alias("part", "text"))
    numbered = global_rank(split, [*_order(), F.col("part")], "line_no").select("line_no", "text")
    write_lines(numbered, [F.col("line_no")], path, line_sep="\n", final_sep=False)
    return numbered
