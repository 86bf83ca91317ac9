"""CSV files in the minimal-quoting dialect of Python's ``csv`` module.

A field is quoted only when it holds a comma, a double quote or a line break;
a quote inside is doubled; empty values are written empty; nothing is
trimmed; records end with ``\\r\\n``.  Lines are formatted by Spark
expressions, so the dialect does not depend on a CSV library's defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sinks.files import write_lines

CRLF = "\r\n"


def csv_field(col: Column) -> Column:
    value = F.coalesce(col.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value)


def csv_line(cols: Sequence[Column]) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def write_csv(df: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Write ``df`` with a header as one CSV file at ``path`` (replacing an earlier one).

    ``order`` (or the frame's own sort, if none) fixes the record order.
    """
    spark = df.sparkSession
    header = spark.createDataFrame([(0,)], "part int").select("part", csv_line([F.lit(c) for c in df.columns]).alias("text"))
    body = df.select(F.lit(1).alias("part"), csv_line([F.col(f"`{c}`") for c in df.columns]).alias("text"), *[F.col(f"`{c}`").alias(f"_k{i}") for i, c in enumerate(df.columns)])
    keys = order if order is not None else [F.col(f"_k{i}") for i in range(len(df.columns))]
    header = header.select("part", "text", *[F.lit(None).cast(df.schema[c].dataType).alias(f"_k{i}") for i, c in enumerate(df.columns)])
    lines = header.unionByName(body)
    write_lines(lines, [F.col("part"), *keys], path, line_sep=CRLF, final_sep=True)


def write_values_csv(grid: DataFrame, features: Sequence[str], path: str) -> DataFrame:
    """The long values file: ``Feature,Filename,Year,Feature_Value``, targets in requested order.

    Returns its records as strings, missing values as ``""``.  They come from
    ``grid``, which can be read in parallel, and not from the single file.
    """
    rank = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    rows = grid.select(
        F.col("feature").alias("Feature"),
        F.col("filename").alias("Filename"),
        F.col("year").alias("Year"),
        F.col("feature_value").alias("Feature_Value"),
        rank.alias("_rank"),
    )
    spark = grid.sparkSession
    header = spark.createDataFrame([(0, 0, None, "Feature,Filename,Year,Feature_Value")], "part int, _rank long, Filename string, text string")
    body = rows.select(
        F.lit(1).alias("part"),
        F.col("_rank").cast("long").alias("_rank"),
        "Filename",
        csv_line([F.col("Feature"), F.col("Filename"), F.col("Year"), F.col("Feature_Value")]).alias("text"),
    )
    write_lines(header.unionByName(body), [F.col("part"), F.col("_rank"), F.col("Filename")], path, line_sep=CRLF, final_sep=True)
    names = ["Feature", "Filename", "Year", "Feature_Value"]
    return rows.orderBy("_rank", "Filename").select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in names])
