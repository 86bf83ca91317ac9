"""Split filing sections into line passages ("chunks") with stable keys.

A chunk is one non-blank line of one section.  Its key
``<section>_line_<i>`` uses the 0-based index of the line within the section,
blank lines counted, so a key always points back to the same line of the
delivered text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import count_tokens, strip_ws
from ledgerlens.sources.tables import section_columns

MIN_TOKENS = 5


def sections(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per section that is neither null nor ``""``: ``(rec_id, section, text)``."""
    cols = section_columns(records)
    entries = F.array(*[F.struct(F.lit(c).alias("section"), F.col(c).alias("text")) for c in cols])
    return (
        records.select("rec_id", *keep, F.inline(entries))
        .filter(F.col("text").isNotNull() & (F.col("text") != ""))
    )


def chunk_documents(records: DataFrame, min_tokens: int = MIN_TOKENS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Line passages of every record.

    Sections split on ``\\n`` only; each line is stripped of white space in
    Python's sense and blank lines give no row.  ``n_tokens`` counts runs of
    non-white-space characters; ``is_long`` is ``n_tokens > min_tokens``.
    Content keeps its case, inner white space and full length.
    """
    lines = sections(records, keep).select(
        "rec_id", *keep, "section", F.posexplode(F.split(F.col("text"), "\n")).alias("line_idx", "line")
    )
    content = strip_ws(F.col("line"))
    return (
        lines.select("rec_id", *keep, "section", F.col("line_idx").cast("int").alias("line_idx"), content.alias("content"))
        .filter(F.col("content") != "")
        .select(
            "rec_id",
            *keep,
            "section",
            "line_idx",
            F.concat(F.col("section"), F.lit("_line_"), F.col("line_idx").cast("string")).alias("chunk_key"),
            "content",
            count_tokens(F.col("content")).alias("n_tokens"),
        )
        .withColumn("is_long", F.col("n_tokens") > min_tokens)
    )


def long_chunks(records: DataFrame, min_tokens: int = MIN_TOKENS, keep: tuple[str, ...] = ()) -> DataFrame:
    return chunk_documents(records, min_tokens, keep).filter("is_long")
