"""Checks and selections over delivered filing records.

A record is one delivered JSON object: ``rec_id``, where it came from
(``src_file``, ``src_line``, ``split``), the filing's ``filename``, ``cik``,
``year``, ``ingested_at`` and one text column per report section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.filenames import FILENAME_PATTERN
from ledgerlens.functions.ranking import global_rank
from ledgerlens.functions.text import strip_ws
from ledgerlens.sources.tables import section_columns

SOURCE_ORDER = ("src_file", "src_line")


def source_order() -> Column:
    return F.struct(*[F.col(c) for c in SOURCE_ORDER])


def delivery_order() -> Column:
    """Order of deliveries of one filing: arrival time, ties to the larger id."""
    return F.struct(F.col("ingested_at"), F.col("rec_id"))


def validity_columns(records: DataFrame) -> dict[str, Column]:
    """``valid``, ``reason`` and ``year_mismatch`` as column expressions.

    Reasons, in order: ``no_filename`` (null or blank), ``bad_filename`` (the
    stripped name is not ``<digits>_<yyyy>.htm``), ``no_sections`` (every section
    null or blank).  A year that disagrees with the file name is reported but
    does not make the record invalid.  Being row-local, the same expressions
    serve batch checks and streams.
    """
    name = strip_ws(F.col("filename"))
    any_text = F.lit(False)
    for c in section_columns(records):
        any_text = any_text | F.coalesce(strip_ws(F.col(c)) != "", F.lit(False))
    well_formed = name.rlike(FILENAME_PATTERN)
    reason = (
        F.when(F.col("filename").isNull() | (name == ""), F.lit("no_filename"))
        .when(~well_formed, F.lit("bad_filename"))
        .when(~any_text, F.lit("no_sections"))
    )
    year = strip_ws(F.col("year"))
    year_mismatch = F.when(
        F.col("filename").isNotNull() & well_formed & year.isNotNull(),
        year != F.regexp_extract(name, FILENAME_PATTERN, 2),
    )
    return {"valid": reason.isNull(), "reason": reason, "year_mismatch": year_mismatch}


def validate_records(records: DataFrame) -> DataFrame:
    """Per record: ``valid``, the first failing ``reason`` and ``year_mismatch``."""
    cols = validity_columns(records)
    return records.select("rec_id", *[c.alias(n) for n, c in cols.items()])


def route_records(records: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid records to a clean table and invalid ones, with reason, to quarantine."""
    joined = records.select("*", *[c.alias(n) for n, c in validity_columns(records).items()])
    joined.filter("valid").drop("valid", "reason").write.mode("overwrite").parquet(clean_path)
    joined.filter("NOT valid").drop("valid").write.mode("overwrite").parquet(quarantine_path)


def select_filings_for_year(
    records: DataFrame,
    split: str = "test",
    year: str = "2018",
    limit: int | None = None,
    exact: bool = False,
) -> DataFrame:
    """The records of one split and year, one per filename, in source order.

    A record is kept when ``year`` occurs in its filename or its year field
    (null counts as empty; with ``exact=True`` the file name's year part must
    equal it).  Of records sharing a non-null filename only the last in source
    order stays; records without a filename are each kept.  ``limit`` keeps the
    first survivors.  ``source_pos`` numbers the output rows 1..n in source order.
    """
    if exact:
        in_year = (F.regexp_extract(F.coalesce(F.col("filename"), F.lit("")), FILENAME_PATTERN, 2) == year) | (
            F.coalesce(F.col("year"), F.lit("")) == year
        )
    else:
        in_year = F.coalesce(F.col("filename"), F.lit("")).contains(year) | F.coalesce(
            F.col("year"), F.lit("")
        ).contains(year)
    kept = records.filter((F.col("split") == split) & in_year).select(
        "rec_id", "filename", "year", *SOURCE_ORDER
    )
    last = (
        kept.filter(F.col("filename").isNotNull())
        .groupBy("filename")
        .agg(F.max_by("rec_id", source_order()).alias("rec_id"))
        .select("rec_id")
    )
    unnamed = kept.filter(F.col("filename").isNull()).select("rec_id")
    survivors = kept.join(last.unionByName(unnamed), "rec_id", "left_semi")
    if limit is not None:
        survivors = survivors.orderBy(*SOURCE_ORDER).limit(int(limit))
    ranked = global_rank(survivors, [F.col(c) for c in SOURCE_ORDER], "source_pos")
    return ranked.select("rec_id", "filename", "year", "source_pos")


def latest_delivery(records: DataFrame) -> DataFrame:
    """``(filename, rec_id)`` of the latest delivery of every non-null filename."""
    return (
        records.filter(F.col("filename").isNotNull())
        .groupBy("filename")
        .agg(F.max_by("rec_id", delivery_order()).alias("rec_id"))
    )


def last_in_source_order(records: DataFrame) -> DataFrame:
    """``(filename, rec_id)`` of the record last in source order per non-null filename."""
    return (
        records.filter(F.col("filename").isNotNull())
        .groupBy("filename")
        .agg(F.max_by("rec_id", source_order()).alias("rec_id"))
    )
