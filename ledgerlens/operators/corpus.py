"""Corpus audits over the delivered records: sizes, gaps, deliveries, text shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.filenames import company, fiscal_year
from ledgerlens.functions.text import PROMPT_CHARS, strip_ws
from ledgerlens.sources.records import delivery_order
from ledgerlens.sources.tables import section_columns

MICROS_PER_DAY = 86_400_000_000


def filings_by_year_split(records: DataFrame) -> DataFrame:
    """Records, filings, companies and year mismatches per fiscal year and split."""
    fy = fiscal_year(F.col("filename"))
    return (
        records.withColumn("fiscal_year", fy)
        .groupBy("fiscal_year", "split")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("filename").alias("n_filings"),
            F.count_distinct("cik").alias("n_companies"),
            F.count_if(F.col("year").isNotNull() & (strip_ws(F.col("year")) != F.col("fiscal_year"))).alias("n_year_mismatch"),
        )
    )


def filing_year_gaps(records: DataFrame) -> DataFrame:
    """Per company: first and last fiscal year, years present and the years missing between."""
    years = (
        records.select(company(F.col("filename")).alias("company"), fiscal_year(F.col("filename")).cast("int").alias("y"))
        .filter(F.col("company").isNotNull())
        .distinct()
    )
    per = years.groupBy("company").agg(
        F.min("y").alias("first_year"), F.max("y").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("n_years"), F.collect_list("y").alias("ys"),
    )
    return per.select(
        "company", "first_year", "last_year", "n_years",
        F.array_except(F.sequence("first_year", "last_year"), F.col("ys")).alias("missing_years"),
    )


def section_presence_stats(records: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per section column: null, empty and filled counts, lines, long lines, longest text."""
    cols = section_columns(records)
    entries = F.array(*[F.struct(F.lit(c).alias("section"), F.col(c).alias("text")) for c in cols])
    per = records.select(F.inline(entries)).groupBy("section").agg(
        F.count_if(F.col("text").isNull()).alias("n_null"),
        F.count_if(F.col("text") == "").alias("n_empty"),
        F.count_if(F.col("text") != "").alias("n_filled"),
        F.max(F.when(F.col("text") != "", F.length("text"))).cast("int").alias("max_chars"),
    )
    lines = chunks.groupBy("section").agg(
        F.count(F.lit(1)).alias("total_lines"), F.count_if("is_long").alias("total_long")
    )
    return per.join(lines, "section", "left").select(
        "section", "n_null", "n_empty", "n_filled",
        F.coalesce(F.col("total_lines"), F.lit(0)).cast("long").alias("total_lines"),
        F.coalesce(F.col("total_long"), F.lit(0)).cast("long").alias("total_long"),
        "max_chars",
    )


def oversize_chunks(chunks: DataFrame, limit: int = PROMPT_CHARS, tail: int = 20) -> DataFrame:
    """Long passages the prompt truncates, with how much is cut and the kept tail."""
    n = F.length("content")
    return chunks.filter(F.col("is_long") & (n > limit)).select(
        "rec_id", "chunk_key", n.cast("int").alias("n_chars"), (n - limit).cast("int").alias("cut_chars"),
        F.substring("content", limit - tail + 1, tail).alias("kept_tail"),
    )


def boilerplate_lines(chunks: DataFrame, min_filings: int = 5) -> DataFrame:
    """Long passages repeated verbatim in at least ``min_filings`` distinct filings.

    ``chunks`` carries ``filename``; counting is two-level (per filing, then per
    text), so a text repeated everywhere is pre-aggregated map-side.
    """
    per_filing = (
        chunks.filter(F.col("is_long") & F.col("filename").isNotNull())
        .groupBy("content", "filename")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_filing.groupBy("content")
        .agg(F.count(F.lit(1)).alias("n_filings"), F.sum("n").cast("long").alias("n_chunks"))
        .filter(F.col("n_filings") >= min_filings)
    )


def content_digest(records: DataFrame) -> F.Column:
    """SHA-256 of all section values; null and ``""`` hash differently."""
    cols = section_columns(records)
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def redelivered_filings(records: DataFrame) -> DataFrame:
    """Filings delivered twice or more, with how many distinct contents they came in."""
    named = records.filter(F.col("filename").isNotNull()).withColumn("digest", content_digest(records))
    per_content = named.groupBy("filename", "digest").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
        F.max_by("rec_id", delivery_order()).alias("latest"),
        F.max(delivery_order()).alias("latest_order"),
    )
    return (
        per_content.groupBy("filename")
        .agg(
            F.sum("n").cast("long").alias("n_deliveries"),
            F.count(F.lit(1)).alias("n_distinct_content"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
            F.max_by("latest", "latest_order").alias("latest_rec_id"),
        )
        .filter(F.col("n_deliveries") >= 2)
    )


def _line_count(col: F.Column) -> F.Column:
    return F.when(F.coalesce(col, F.lit("")) == "", F.lit(0)).otherwise(F.size(F.split(col, "\n", -1)))


def changed_sections(records: DataFrame) -> DataFrame:
    """Per re-delivery, the sections that changed against the delivery before it.

    Only a digest and the line count of each section are sorted, not its text.
    """
    w = Window.partitionBy("filename").orderBy("ingested_at", "rec_id")
    facts = F.array(*[
        F.struct(F.lit(c).alias("section"), F.sha2(F.col(c), 256).alias("digest"), _line_count(F.col(c)).cast("int").alias("lines"))
        for c in section_columns(records)
    ])
    named = records.filter(F.col("filename").isNotNull()).select("rec_id", "filename", "ingested_at", facts.alias("after"))
    with_prev = named.select(
        "rec_id", "filename", "after", F.lag("rec_id").over(w).alias("prev_rec_id"), F.lag("after").over(w).alias("before")
    ).filter(F.col("prev_rec_id").isNotNull())
    both = with_prev.select("rec_id", "filename", "prev_rec_id", F.explode(F.arrays_zip("before", "after")).alias("s"))
    before, after = F.col("s.before"), F.col("s.after")
    change = F.when((before.lines == 0) & (after.lines > 0), "added").when((before.lines > 0) & (after.lines == 0), "removed").otherwise("edited")
    return both.filter(~before.digest.eqNullSafe(after.digest)).select(
        "rec_id", after.section.alias("section"), "filename", "prev_rec_id", change.alias("change"),
        before.lines.alias("lines_before"), after.lines.alias("lines_after"),
    )


def late_records(records: DataFrame) -> DataFrame:
    """Records that arrived after a newer fiscal year of the same company.

    The per-(company, year) earliest arrival is small (years per company), so
    the suffix minimum over later years is a window over that table only.
    """
    base = records.select(
        "rec_id", "ingested_at",
        company(F.col("filename")).alias("company"),
        fiscal_year(F.col("filename")).cast("int").alias("fiscal_year"),
    ).filter(F.col("company").isNotNull())
    first = base.groupBy("company", "fiscal_year").agg(F.min("ingested_at").alias("first_at"))
    later = Window.partitionBy("company").orderBy(F.col("fiscal_year").desc()).rowsBetween(Window.unboundedPreceding, -1)
    newer = first.withColumn("newer_first_at", F.min("first_at").over(later)).select("company", "fiscal_year", "newer_first_at")
    lag = F.floor(
        (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("newer_first_at"))) / F.lit(MICROS_PER_DAY)
    ).cast("int")
    return (
        base.join(newer, ["company", "fiscal_year"])
        .filter(F.col("newer_first_at") < F.col("ingested_at"))
        .select("rec_id", "company", "fiscal_year", "ingested_at", lag.alias("lag_days"))
    )


def orphan_replies(replies: DataFrame, latest: DataFrame, long_chunks: DataFrame) -> DataFrame:
    """Replies whose filing has no current record, or whose passage that record lacks.

    ``latest`` is ``(filename, rec_id)`` of current records; ``long_chunks`` their
    long passages ``(rec_id, chunk_key)``.
    """
    calls = replies.dropDuplicates(["reply_id"]).select("reply_id", "filename", "chunk_key")
    passages = long_chunks.select("rec_id", "chunk_key", F.lit(True).alias("has_passage"))
    located = calls.join(latest.withColumn("has_filing", F.lit(True)), "filename", "left").join(
        passages, ["rec_id", "chunk_key"], "left"
    )
    reason = F.when(F.col("has_filing").isNull(), F.lit("no_filing")).when(
        F.col("has_passage").isNull(), F.lit("no_passage")
    )
    return located.select("reply_id", "filename", "chunk_key", reason.alias("reason")).filter(F.col("reason").isNotNull())
