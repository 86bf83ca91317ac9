"""Final-value tables: the value grid, wide view, passage counts and value checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.filenames import fiscal_year
from ledgerlens.functions.replies import OK
from ledgerlens.functions.text import chunk_order, fold_ws, strip_ws
from ledgerlens.operators.replies import current_replies


def _features(features: Sequence[str]) -> F.Column:
    return F.array(*[F.lit(f) for f in features])


def complete_value_grid(selected: DataFrame, resolved: DataFrame, features: Sequence[str], year: str) -> DataFrame:
    """One row per (selected filing, requested target); ``""`` when nothing resolved.

    ``year`` is the requested year, not the record's own year field.
    """
    docs = selected.filter(F.col("filename").isNotNull()).select("filename").distinct()
    grid = docs.select(F.explode(_features(features)).alias("feature"), "filename")
    return grid.join(resolved.select("filename", "feature", "feature_value", "chunk_key"), ["filename", "feature"], "left").select(
        "feature",
        "filename",
        F.lit(year).alias("year"),
        F.coalesce(F.col("feature_value"), F.lit("")).alias("feature_value"),
        "chunk_key",
    )


def pivot_values_wide(grid: DataFrame, features: Sequence[str], year: str) -> DataFrame:
    """One row per filing, one column per target, named as given."""
    wide = grid.groupBy("filename").pivot("feature", list(features)).agg(F.first("feature_value"))
    return wide.select(
        F.col("filename").alias("Filename"),
        F.lit(year).alias("Year"),
        *[F.coalesce(F.col(f"`{f}`"), F.lit("")).alias(f) for f in features],
    )


def count_processed_chunks(grid: DataFrame, evidence: DataFrame) -> DataFrame:
    """Passages sent to the model per grid (filing, target), zeros included."""
    counts = evidence.groupBy("filename", "feature").agg(F.count(F.lit(1)).alias("n"))
    return grid.select("filename", "feature").join(counts, ["filename", "feature"], "left").select(
        "filename", "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_chunks")
    )


def _accepted(parsed: DataFrame) -> DataFrame:
    return current_replies(parsed).filter(F.col("status") == OK).withColumn("v", strip_ws(F.col("feature_value")))


def value_conflicts(parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """(filing, target) pairs whose accepted passages disagree, with every distinct value."""
    per_value = _accepted(parsed).groupBy("filename", "feature", "v").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_value.groupBy("filename", "feature").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.sum("n").cast("long").alias("n_passages"),
        F.sort_array(F.collect_list("v")).alias("values"),
    )
    return grouped.filter(F.col("n_values") >= 2).join(
        resolved.select("filename", "feature", F.col("feature_value").alias("winner")), ["filename", "feature"], "left"
    ).select("filename", "feature", "n_values", "n_passages", "values", "winner")


def majority_vote_values(parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """The value most passages agree on; ties to the value whose last passage is latest."""
    per_value = _accepted(parsed).groupBy("filename", "feature", "v").agg(
        F.count(F.lit(1)).alias("votes"), F.max(chunk_order(F.col("chunk_key"))).alias("last")
    )
    winners = per_value.groupBy("filename", "feature").agg(
        F.max_by(F.struct("v", "votes"), F.struct("votes", "last")).alias("w"),
        F.sum("votes").cast("long").alias("n_passages"),
    )
    return winners.join(resolved.select("filename", "feature", "feature_value"), ["filename", "feature"], "left").select(
        "filename",
        "feature",
        F.col("w.v").alias("feature_value"),
        F.col("w.votes").cast("long").alias("votes"),
        "n_passages",
        F.coalesce(F.col("w.v") == strip_ws(F.col("feature_value")), F.lit(False)).alias("same_as_last"),
    )


# A money amount after sign handling and removal of "$" and ",": a decimal
# number, optionally followed by a scale word.
MONEY_PATTERN = r"^(\d+(?:\.\d+)?|\.\d+)(?:[\p{Z}\x09-\x0D\x1C-\x1F\x85]+(thousand|million|billion))?$"
SCALE = {"thousand": 1e3, "million": 1e6, "billion": 1e9}


def normalize_money_values(resolved: DataFrame, features: Sequence[str] = ("REVENUE", "LOSS")) -> DataFrame:
    """Revenue and loss texts such as ``$15.983 billion`` as amounts in dollars."""
    rows = resolved.filter(F.col("feature").isin(*features))
    s = strip_ws(F.col("feature_value"))
    negative = s.startswith("(") & s.endswith(")")
    inner = F.when(negative, strip_ws(F.expr("substring(feature_value_s, 2, length(feature_value_s) - 2)"))).otherwise(s)
    cleaned = strip_ws(F.regexp_replace(inner, r"[$,]", ""))
    lowered = F.lower(cleaned)
    matched = lowered.rlike(MONEY_PATTERN)
    number = F.regexp_extract(lowered, MONEY_PATTERN, 1)
    unit = F.regexp_extract(lowered, MONEY_PATTERN, 2)
    scale = F.when(unit == "thousand", 1e3).when(unit == "million", 1e6).when(unit == "billion", 1e9).otherwise(1.0)
    amount = F.when(matched, number.cast("double") * scale * F.when(negative, -1.0).otherwise(1.0))
    return (
        rows.withColumn("feature_value_s", s)
        .select(
            "filename",
            "feature",
            "feature_value",
            amount.alias("amount"),
            F.when(matched & (unit != ""), unit).alias("unit"),
        )
    )


def industry_label(value: F.Column) -> F.Column:
    """An industry with case and spacing folded, without a trailing ``industry``."""
    return F.regexp_replace(F.lower(fold_ws(value)), r" industry$", "")


def industry_label_counts(resolved: DataFrame, feature: str = "INDUSTRY") -> DataFrame:
    """Filings per industry label after folding case, spacing and a trailing ``industry``."""
    return (
        resolved.filter(F.col("feature") == feature)
        .withColumn("label", industry_label(F.col("feature_value")))
        .groupBy("label")
        .agg(F.count_distinct("filename").alias("n_filings"), F.count_distinct("feature_value").alias("n_spellings"))
    )


def value_provenance(resolved: DataFrame, latest: DataFrame, chunks: DataFrame) -> DataFrame:
    """The passage that supplied each resolved value, from the filing's latest delivery.

    ``latest`` is ``(filename, rec_id)``; ``chunks`` the chunk table of those records.
    """
    located = resolved.join(latest.withColumnRenamed("rec_id", "latest_rec_id"), "filename", "left")
    passage = chunks.select(
        F.col("rec_id").alias("latest_rec_id"), "chunk_key", "section", "line_idx", "content", F.col("rec_id")
    )
    out = located.join(passage, ["latest_rec_id", "chunk_key"], "left")
    return out.select(
        "filename",
        "feature",
        "feature_value",
        "rec_id",
        "section",
        "line_idx",
        "content",
        F.when(
            F.col("content").isNotNull(),
            F.lower(F.col("content")).contains(F.lower(strip_ws(F.col("feature_value")))),
        ).alias("value_in_text"),
    )


def value_coverage_by_year(records: DataFrame, resolved: DataFrame, features: Sequence[str]) -> DataFrame:
    """Share of well-formed filings per fiscal year with a resolved value, per target."""
    filings = (
        records.select("filename")
        .withColumn("fiscal_year", fiscal_year(F.col("filename")))
        .filter(F.col("fiscal_year").isNotNull())
        .distinct()
    )
    grid = filings.select("filename", "fiscal_year", F.explode(_features(features)).alias("feature"))
    hits = resolved.select("filename", "feature", F.lit(1).alias("hit"))
    return (
        grid.join(hits, ["filename", "feature"], "left")
        .groupBy("fiscal_year", "feature")
        .agg(F.count(F.lit(1)).alias("n_filings"), F.count("hit").alias("n_resolved"))
        .withColumn("coverage", F.col("n_resolved") / F.col("n_filings"))
    )
