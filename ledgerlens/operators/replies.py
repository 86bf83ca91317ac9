"""The reply log: deduplication, parsing, current replies and final values.

``model_replies`` has one row per chat-model call, in write order; a few rows
are written twice with the same ``reply_id``, and a (filing, passage, target)
may be called many times over several runs.  Everything here is a partial
aggregate keyed at least by filing and passage, so a filing with a large share
of the calls is pre-aggregated on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.replies import API_ERROR, OK, PARSE_ERROR, is_failed_call, with_parsed_reply
from ledgerlens.functions.text import chunk_order, strip_ws

REQUEST_KEY = ("filename", "chunk_key", "feature")
LOG_COLUMNS = (
    "reply_id", "run_id", "filename", "chunk_key", "feature", "model",
    "requested_at", "latency_ms", "raw_reply", "error",
)


def call_order() -> F.Column:
    """Order of calls for one request: time, ties to the larger reply id."""
    return F.struct(F.col("requested_at"), F.col("reply_id"))


def dedupe_reply_log(replies: DataFrame) -> DataFrame:
    """One row per ``reply_id`` with ``n_copies``, the number of log rows it had."""
    return replies.groupBy("reply_id").agg(
        *[F.first(c).alias(c) for c in LOG_COLUMNS if c != "reply_id"],
        F.count(F.lit(1)).alias("n_copies"),
    ).select(*LOG_COLUMNS, "n_copies")


def distinct_calls(replies: DataFrame) -> DataFrame:
    return replies.dropDuplicates(["reply_id"])


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """Analysis, value and status of every distinct call."""
    base = distinct_calls(replies).select("reply_id", "filename", "chunk_key", "feature", "run_id", "requested_at", "raw_reply", "error")
    return with_parsed_reply(base).drop("raw_reply", "error")


def parse_with_log(replies: DataFrame) -> DataFrame:
    """Parsed columns next to every log column of the distinct calls."""
    return with_parsed_reply(distinct_calls(replies).select(*LOG_COLUMNS))


def latest_per_request(parsed: DataFrame, extra_key: Sequence[str] = ()) -> DataFrame:
    """The latest parsed call per request key (plus ``extra_key``)."""
    keys = [*REQUEST_KEY, *extra_key]
    payload = [c for c in parsed.columns if c not in keys]
    best = F.max_by(F.struct(*payload), call_order())
    return parsed.groupBy(*keys).agg(best.alias("r")).select(*keys, "r.*")


def current_replies(parsed: DataFrame) -> DataFrame:
    """Per request the latest call that did not fail (``api_error`` ignored)."""
    return latest_per_request(parsed.filter(F.col("status") != API_ERROR))


def resolve_feature_values(parsed: DataFrame) -> DataFrame:
    """One value per (filing, target): the accepted reply last in document order."""
    competing = current_replies(parsed).filter(F.col("status") == OK)
    win = F.max_by(F.struct("feature_value", "chunk_key", "reply_id"), chunk_order(F.col("chunk_key")))
    return competing.groupBy("filename", "feature").agg(win.alias("w")).select(
        "filename", "feature", "w.feature_value", "w.chunk_key", "w.reply_id"
    )


def collect_evidence(parsed: DataFrame) -> DataFrame:
    """Every consulted passage per (filing, target) with its latest analysis, failures included."""
    latest = latest_per_request(parsed)
    return latest.select(
        "filename", "feature", "chunk_key",
        F.concat(F.col("filename"), F.lit("_"), F.col("chunk_key")).alias("full_key"),
        "feature_info", "status",
    )


def retry_chains(replies: DataFrame) -> DataFrame:
    """Calls, failures, runs and first success per request."""
    calls = distinct_calls(replies).withColumn("failed", is_failed_call(F.col("raw_reply"), F.col("error")))
    return calls.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if("failed").alias("n_failed"),
        F.count_distinct("run_id").alias("n_runs"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.min(F.when(~F.col("failed"), F.col("requested_at"))).alias("first_success_at"),
    )


def reply_status_by_run_model(replies: DataFrame) -> DataFrame:
    """How the replies of each (run, model) split over the four statuses."""
    parsed = parse_with_log(replies)
    counts = parsed.groupBy("run_id", "model", "status").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("run_id", "model").agg(F.sum("n").alias("total"))
    return counts.join(totals, ["run_id", "model"]).select(
        "run_id", "model", "status", "n", (F.col("n") / F.col("total")).alias("share")
    )


def latency_quantiles_by_model(replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 latency per (model, feature) from a mergeable sketch."""
    calls = distinct_calls(replies).filter(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return calls.groupBy("model", "feature").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "model", "feature", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def run_summary(replies: DataFrame) -> DataFrame:
    """Size, time span, outcome counts and total latency of every batch run."""
    parsed = parse_with_log(replies)
    per_request = parsed.groupBy("run_id", *REQUEST_KEY).agg(F.count(F.lit(1)).alias("c"))
    n_requests = per_request.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_requests"))
    n_filings = parsed.select("run_id", "filename").distinct().groupBy("run_id").agg(
        F.count("filename").alias("n_filings")
    )
    base = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("status") == OK).alias("n_ok"),
        F.count_if(F.col("status") == API_ERROR).alias("n_failed"),
        F.count_if(F.col("status") == PARSE_ERROR).alias("n_parse_error"),
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        F.sum(F.col("latency_ms").cast("long")).alias("total_latency_ms"),
    )
    return base.join(n_filings, "run_id", "left").join(n_requests, "run_id", "left").select(
        "run_id", "n_calls",
        F.coalesce(F.col("n_filings"), F.lit(0)).cast("long").alias("n_filings"),
        F.coalesce(F.col("n_requests"), F.lit(0)).cast("long").alias("n_requests"),
        "n_ok", "n_failed", "n_parse_error", "started_at", "ended_at",
        F.col("total_latency_ms").cast("long").alias("total_latency_ms"),
    )


def daily_reply_windows(replies: DataFrame) -> DataFrame:
    """Calls, failures and mean latency per model and UTC day of the request."""
    calls = distinct_calls(replies).withColumn("failed", is_failed_call(F.col("raw_reply"), F.col("error")))
    return calls.groupBy(F.window("requested_at", "1 day").alias("w"), "model").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if("failed").alias("n_failed"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    ).select(F.col("w.start").alias("window_start"), "model", "n_calls", "n_failed", "mean_latency_ms")


def model_agreement(spark_models: Sequence[str], parsed: DataFrame) -> DataFrame:
    """Per model pair and target: passages both valued, and how many agree.

    The latest accepted value of each model is pivoted into one row per
    request, so pairs are compared inside a row; no self-join emits pairs.
    """
    ok = parsed.filter(F.col("status") == OK)
    latest = latest_per_request(ok, extra_key=("model",)).withColumn("v", strip_ws(F.col("feature_value")))
    models = sorted(spark_models)
    wide = latest.groupBy(*REQUEST_KEY).pivot("model", models).agg(F.first("v"))
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1:]]
    if not pairs:
        return parsed.sparkSession.createDataFrame(
            [], "model_a string, model_b string, feature string, n_both bigint, n_same bigint"
        )
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        aggs.append(F.count_if(both).alias(f"both_{i}"))
        aggs.append(F.count_if(both & (F.col(f"`{a}`") == F.col(f"`{b}`"))).alias(f"same_{i}"))
    per_feature = wide.groupBy("feature").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                F.col(f"both_{i}").alias("n_both"), F.col(f"same_{i}").alias("n_same"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return per_feature.select("feature", F.inline(rows)).filter(F.col("n_both") > 0).select(
        "model_a", "model_b", "feature", "n_both", "n_same"
    )


def chat_models(replies: DataFrame) -> list[str]:
    """The distinct chat models in the log."""
    return [r["model"] for r in replies.select("model").distinct().collect()]
