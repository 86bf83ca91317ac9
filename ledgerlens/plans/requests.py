"""Model requests: prompts for gated passages, and what is still pending.

A request is identified by a hash of the filing, passage, target, model
settings and both prompt texts, so the same inputs give the same id on every
run and a stopped run can be resumed by anti-joining against stored replies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.replies import is_failed_call
from ledgerlens.functions.ranking import join_key_facts
from ledgerlens.functions.text import PROMPT_CHARS, truncate_chars
from ledgerlens.targets import Target

DEFAULT_MODEL_SETTINGS = "model=gpt-5;max_completion_tokens=3000;reasoning_effort=medium"


def build_requests(
    gated: DataFrame,
    targets: Sequence[Target],
    year: str,
    model_settings: str = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """One request per gated passage: filled-in system and user prompts.

    ``gated`` carries ``rec_id, filename, chunk_key, feature, content``.  A
    feature that is not among ``targets`` raises instead of yielding a row.
    """
    spark = gated.sparkSession
    prompts = spark.createDataFrame(
        [(t.feature, t.system_prompt, t.user_prompt) for t in targets],
        "feature string, system_prompt string, user_prompt string",
    )
    known = F.array(*[F.lit(t.feature) for t in targets])
    # The check is the output feature column itself, so it runs for every row
    # that is produced (a separate flag column would be pruned away).
    checked_feature = F.when(F.array_contains(known, F.col("feature")), F.col("feature")).otherwise(
        F.raise_error(F.concat(F.lit("unknown target: "), F.coalesce(F.col("feature"), F.lit("null"))))
    )
    joined = gated.join(F.broadcast(prompts), "feature", "left").withColumn("feature", checked_feature)
    system_text = F.replace(F.col("system_prompt"), F.lit("{year}"), F.lit(year))
    user_text = F.replace(
        F.replace(F.replace(F.col("user_prompt"), F.lit("{feature}"), F.col("feature")), F.lit("{year}"), F.lit(year)),
        F.lit("{content}"),
        truncate_chars(F.col("content")),
    )
    out = joined.select("rec_id", "filename", "chunk_key", "feature", system_text.alias("system_text"), user_text.alias("user_text"))
    request_id = F.sha2(
        F.to_json(
            F.struct(
                F.col("filename"), F.col("chunk_key"), F.col("feature"),
                F.lit(model_settings).alias("settings"), F.col("system_text"), F.col("user_text"),
            )
        ),
        256,
    )
    return out.select(request_id.alias("request_id"), "rec_id", "filename", "chunk_key", "feature", "system_text", "user_text")


def resume_pending_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Requests with no successful logged call yet, with how often each was tried.

    Calls from any run or model count; a log row written twice counts once.
    """
    calls = replies.dropDuplicates(["reply_id"])
    per_request = calls.groupBy("filename", "chunk_key", "feature").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((~is_failed_call(F.col("raw_reply"), F.col("error"))).cast("int")).alias("done"),
    )
    return (
        requests.join(per_request, ["filename", "chunk_key", "feature"], "left")
        .filter(F.coalesce(F.col("done"), F.lit(0)) == 0)
        .select("rec_id", "filename", "chunk_key", "feature", F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"))
    )


def request_cost_estimate(replies: DataFrame, pending: DataFrame, latest: DataFrame, passages: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Prompt characters sent and cut off per run and model; ``pending`` requests count as run ``next``.

    ``latest`` is ``(filename, rec_id)`` of current records and ``passages`` the
    long passages.  Prompts aren't built: their lengths follow from the
    templates and the passage lengths, so no text is shuffled.
    """
    templates = []
    for t in targets:
        system = t.system_prompt.replace("{year}", "0000")
        user = t.user_prompt.replace("{feature}", t.feature).replace("{year}", "0000")
        templates.append((t.feature, len(system) + len(user.replace("{content}", "")), user.count("{content}")))
    prompts = replies.sparkSession.createDataFrame(templates, "feature string, fixed_chars long, n_content long")
    logged = replies.dropDuplicates(["reply_id"]).select("run_id", "model", "filename", "chunk_key", "feature")
    logged = join_key_facts(logged, latest, "filename", ["chunk_key"]).select("run_id", "model", "rec_id", "chunk_key", "feature")
    planned = pending.select(F.lit("next").alias("run_id"), F.lit("any").alias("model"), "rec_id", "chunk_key", "feature")
    lengths = passages.select("rec_id", "chunk_key", F.length("content").cast("long").alias("chars"))
    calls = logged.unionByName(planned).join(lengths, ["rec_id", "chunk_key"], "left").join(F.broadcast(prompts), "feature", "left")
    known = F.col("chars").isNotNull() & F.col("fixed_chars").isNotNull()
    cut = F.greatest(F.col("chars") - PROMPT_CHARS, F.lit(0))
    total = lambda value: F.coalesce(F.sum(F.when(known, value)), F.lit(0)).cast("long")
    return calls.groupBy("run_id", "model").agg(
        F.count("*").alias("n_calls"),
        F.count_if(~known).alias("n_unknown"),
        total(F.col("fixed_chars") + F.col("n_content") * (F.col("chars") - cut)).alias("sent_chars"),
        F.count_if(known & (cut > 0)).alias("n_truncated"),
        total(cut).alias("cut_chars"),
    )
