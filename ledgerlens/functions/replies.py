"""Strict parsing of chat-model replies with built-in JSON functions.

A reply is accepted as JSON only if it is exactly one JSON value: it must parse
both as the first of two elements of an array and as the first of two fields of
an object.  Text after the value can close one of the two, but not both.  Single quotes are
refused.  An object is read as ``map<string,string>``: of repeated keys the last
one counts, numbers keep their text, and a JSON null is told apart from a
missing key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws

STRICT_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

OK = "ok"
NOT_FOUND = "not_found"
PARSE_ERROR = "parse_error"
API_ERROR = "api_error"


def _last_value(obj: Column, key: Column) -> Column:
    """Value of the last entry with ``key``: parsed maps keep repeated keys in order."""
    entries = F.filter(F.map_entries(obj), lambda e: e["key"] == key)
    return F.try_element_at(entries, F.lit(-1))["value"]


def _as_written(reply: Column, key: Column, value: Column) -> Column:
    """A number as the reply spells it; the JSON parser rewrites decimals and exponents."""
    field = F.concat(F.lit(r'(?<!\\)"\Q'), key, F.lit(r'\E"\s*:\s*'))
    number = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    last = F.concat(F.lit("(?s)"), field, F.lit(rf"{number}(?=\s*[,}}])(?!.*"), field, F.lit(")"))
    text = F.regexp_extract(F.regexp_substr(reply, last), rf"({number})\z", 1)
    return F.when(text.try_cast("double") == value.try_cast("double"), text).otherwise(value)


def with_parsed_reply(df: DataFrame, feature: str = "feature", raw: str = "raw_reply", error: str = "error") -> DataFrame:
    """Add ``feature_info``, ``feature_value`` and ``status`` for each logged call.

    The stripped text and both JSON parses are columns of their own, so each
    is computed once per row however many branches read it.
    """
    keep = df.columns
    step1 = df.withColumn("_s", strip_ws(F.col(raw))).withColumn(
        "_failed", F.col(error).isNotNull() | F.col(raw).isNull()
    )
    step2 = step1.withColumn(
        "_wrapped", F.from_json(F.concat(F.lit("["), F.col("_s"), F.lit(",0]")), "array<string>", STRICT_JSON)
    ).withColumn(
        "_field", F.from_json(F.concat(F.lit('{"reply":'), F.col("_s"), F.lit(',"end":0}')), "map<string,string>", STRICT_JSON)
    ).withColumn("_obj", F.from_json(F.col("_s"), "map<string,string>", STRICT_JSON))
    f = F.lower(F.col(feature))
    info_key = F.concat(f, F.lit(" analysis"))
    value_key = F.concat(f, F.lit(" value"))
    obj = F.col("_obj")
    step3 = (
        step2.withColumn("_is_json", F.coalesce((F.size("_wrapped") == 2) & (F.size("_field") == 2), F.lit(False)))
        .withColumn("_is_object", F.col("_is_json") & F.col("_s").startswith("{"))
        .withColumn("_has_info", F.coalesce(F.map_contains_key(obj, info_key), F.lit(False)))
        .withColumn("_has_value", F.coalesce(F.map_contains_key(obj, value_key), F.lit(False)))
        .withColumn("_info", _last_value(obj, info_key))
        .withColumn("_value", _last_value(obj, value_key))
        .withColumn("_value", _as_written(F.col("_s"), value_key, F.col("_value")))
    )
    object_info = F.when(F.col("_has_info"), F.col("_info")).otherwise(F.lit("No analysis found"))
    object_value = F.when(F.col("_has_value"), F.col("_value")).otherwise(F.lit("Not found"))
    failed, is_json, is_object = F.col("_failed"), F.col("_is_json"), F.col("_is_object")
    info = (
        F.when(failed, F.concat(F.lit("API error: "), F.coalesce(F.col(error), F.lit("empty content"))))
        .when(~is_json, F.col(raw))
        .when(~is_object, F.lit("API error: not an object"))
        .otherwise(object_info)
    )
    value = (
        F.when(failed, F.lit("API error"))
        .when(~is_json, F.concat(F.lit("JSON parse error: "), F.col(raw)))
        .when(~is_object, F.lit("API error"))
        .otherwise(object_value)
    )
    status = (
        F.when(failed | (is_json & ~is_object), F.lit(API_ERROR))
        .when(~is_json, F.lit(PARSE_ERROR))
        .when(~F.col("_has_value") | F.col("_value").isNull() | F.col("_value").isin("", "Not found"), F.lit(NOT_FOUND))
        .otherwise(F.lit(OK))
    )
    return step3.select(*keep, info.alias("feature_info"), value.alias("feature_value"), status.alias("status"))


def is_failed_call(raw_reply: Column, error: Column) -> Column:
    """A call failed when it reported an error or returned nothing."""
    return error.isNotNull() | raw_reply.isNull()
