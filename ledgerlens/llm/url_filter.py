"""Allow or block pages by their URL: first by rules, then by a learned score.

A rule names a host and the start of a path; it holds for the host and all its
subdomains, and the longest fitting rule decides.  URLs without a rule are
judged by logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.  All steps are SQL expressions.

A null URL, or one without ``://``, has an empty host and path and no n-grams;
the offset of the regression alone judges it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 4
SLOTS = 2048

#: Made-up example URLs for training: label 1 for pages to block, 0 for ordinary pages.
LABELLED_URLS = (
    ("http://www.cheap-meds.example.com/en/12", 1),
    ("https://cheap-pills-online.example.net/de/8?page=2", 1),
    ("https://pills.example.org/buy/viagra", 1),
    ("http://best-pills.example.com/fr/41.html", 1),
    ("http://spam-links.example.net/es/77", 1),
    ("https://m.link-farm.example.com/en/3", 1),
    ("http://linkfarm.example.org/en/515", 1),
    ("https://blog.seo-spam.example.com/fr/9/", 1),
    ("http://casino-bonus.example.com/en/100", 1),
    ("https://www.online-casino.example.net/de/20.html", 1),
    ("http://free-casino-slots.example.org/es/6", 1),
    ("https://poker-bets.example.com/en/31", 1),
    ("http://adult-cams.example.net/en/18", 1),
    ("https://www.xxx-videos.example.com/fr/69", 1),
    ("http://porn-tube.example.org/de/5", 1),
    ("http://ad-tracker.example.com/en/55", 1),
    ("https://m.click-ads.example.net/fr/7", 1),
    ("https://free-iphone-winner.example.com/en/1", 1),
    ("http://login-verify-account.example.net/en/secure", 1),
    ("https://fast-loans-now.example.com/es/44", 1),
    ("http://replica-watches.example.org/en/23/", 1),
    ("https://warez-cracks.example.net/en/90", 1),
    ("https://www.morning-news.example.com/en/12", 0),
    ("http://blog.gardenpath.example.net/fr/8?page=2", 0),
    ("https://m.citylibrary.example.org/de/41.html", 0),
    ("https://weather.example.com/es/77", 0),
    ("http://www.university.example.org/en/3", 0),
    ("https://docs.compiler.example.net/en/515", 0),
    ("http://recipes.example.com/fr/9/", 0),
    ("https://museum.example.org/en/100", 0),
    ("https://blog.thornton.example.com/de/20.html", 0),
    ("http://m.heathrow.example.net/es/6", 0),
    ("https://www.astronomy.example.org/en/31", 0),
    ("http://history.example.com/en/18", 0),
    ("https://blog.motherland.example.net/fr/69", 0),
    ("http://theatre.example.org/de/5", 0),
    ("https://m.northern.example.com/en/1", 0),
    ("http://science.example.net/en/23/", 0),
    ("https://www.thereon.example.com/es/44", 0),
    ("http://townhall.example.org/en/90", 0),
    ("https://radio.example.com/en/55", 0),
    ("http://m.lakeside.example.net/fr/7", 0),
    ("https://handbook.example.net/en/7#top", 0),
    ("http://www.stationery.example.com/fr/32", 0),
)

#: Host and path start, and verdict.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def url_slots(host: Column, path: Column) -> Column:
    """Distinct hash slots of the character n-grams of the host and of the path."""

    def grams(part: Column) -> Column:
        found = F.transform(F.sequence(F.lit(1), F.length(part) - GRAM + 1), lambda i: part.substr(i, F.lit(GRAM)))
        return F.when(F.length(part) >= GRAM, found).otherwise(F.array().cast("array<string>"))

    some = (grams(F.concat(F.lit("^"), host, F.lit("$"))), grams(path))
    return F.array_distinct(F.transform(F.concat(*some), lambda g: F.pmod(F.xxhash64(g), F.lit(SLOTS)).cast("int")))


@dataclass(frozen=True)
class UrlModel:
    weights: list[float]
    offset: float

    def score(self, slots: Column) -> Column:
        """Probability that a page is to be blocked."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        total = F.aggregate(slots, F.lit(self.offset), lambda sum_, slot: sum_ + F.get(weights, slot))
        return 1 / (1 + F.exp(-total))


def fit_urls(labelled: DataFrame, penalty: float = 0.01) -> UrlModel:
    """Fit on a small table of ``url`` and ``label`` (1: block)."""
    slots = url_slots(url_host(F.col("url")), url_path(F.col("url")))
    dense = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.array_contains(F.col("slots"), i.cast("int")).cast("double"))
    rows = labelled.select(F.col("label").cast("double").alias("label"), slots.alias("slots")).select("label", array_to_vector(dense).alias("features"))
    model = LogisticRegression(regParam=penalty, standardization=False).fit(rows)
    return UrlModel([round(float(w), 6) for w in model.coefficients], float(model.intercept))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of its length, text and verdict; null if none does.

    Rules are looked up by host in a map, so the cost follows the labels of the
    host and not the number of rules.
    """
    by_host: dict[str, list[dict]] = {}
    for rule_host, start, verdict in rules:
        by_host.setdefault(rule_host, []).append({"size": len(rule_host + start), "rule": rule_host + start, "verdict": verdict, "start": start})
    known = F.from_json(F.lit(json.dumps(by_host)), "map<string,array<struct<size:int,rule:string,verdict:string,start:string>>>")
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.flatten(F.transform(hosts, lambda h: F.filter(F.coalesce(F.try_element_at(known, h), F.from_json(F.lit("[]"), "array<struct<size:int,rule:string,verdict:string,start:string>>")), lambda r: F.startswith(path, r["start"]))))
    return F.array_max(fitting)


def judge_urls(pages: DataFrame, model: UrlModel, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Host, path, rule, verdict and score of every row of ``pages`` (``page_id``, ``url``)."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.select("*", longest_rule(F.col("host"), F.col("path"), rules).alias("r"), model.score(url_slots(F.col("host"), F.col("path"))).alias("score"))
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", learned).alias("verdict"), "score")


def labelled_urls(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(LABELLED_URLS), "url string, label int")
