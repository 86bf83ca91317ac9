"""Extraction targets as data: name, keywords, semantic threshold and prompts.

The target table is configuration: a handful of rows that does not grow with
the corpus.  It is collected once (with a size check) and enters plans as
literals or as a broadcast side, never as a shuffled table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


DEFAULT_FEATURES = ("REVENUE", "LOSS", "INDUSTRY")


@dataclass(frozen=True)
class Target:
    feature: str
    threshold: float
    keywords: tuple[str, ...]
    system_prompt: str
    user_prompt: str


def load_targets(target_specs: DataFrame, features: Sequence[str] | None = None) -> list[Target]:
    """Targets in table order (by name), or in the order of ``features``.

    A requested feature missing from the table is an error, not an empty result.
    """
    rows = target_specs.select("feature", "threshold", "keywords", "system_prompt", "user_prompt").collect()
    by_name = {
        r["feature"]: Target(
            r["feature"], float(r["threshold"]), tuple(r["keywords"] or ()), r["system_prompt"], r["user_prompt"]
        )
        for r in rows
    }
    if features is None:
        return [by_name[k] for k in sorted(by_name)]
    missing = [f for f in features if f not in by_name]
    if missing:
        raise KeyError(f"unknown targets: {missing}")
    return [by_name[f] for f in features]


def feature_names(targets: Sequence[Target]) -> Column:
    return F.array(*[F.lit(t.feature) for t in targets]) if targets else F.array().cast("array<string>")


def keyword_sets(targets: Sequence[Target]) -> Column:
    """``array<struct<feature, keywords>>`` of every target that has keywords.

    Each keyword list is one array literal, so that long lists don't slow planning.
    """
    lists = [(t.feature, sorted({k for k in t.keywords if k is not None})) for t in targets]
    sets = [F.struct(F.lit(name).alias("feature"), F.lit(np.array(keywords)).alias("keywords")) for name, keywords in lists if keywords]
    return F.array(*sets) if sets else F.array().cast("array<struct<feature:string,keywords:array<string>>>")


def keywords_frame(spark: SparkSession, targets: Sequence[Target]) -> DataFrame:
    """Distinct ``(feature, keyword)`` pairs; a repeated keyword counts once."""
    rows = sorted({(t.feature, k) for t in targets for k in t.keywords})
    return spark.createDataFrame(rows, "feature string, keyword string")


def _prompts(feature: str, wanted: str, rules: Sequence[str]) -> tuple[str, str]:
    """System and user prompt of a built-in target; the reply format is the one that the reply parser reads."""
    name = feature.lower()
    system = "\n".join(
        [
            f"You read one passage of a company's annual report for fiscal {{year}} and look for {wanted}.",
            "Use the passage only. Don't guess and don't calculate.",
            *(f"- {rule}" for rule in rules),
            f'Answer with one JSON object: {{"{name} analysis": what the passage says about it, in a sentence or two, '
            f'"{name} value": the value, or "Not found"}}.',
        ]
    )
    return system, "{feature} in fiscal {year}, passage:\n\n{content}"


_MONEY_RULES = (
    "Give the figure for the whole company and fiscal year {year}, not for a segment, a quarter or another year.",
    "Keep the currency sign and the unit (thousand, million, billion) as written or as the table states.",
)

#: Targets for a first run without a target table.
BUILT_IN_TARGETS = (
    Target(
        "REVENUE", 0.5,
        ("total revenue", "total revenues", "net revenue", "net revenues", "total net sales", "revenues", "revenue", "net sales", "total sales"),
        *_prompts("REVENUE", "its total revenue", (*_MONEY_RULES, "Deferred revenue and cost of revenue are something else.")),
    ),
    Target(
        "LOSS", 0.4,
        ("total losses", "total loss", "net losses", "net loss", "total net losses", "net income (loss)", "loss", "losses"),
        *_prompts("LOSS", "its net loss", (*_MONEY_RULES, "A net income above zero is no loss. Neither are losses carried forward for tax.")),
    ),
    Target(
        "INDUSTRY", 0.2,
        ("industry", "sector", "line business", "business category", "SIC", "NAICS", "business activity"),
        *_prompts("INDUSTRY", "the industry it works in", ("Name the industry in one to four words.", "Customers, suppliers and competitors may work in other industries; leave those out.")),
    ),
)
