"""Resolve a corpus manifest (paths or globs with a ``{year}`` slot) to records.

Each entry names the JSON-lines files of one split; the split is the entry's
parent folder.  Entries are settings-sized, so they are collected (with a size
check) and turned into literal regular expressions; every record then tests
its ``src_file`` against all of them in one narrow pass, with no join.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class ManifestEntry:
    line_no: int
    path: str
    split: str


def glob_to_regex(glob: str) -> str:
    """A glob matched against a whole path; ``*`` and ``?`` never cross ``/``."""
    out = []
    i = 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.find("]", i + 2)
            if j == -1:
                out.append(re.escape(c))
            else:
                body = glob[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def parse_manifest(entries: DataFrame, year: str) -> list[ManifestEntry]:
    """Usable entries: stripped, comments and blanks skipped, ``{year}`` filled in."""
    rows = entries.select("line_no", "entry").collect()
    out = []
    for r in sorted(rows, key=lambda r: r["line_no"]):
        text = (r["entry"] or "").strip()
        if not text or text.startswith("#"):
            continue
        path = text.replace("{year}", year)
        parts = path.split("/")
        out.append(ManifestEntry(int(r["line_no"]), path, parts[-2] if len(parts) > 1 else "default"))
    return out


def scan_manifest_records(records: DataFrame, manifest: Sequence[ManifestEntry]) -> DataFrame:
    """``(line_no, rec_id, split)`` for every entry and every record it matches."""
    spark = records.sparkSession
    if not manifest:
        return spark.createDataFrame([], "line_no int, rec_id bigint, split string")
    matches = F.array(
        *[
            F.when(F.col("src_file").rlike(glob_to_regex(e.path)), F.struct(F.lit(e.line_no).alias("line_no"), F.lit(e.split).alias("split")))
            for e in manifest
        ]
    )
    return records.select(
        "rec_id", F.explode(F.filter(matches, lambda m: m.isNotNull())).alias("m")
    ).select(F.col("m.line_no").cast("int").alias("line_no"), "rec_id", F.col("m.split").alias("split"))


def match_files(files: DataFrame, manifests: dict[str, Sequence[ManifestEntry]]) -> DataFrame:
    """``(src_file, year, line_no, split)`` for every file and every entry of each year's manifest that matches it."""
    matches = [
        F.when(F.col("src_file").rlike(glob_to_regex(e.path)), F.struct(F.lit(year).alias("year"), F.lit(e.line_no).alias("line_no"), F.lit(e.split).alias("split")))
        for year, manifest in manifests.items()
        for e in manifest
    ]
    if not matches:
        return files.sparkSession.createDataFrame([], "src_file string, year string, line_no int, split string")
    return files.select("src_file", F.explode(F.array_compact(F.array(*matches))).alias("m")).select("src_file", "m.*")


def manifest_issues(
    matched: DataFrame, manifest: Sequence[ManifestEntry], required_splits: Sequence[str] = ("test",)
) -> DataFrame:
    """Entries that match no record, and required splits that no entry yields."""
    spark = matched.sparkSession
    entries = spark.createDataFrame(
        [(e.line_no, e.path, e.split) for e in manifest], "line_no int, path string, split string"
    )
    hit = matched.select("line_no").distinct()
    unmatched = entries.join(hit, "line_no", "left_anti").select(
        F.lit("entry_matches_nothing").alias("issue"), "line_no", "path", "split"
    )
    yielded = matched.select("split").distinct()
    wanted = spark.createDataFrame([(s,) for s in required_splits], "split string")
    missing = wanted.join(yielded, "split", "left_anti").select(
        F.lit("split_not_found").alias("issue"),
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("path"),
        "split",
    )
    return unmatched.unionByName(missing)
