import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.llm import resampling


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_resample(docs, target, percent, least, seed, buckets):
    """The same draw with one dictionary and one sort."""
    count = lambda texts: Counter(zlib.crc32(w.encode()) % buckets for t in texts for w in words(t))
    held, goal = count(t for _, t in docs), count(target)
    n, m = sum(held.values()), sum(goal.values())
    gain = {b: math.floor(1000 * math.log((goal[b] + 1) * (n + buckets) / ((held[b] + 1) * (m + buckets)))) for b in range(buckets)}
    rows = []
    for doc_id, text in docs:
        found = words(text)
        weight = sum(gain[zlib.crc32(w.encode()) % buckets] for w in found)
        share = (int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append((doc_id, len(found), weight, None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log(share)))))
    open_rows = sorted((r for r in rows if r[1] >= least and r[3] is not None), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(open_rows[: len(open_rows) * percent // 100], 1)}
    return sorted(((*r, rank.get(r[0])) for r in rows), key=str)


def test_draw_equals_a_plain_sort(spark):
    chance = random.Random(6)
    pool = ["Tax", "ÉTÉ", "naïve", "a1", "x_y", "日本", "b" * 70, "c" * 48, "d" * 49, "the", "of"]
    docs = [(i, " ".join(chance.choices(pool, k=chance.randint(0, 60)))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "..."), (None, "the of " * 20)]
    target = ["tax of the état", None, "été naïve 日本"]
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, score string, rank int")
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 30, 10, 7, 100)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_resample(docs, target, 30, 10, 7, 100)


def test_nth_key_with_ties_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    chance = random.Random(1)
    rows = [(chance.randint(0, 60), chance.randint(0, 4)) for _ in range(150)]
    frame = spark.createDataFrame(rows, "doc_id long, score long").cache()
    order = sorted((-s, i) for i, s in rows)
    for n in (1, 2, 75, 149, 150):
        assert resampling.nth_key(frame, n) == (-order[n - 1][0], order[n - 1][1])
    assert resampling.nth_key(frame, 151) is None and resampling.nth_key(frame, 0) is None


def test_odd_and_empty_tables(odd_docs, no_docs):
    repeated = odd_docs.unionByName(odd_docs.where("doc_id < 20"))
    found = resampling.resample(repeated, odd_docs.where("doc_id = 3"), percent=50)
    n = repeated.where(F.size(F.split("text", " ")) >= 20).count()
    assert found.count() == repeated.count()
    assert sorted(r["rank"] for r in found.where("rank IS NOT NULL").collect()) == list(range(1, n // 2 + 1))
    assert resampling.resample(no_docs, no_docs).collect() == []
