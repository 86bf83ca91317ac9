"""Benchmark passages: hits against a plain window comparison, blocks, and removal."""

import re

import numpy as np

from ledgerlens.llm.decontamination import find_passages, without_spans
from ledgerlens.llm.passage_index import PassageIndex

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def test_index_finds_every_occurrence():
    chance = np.random.default_rng(3)
    for _ in range(30):
        text = chance.integers(1, 5, chance.integers(1, 80))
        index = PassageIndex(text)
        size = int(chance.integers(1, 5))
        phrases = chance.integers(1, 6, (20, size))
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high):
            places = [i for i in range(len(text) - size + 1) if (text[i : i + size] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == places


def _expected(text, items):
    words = WORD.findall((text or "").lower())
    hit, found = set(), set()
    for item, body in items:
        own = WORD.findall((body or "").lower())
        k = min(10, len(own))
        windows = {tuple(own[i : i + k]) for i in range(len(own) - k + 1)} if own else set()
        for i in range(len(words) - k + 1):
            if tuple(words[i : i + k]) in windows:
                hit.update(range(i, i + k))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_hits_and_removal(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.select("doc_id", "text").collect()}
    items = [("i%d" % i, " ".join((texts[i] or "").split()[5:30])) for i in range(0, 20, 2)] + [("short", "ban kola-rito"), ("none", None), ("blank", " . ")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 200):  # one block, and one pass for each of several
        rows = find_passages(odd_docs, benchmark, "found", block_bytes).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.found.n_words, r.found.n_hit, r.found["items"]) == _expected(r.text, items), (r.doc_id, block_bytes)
    found = find_passages(odd_docs, benchmark)
    cleaned = found.select("doc_id", without_spans("text", "found.spans").alias("text"))
    left = {r.doc_id: r.text for r in cleaned.collect()}
    assert left[40] is None and left[41] == "" and len(left[0]) < len(texts[0])
    assert find_passages(no_docs, benchmark).count() == 0
    assert {r.found.n_hit for r in find_passages(odd_docs, benchmark.where("false")).collect()} == {0}
