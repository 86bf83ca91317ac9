"""Learned scorers: held-out accuracy on invented texts, odd rows, and missing training data."""

import random
import tracemalloc

import numpy as np
import pytest

from ledgerlens.llm import quality, toxicity
from ledgerlens.llm.labelled import SLICE_BYTES, frequent_codes, training_features
from ledgerlens.llm.terms import term_codes
from pyspark.sql import functions as F

NAMES = ("zorb", "quib", "flin")  # invented insults
GROUPS = ("norvans", "eltish")  # invented groups


@pytest.fixture(scope="module")
def labelled(spark):
    chance = random.Random(1)
    words = [a + b + c for a in "bdfg" for b in "aeiou" for c in "lmnr"]
    rows = []
    for i in range(900):
        text = chance.choices(words, k=chance.randint(20, 60))
        good, toxic = int(i % 4 != 0), int(i % 5 == 0)
        if toxic:
            text.insert(3, chance.choice(NAMES))
            text.insert(9, chance.choice(GROUPS))
        if not good:
            text = [w.upper() + "!!" for w in text] if i % 8 else [text[0]] * len(text)
        rows.append((i, " ".join(text), good, toxic))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()
    return frame.select("doc_id", "text"), frame.select("doc_id", "quality", "toxic"), {r[0]: r for r in rows}


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_held_out_accuracy(labelled, kind):
    docs, labels, rows = labelled
    if kind == "quality":
        score = quality.quality_score(quality.fit_quality(docs, labels), F.col("text"))
    else:
        score = toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels), F.col("text"))
    from ledgerlens.llm.labelled import fold

    held_out = docs.where(fold(F.col("doc_id")) == 0).select("doc_id", score.alias("s")).collect()
    # Repeated words have no insults left, so a toxic text of that sort can't be told.
    known = [r for r in held_out if kind == "quality" or len(set(rows[r.doc_id][1].split())) > 1]
    right = sum((r.s >= 0.5) == rows[r.doc_id][2 if kind == "quality" else 3] for r in known)
    assert len(known) > 100 and right >= 0.97 * len(known)


def test_odd_texts_and_no_labels(labelled, odd_docs, no_docs):
    docs, labels, _ = labelled
    for fit, score in ((quality.fit_quality, quality.quality_score), (toxicity.fit_toxicity, toxicity.toxicity_score)):
        model = fit(docs, labels, *({"quality"} if fit is quality.fit_quality else {"toxic"}))
        scores = {r.doc_id: r.s for r in odd_docs.select("doc_id", score(model, F.col("text")).alias("s")).collect()}
        assert len(scores) == 46 and all(0 <= s <= 1 for s in scores.values())
        assert scores[40] == scores[41] == scores[42] and scores[0] == scores[44]
        assert no_docs.select(score(model, F.col("text"))).count() == 0
        untrained = fit(docs, labels.where("false"))
        assert {r[0] for r in odd_docs.select(score(untrained, F.col("text"))).collect()} == {0.5}


def test_training_features_of_a_large_batch_are_made_in_parts(spark):
    most = 2 * SLICE_BYTES

    def bounded(texts):
        if texts.nbytes > most:
            raise ValueError("too much text at once")
        return term_codes(texts)

    docs = spark.range(0, 60, 1, 1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 15000) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    rows, found = training_features(docs, labels, "quality", bounded, 1000)
    assert len(rows) == len(found) > 40 and len({row.tobytes() for row in rows}) == len(rows) and all(len(row) == 1 for row in rows)


def test_counting_codes_takes_less_memory_than_the_codes():
    chance = np.random.default_rng(4)
    common = chance.integers(0, 1 << 64, 3_000, np.uint64)
    rows = [np.unique(np.concatenate([chance.choice(common, 500), chance.integers(0, 1 << 64, 500, np.uint64)])) for _ in range(2_000)]
    tracemalloc.start()
    found = frequent_codes(rows, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == sorted(common.tolist())
    assert peak < sum(row.nbytes for row in rows)
