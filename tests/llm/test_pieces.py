"""Piece segmentation: N best against all paths of short texts, and exact decoding."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm.pieces import UNITS_HELD, PieceModel, decode_pieces, encode_pieces, encoded_slices

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _all_paths(edges, place):
    if place == 0:
        return [(0.0, [])]
    return [(score + s, ids + list(i)) for start, _, i, s in edges[place] for score, ids in _all_paths(edges, start)]


def test_n_best_equals_all_paths():
    model, chance, compared = PieceModel(PATH), random.Random(3), 0
    parts = ["a", "th", "the ", "  ", " ", "é", "ing", "zzz", "1", "\n", "😀"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 6))) for _ in range(600)]
    for text, row in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        if not text or "\n" in text or "😀" in text or len(text) > 14:
            continue
        unit = (" " + text).encode()
        paths = sorted(_all_paths(model.lattice(unit)[0], len(unit)), key=lambda p: -p[0])
        scores = {tuple(ids): score for score, ids in paths}
        seen = {tuple(row["ids"]): row["score"]}
        for other in row["others"]:
            ids = list(row["ids"])
            for edit in reversed(other["edits"]):
                ids[edit["start"] : edit["stop"]] = edit["ids"]
            seen[tuple(ids)] = other["score"]
        assert len(seen) == min(4, len(paths))
        assert np.allclose(list(seen.values()), [s for s, _ in paths[:4]], rtol=1e-12, atol=1e-3)
        assert all(abs(scores[ids] - score) < 1e-3 for ids, score in seen.items())
        compared += 1
    assert compared > 200


def test_texts_come_back(spark, odd_docs, no_docs):
    strange = spark.createDataFrame([(100, "▁x  y\r\n梦😀\x00"), (101, "x" * 3000), (102, " " * 50)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(strange)
    coded = docs.select("text", encode_pieces(PATH, F.col("text")).alias("e")).select("text", "e.ids", decode_pieces(PATH, F.col("e.ids")).alias("back"))
    for r in coded.collect():
        assert r.back == (r.text or "") and bool(r.ids) == bool(r.text)
    assert no_docs.select(encode_pieces(PATH, F.col("text"))).count() == 0


def test_one_worker_encodes_and_decodes(spark, odd_docs, no_docs, capsys):
    rows = corpus_pipeline.encode_texts(spark, odd_docs, "")
    rows.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    apart = odd_docs.select("doc_id", encode_pieces(PATH, F.col("text")).alias("e")).select("doc_id", "e.*", decode_pieces(PATH, F.col("e.ids")).alias("text"))
    assert rows.schema == apart.schema
    assert sorted(rows.collect(), key=lambda r: r.doc_id) == sorted(apart.collect(), key=lambda r: r.doc_id)
    assert corpus_pipeline.encode_texts(spark, no_docs, "").count() == 0


def test_memory_doesnt_grow_with_the_texts():
    model, chance = PieceModel(PATH), random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join("".join(chance.choices(letters, k=12)) for _ in range(4)) for _ in range(2_000)]
    rows = model.encode(pa.array(texts)).to_pylist()
    assert sum(map(len, model.lattices)) == model.held <= UNITS_HELD
    assert rows[:50] == PieceModel(PATH).encode(pa.array(texts[:50])).to_pylist()


def test_encodings_are_passed_on_by_slice():
    texts = pa.array(["some words to encode " * 100] * 1_200 + [None])
    parts = list(encoded_slices(PATH, iter([texts, texts[:0]]), 4))
    assert len(parts) == 3 and sum(map(len, parts)) == len(texts)
    assert pa.concat_arrays(parts).to_pylist() == PieceModel(PATH).encode(texts).to_pylist()


def test_long_text_without_spaces():
    model, chance = PieceModel(PATH), random.Random(5)
    text = "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=60_000)) + "x" * 20_000 + "ab" * 10_000
    row = model.encode(pa.array([text])).to_pylist()[0]
    assert model.decode(pa.array([row["ids"]])).to_pylist() == [text]
    data, best = (" " + text).encode(), [0.0]
    for stop in range(1, len(data) + 1):
        found = ((start, model.pieces.get(data[start:stop])) for start in range(max(0, stop - model.longest), stop))
        best.append(max(best[start] + piece[1] for start, piece in found if piece))
    assert np.isclose(row["score"], best[-1], rtol=1e-12)
    assert len(row["others"]) == 3 and all(o["score"] <= row["score"] + 1e-3 for o in row["others"])
