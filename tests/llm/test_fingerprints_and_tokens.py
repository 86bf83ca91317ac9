"""Fingerprints recover what differs; token files give every id back."""

import os
import random
import zlib

import numpy as np
import pytest

from ledgerlens.llm import fingerprints as fp
from ledgerlens.llm.id_coder import decode_ids, encode_ids
from ledgerlens.llm.key_order import with_next
from ledgerlens.llm.token_files import TextEncoder, read_token_files, splits_at_words, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_differences_are_recovered():
    chance = random.Random(6)
    for _ in range(200):
        a = "\n".join("p%d" % chance.randrange(60) for _ in range(chance.randrange(60)))
        b = "\n".join("p%d" % chance.randrange(60) for _ in range(chance.randrange(60)))
        x, y = set(fp.passage_digests(a)), set(fp.passage_digests(b))
        own, other = fp.differing(fp.sketch_text(a), fp.sketch_text(b))
        assert (set(own), set(other)) == (x - y, y - x)
        near = fp.likeness(fp.read(fp.written(fp.sketch_text(a))), fp.sketch_text(b))
        assert near == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0)


def test_every_row_sees_the_next(spark, odd_docs, no_docs):
    docs = odd_docs.select("doc_id", "text").selectExpr("doc_id * 7 AS doc_id", "coalesce(text, '') AS text")
    texts = [r.text for r in sorted(docs.collect())]
    got = sorted(with_next(docs.repartition(5), "doc_id", {"text": "later"}).collect())
    assert [r.text for r in got] == texts and [r.later for r in got] == texts[1:] + texts[:1]
    assert with_next(no_docs, "doc_id", {"text": "later"}).count() == 0


def test_large_ids_keep_their_order(spark, tmp_path):
    first = (1 << 53) + 1
    rows = [(first + i, f"text {i}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert [r.later for r in sorted(with_next(docs, "doc_id", {"text": "later"}).collect())] == [t for _, t in rows[1:] + rows[:1]]
    found = read_token_files(spark, write_token_files(docs, TOKENIZER, str(tmp_path / "ids"))).orderBy("start").collect()
    assert [r.doc_id for r in found] == [i for i, _ in rows]


def test_blocks_come_back_and_notice_damage():
    chance = np.random.default_rng(1)
    for n, most in ((0, 5), (1, 1), (5, 70_000), (2048, 3), (5000, 50_257)):
        ids = chance.integers(0, most, n).astype(np.uint32)
        assert (decode_ids(encode_ids(ids)) == ids).all()
    damaged = bytearray(encode_ids(np.arange(100, dtype=np.uint32))[0])
    damaged[20] ^= 1
    with pytest.raises(ValueError):
        decode_ids([bytes(damaged)])


def test_damage_in_any_block_is_noticed():
    blocks = encode_ids(np.arange(3000, dtype=np.uint32) % 700)
    for i, block in enumerate(blocks):
        for place in (4, len(block) - 1):  # bytes damaged on purpose
            damaged = bytearray(block)
            damaged[place] ^= 1
            if i or place > 4:
                with pytest.raises(ValueError):
                    decode_ids([*blocks[:i], bytes(damaged), *blocks[i + 1 :]])


def test_repeated_words_are_encoded_once_and_give_the_ids_of_the_whole_text(monkeypatch):
    from tokenizers import Tokenizer

    plain, chance = Tokenizer.from_file(TOKENIZER), random.Random(3)
    pieces = ["a", "It's", "don't", "12", "é", "漢字", "'", "<|endoftext|>", "<|endof", " ", " ", " ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\u3000", "...", "👍", "\u0301"]
    texts = ["".join(chance.choices(pieces, k=chance.randrange(40))) for _ in range(3000)]
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    for most_held in (50, 4_000_000):
        encoder = TextEncoder(TOKENIZER, most_held)
        assert [ids.tolist() for i in range(0, 3000, 100) for ids in encoder.encode(texts[i : i + 100])] == expected
    sent = []

    class Counting:
        def encode_batch_fast(self, words, **options):
            sent.extend(words)
            return plain.encode_batch_fast(words, **options)

    monkeypatch.setattr(encoder, "tokenizer", Counting())
    encoder.encode(["some new words and some new words and"] * 3)
    encoder.encode(["and some new words"])
    assert len(sent) == len(set(sent)) <= 6


def test_only_tokenizers_that_treat_words_alone_are_given_words():
    import json

    with open(TOKENIZER) as file:
        settings = json.load(file)
    assert splits_at_words(settings)
    for change in ({"normalizer": {"type": "Strip"}}, {"pre_tokenizer": None}, {"truncation": {"max_length": 5}}, {"added_tokens": [{**settings["added_tokens"][0], "content": "a b"}]}):
        assert not splits_at_words(settings | change)


def test_token_files(spark, odd_docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    special = spark.createDataFrame([(99, "one<|endoftext|>two")], "doc_id long, text string")
    docs = odd_docs.where("doc_id != 43").select("doc_id", "text").union(special).repartition(3)
    rows = {r.doc_id: r for r in read_token_files(spark, write_token_files(docs, TOKENIZER, str(tmp_path / "ids"))).collect()}
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    for r in sorted(docs.collect()):
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        got = rows.pop(r.doc_id)
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not rows
    assert read_token_files(spark, write_token_files(no_docs, TOKENIZER, str(tmp_path / "none"))).count() == 0
