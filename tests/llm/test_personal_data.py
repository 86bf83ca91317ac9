"""Personal data: base spans against the plain patterns, and what weak supervision adds.  All addresses and numbers are made up."""

import random
import re
import time

from ledgerlens.llm.personal_data import base_spans, proposals, fit_personal_data, luhn, masked, personal_data
from pyspark.sql import functions as F

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                out.append((m.start(), rank, kind, m.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(out)]


def test_base_spans_equal_the_patterns():
    chance = random.Random(1)
    parts = ["a", "Z", "@", "@", ".", ".", "-", " ", "é", "1", "22", "4111 1111 1111 1111", "+", "(", "_", "%", "b.c", "255", "0", "9"]
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 24)))
        assert base_spans(text)[0] == _plain(text), text


def test_supervision_adds_spans_and_keeps_base_ones(spark, odd_docs, no_docs):
    texts = ["mail ann@example.com or call +1 (212) 555-0143 now"] * 30 + ["call 212-555-0188 today"] * 10 + ["order no 123-456-7890/12"] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_personal_data(docs)
    found = {r.doc_id: r for r in docs.select("doc_id", personal_data(model, F.col("text")).alias("s"), masked("text", personal_data(model, F.col("text"))).alias("t")).collect()}
    assert found[0].t == "mail <email> or call <phone> now" and all(s.base for s in found[0].s)
    assert found[30].t == "call <phone> today" and not found[30].s[0].base
    assert found[40].s == []
    assert {len(r.s) for r in odd_docs.select(personal_data(model, F.col("text")).alias("s")).collect()} == {0}
    assert no_docs.select(personal_data(fit_personal_data(no_docs), F.col("text"))).count() == 0


def test_long_numbers_and_many_spans():
    assert base_spans("0" * 5_000 + "1.1.1.1")[0] == [("ip", 0, 5_007)]
    assert base_spans("9" * 5_000 + ".1.1.1")[0] == []
    text = "call 212 555 0100 or +1 212 555 0100, " * 25_000
    began = time.process_time()
    base, mistyped = base_spans(text)
    more = proposals(text, base, mistyped)
    assert len(base) == len(more) == 25_000
    assert time.process_time() - began < 5


def test_proposals_touch_neither_base_spans_nor_each_other():
    chance = random.Random(12)
    pieces = ["212 555 0100", "+1 212 555 0100", "a@b.org", "a [at] b.org", "1.2.3.4", "4111 1111 1111 1112", " ", "-", "x"]
    for _ in range(300):
        text = "".join(chance.choices(pieces, k=12))
        base, mistyped = base_spans(text)
        kept = proposals(text, base, mistyped)
        spans = sorted(s[1:] for s in kept)
        assert all(b <= c for (_, b), (c, _) in zip(spans, spans[1:]))
        assert all(b <= c or d <= a for a, b in spans for _, c, d in base)
