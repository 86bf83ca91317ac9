import random
import re
from collections import Counter, defaultdict

from ledgerlens.llm import collocations


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, least, most):
    """The same phrases by counting every phrase of every text in a dictionary."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    phrases = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, words[i : i + n]) for (lang, words), a in phrases.items() for n in range(2, len(words)) for i in range(len(words) - n + 1) if a >= counts[lang, words[i : i + n]]}
    ranked = defaultdict(list)
    for (lang, words), a in phrases.items():
        if (lang, words) not in inside:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, cut = min((1000 * a * totals[lang] // (first * rest), k) for k, (first, rest) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), *parts[cut]))
    return {(lang, i, p.decode(), -a, first, rest, totals[lang], -s) for lang, found in ranked.items() for i, (s, a, p, first, rest) in enumerate(sorted(found)[:most], 1)}


def made_up_texts():
    chance = random.Random(8)
    words = ["New", "york", "of", "the", "CITY", "état", "a", "x", "-", " ", "w" * 60, "w" * 61]
    texts = ["".join(chance.choice(words) + chance.choice([" ", "  ", "\t", ". ", "\n", " "]) for _ in range(chance.randint(0, 90))) for _ in range(120)]
    return [(t, chance.choice(["en", "en", "fr", None, "und"])) for t in texts] + [(None, "en"), ("", None), ("a a a a a a", "en")] * 3


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n long, words int")
    found = {tuple(r) for r in collocations.collocations(docs, least=5, most=40).collect()}
    assert found == plain_collocations(rows, 5, 40)
    in_pieces = collocations.collocations(docs, least=5, most=40, most_held=50)
    assert {tuple(r) for r in in_pieces.collect()} == found


def test_a_full_filter_only_costs_time(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert {tuple(r) for r in collocations.collocations(docs, least=5, filter_bits=13).collect()} == plain_collocations(rows, 5, 2_000)


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    big = 3_000_000_000_001
    counts = [("en", [], 40 * big), ("en", ["a"], 5 * big), ("en", ["b"], 3 * big), ("en", ["a", "b"], 2 * big)]
    frame = spark.createDataFrame(counts, "lang string, words array<string>, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: frame)
    row = collocations.collocations(spark.createDataFrame([("", "en")], "text string, lang string")).first()
    assert row["score"] == 1000 * 2 * big * 40 * big // (5 * big * 3 * big)


def test_odd_and_empty_tables(odd_docs, no_docs):
    found = collocations.collocations(odd_docs, least=20).collect()
    assert {tuple(r) for r in found} == plain_collocations([(r["text"], r["lang"]) for r in odd_docs.collect()], 20, 2_000)
    assert collocations.collocations(no_docs).collect() == []
