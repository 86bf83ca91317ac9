"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

import random

import corpus_pipeline
from ledgerlens.llm import near_duplicates
from ledgerlens.llm.near_duplicates import near_duplicate_components


def _shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {i: _shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_groups_equal_all_pairs(spark):
    chance = random.Random(2)
    words = ["w%d" % i for i in range(400)]
    rows = []
    for _ in range(12):
        base = chance.choices(words, k=chance.randint(80, 300))
        for _ in range(chance.randint(1, 7)):
            edited = list(base)
            for _ in range(chance.choice((0, 0, 1, 2, 12))):
                edited[chance.randrange(len(edited))] = "new%d" % chance.randrange(10**6)
            rows.append(" ".join(edited).replace(" ", chance.choice((" ", "  ", "\n"))))
    rows += [None, "", "a b", "A  b", "a b c", " \t"]
    chance.shuffle(rows)
    rows = list(enumerate(rows, 10))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_components(docs).collect()}
    assert got == _expected(rows)


def test_large_family_equals_all_pairs(spark):
    chance = random.Random(7)
    base = ["w%d" % i for i in range(150)]
    rows = []
    for i in range(160):  # most copies are edited too much to link with the base; some of them share edits
        edited = list(base)
        for place in chance.sample(range(0, 150, 6), chance.choice((1, 2, 3, 3, 4, 5))):
            edited[place] = "new%d" % chance.choice((place, chance.randrange(10**6)))
        rows.append((i, " ".join(edited)))
    expected = _expected(rows)
    assert 5 < len({root for _, root, _ in expected.values()}) < 155
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected


def test_a_family_without_links_takes_few_rounds(spark, monkeypatch):
    rounds = []
    stored = near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: (rounds.append(1) if name == "leaders" else None, stored(df, name))[1])
    base = ["w%d" % i for i in range(150)]
    rows = []
    for i in range(150):  # any two share 120 to 130 of about 170 shingles, and every edit is another text's as well
        edited = list(base)
        for place in (10 + i % 5 * 6, 60 + i // 5 % 5 * 6, 110 + i // 25 * 6):
            edited[place] = "new%d" % (i % 75)
        rows.append((i, " ".join(edited)))
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _expected(rows)
    assert 2 <= len(rounds) <= 4


def test_pairs_of_a_family_are_made_once(spark, monkeypatch):
    made = []
    leader_pairs = near_duplicates.leader_pairs

    def counted(*args):
        pairs = leader_pairs(*args)
        made.append((pairs.count(), pairs.distinct().count()))
        return pairs

    monkeypatch.setattr(near_duplicates, "leader_pairs", counted)
    base = ["w%d" % i for i in range(150)]
    rows = []
    for i in range(60):  # any two share most of their keys, and about 84 percent of their shingles
        edited = list(base)
        for place in (10 + i % 5 * 6, 60 + i // 5 % 5 * 6):
            edited[place] = "new%d" % (i % 30)
        rows.append((i, " ".join(edited)))
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _expected(rows)
    later = made[1:]
    assert sum(distinct for _, distinct in later) > 100
    assert all(rows <= 2 * distinct for rows, distinct in later)  # twice if both lead


def test_odd_rows(spark, odd_docs, no_docs):
    got = {r.doc_id: r for r in near_duplicate_components(odd_docs).collect()}
    assert len(got) == 46 and got[44].component_id == got[45].component_id == 0 and not got[45].kept
    assert all(got[i].n_shingles == 0 and got[i].kept for i in (40, 41, 42))
    assert near_duplicate_components(no_docs).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicate_components(unnamed).collect()) == [(0, True), (0, True), (3, True)]


def test_pipeline_drops_copies_from_80_percent(spark):
    words = ["w%d" % i for i in range(204)]  # 200 shingles
    for edits, kept in ((4, {1}), (5, {1, 2})):  # 180 of 220 shingles shared, then 175 of 225
        copy = ["new%d" % i if i % 40 == 20 and i < 40 * edits else w for i, w in enumerate(words)]
        docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
        assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == kept
