"""The keyword gate with long, empty and odd keyword lists, against a plain Python version."""

from ledgerlens.operators.lexical import default_stop_words, lexical_candidates
from ledgerlens.targets import Target

PASSAGES = {
    1: ["Net revenue rose in the third quarter", "It's a net loss for the whole group", "too short"],
    2: ["Nothing of interest stands in this passage", "Nor does this second long passage help"],
    3: [None],
}


def _terms(line):
    words = [w for w in line.lower().replace("'", " ").split() if len(w) > 1 and w not in default_stop_words()]
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def test_candidates_equal_plain_version(spark):
    many = tuple(f"filler{i} word" for i in range(2000))
    targets = [
        Target("A", 0.5, ("net revenue", "net revenue", None), "", ""),
        Target("B", 0.5, (*many, "loss", "it's"), "", ""),
        Target("C", 0.5, (), "", ""),
        Target("D", 0.5, ("interest", "net loss"), "", ""),
    ]
    rows = [(i, None if lines == [None] else "\n".join(lines)) for i, lines in PASSAGES.items()]
    records = spark.createDataFrame(rows, "rec_id long, section_1 string")
    got = sorted((r.rec_id, r.line_idx, r.feature, r.is_fallback) for r in lexical_candidates(records, targets).collect())
    expected = []
    for i, lines in PASSAGES.items():
        long = {n: _terms(line) for n, line in enumerate(lines) if line and len(line.split()) > 5}
        for target in targets:
            hits = [n for n, terms in long.items() if terms & set(target.keywords)]
            expected += [(i, n, target.feature, not hits) for n in hits or long]
    assert got == sorted(expected)


def test_target_without_keywords_falls_back(spark):
    records = spark.createDataFrame([(1, PASSAGES[1][0])], "rec_id long, section_1 string")
    assert lexical_candidates(records, [Target("C", 0.5, (), "", "")]).count() == 1
