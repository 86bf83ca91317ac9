"""Near-duplicate filings against brute-force Jaccard on filings built here.

The filing names and passage texts are made up for the test.
"""

from itertools import combinations

from ledgerlens.operators.duplicates import near_duplicate_filings

BASE = [f"passage {i} of the annual report describes operations in some detail" for i in range(10)]
OTHER = [f"an unrelated passage number {i} about a different company entirely" for i in range(10)]

FILINGS = {
    "100_2018.htm": BASE,
    "101_2018.htm": BASE,
    "102_2018.htm": list(reversed(BASE)) + BASE[:2],
    "103_2018.htm": BASE[:9] + ["a replacement passage that only this filing has in it"],
    "200_2018.htm": OTHER,
    "201_2018.htm": OTHER[:9],
    "300_2018.htm": ["a single long passage standing alone in its filing"],
    "301_2018.htm": ["a single long passage standing alone in its filing"],
    "400_2018.htm": BASE[:5] + OTHER[:5],
}


def _brute(threshold):
    sets = {f: set(c) for f, c in FILINGS.items()}
    out = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_equal_brute_force(spark):
    rows = [(f, c) for f, cs in FILINGS.items() for c in cs]
    df = spark.createDataFrame(rows, "filename string, content string")
    got = {(r["filename_a"], r["filename_b"]): r["jaccard"] for r in near_duplicate_filings(df).collect()}
    want = _brute(0.8)
    assert set(got) == set(want)
    for k, j in want.items():
        assert abs(got[k] - j) < 1e-12
