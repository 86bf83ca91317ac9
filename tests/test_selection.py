"""Selecting a year's filings: the last of equal names stays, and a limit keeps the first in source order."""

from ledgerlens.sources.records import select_filings_for_year


def test_limit_keeps_the_first_survivors(spark):
    # Invented records: (rec_id, split, filename, year, file, line).
    rows = [
        (1, "test", "b_2018.htm", "2018", "f1", 1), (2, "test", "a_2018.htm", "2018", "f1", 2), (3, "test", None, "2018.0", "f1", 3),
        (4, "test", "c_2017.htm", "2017", "f1", 4), (5, "train", "d_2018.htm", "2018", "f0", 1), (6, "test", "b_2018.htm", None, "f2", 1), (7, "test", "e_2018.htm", "2018", "f2", 2),
    ]
    records = spark.createDataFrame(rows, "rec_id long, split string, filename string, year string, src_file string, src_line int").repartition(3)
    chosen = lambda **more: [(r.rec_id, r.source_pos) for r in select_filings_for_year(records, **more).orderBy("source_pos").collect()]
    assert chosen() == [(2, 1), (3, 2), (6, 3), (7, 4)]
    assert chosen(limit=3) == [(2, 1), (3, 2), (6, 3)]
    assert chosen(limit=0) == []
    assert chosen(year="2017", limit=5) == [(4, 1)]
