"""Spark jobs agree with the DuckDB statements in ledgerlens.reference_sql."""

import datetime as dt
import math
import os

import duckdb
import pytest

from ledgerlens import jobs
from ledgerlens.reference_sql import ALL

TABLES = ["report_records", "manifest_entries", "target_specs", "keyword_vectors", "passage_vectors", "model_replies"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ALL))
def test_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = getattr(jobs, name)(spark, root).collect()
    want = _duck(root, ALL[name])
    assert len(got) > 0
    assert _rows(got) == _rows(want)
