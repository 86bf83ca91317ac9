import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import change_files as cf


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    cf.write_table(spark.range(1_000).select((F.col("id") % 100).alias("g"), F.col("id").alias("v")), path, ["g"])
    return path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def layers(spark, path):
    return cf._current(spark, path)[1]["layers"]


def test_merges_equal_a_plain_dictionary_and_write_what_they_change(spark, table):
    stored = {g: [g + 100 * i for i in range(10)] for g in range(100)}
    for turn, (groups, new) in enumerate([([3], {3: [1, 2]}), ([3, 4], {4: [7]}), ([200, None], {200: [5], None: [6]}), ([3], {3: [9]}), ([None], {})]):
        fresh = spark.createDataFrame([(g, v) for g, vs in new.items() for v in vs], "g long, v long")
        cf.replace_groups(spark, table, fresh, spark.createDataFrame([(g,) for g in groups * 2], "g long"))
        stored = {g: v for g, v in stored.items() if g not in groups} | new
        assert rows(cf.read_table(spark, table).fillna(-1, "g")) == sorted((-1 if g is None else g, v) for g, vs in stored.items() for v in vs)
        assert len(layers(spark, table)) == turn + 2
        assert layers(spark, table)[-1]["rows"] == len(groups) + fresh.count()


def test_readers_keep_their_version_and_never_see_half_a_merge(spark, table, monkeypatch):
    before = cf.read_table(spark, table)
    everything = rows(before)
    one = spark.createDataFrame([(1, 1)], "g long, v long")
    monkeypatch.setattr(cf, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        cf.replace_groups(spark, table, one, one)
    monkeypatch.undo()
    assert rows(cf.read_table(spark, table)) == everything
    cf.replace_groups(spark, table, one, one)
    assert rows(before) == everything and len(rows(cf.read_table(spark, table))) == 991


def test_large_changes_are_put_together(spark, table):
    half = spark.range(60).select(F.col("id").alias("g"), F.lit(0).cast("long").alias("v"))
    cf.replace_groups(spark, table, half.crossJoin(spark.range(10).select()), half)
    assert len(layers(spark, table)) == 1
    assert cf.read_table(spark, table).groupBy("v").count().where("v = 0").first()["count"] == 600


def test_a_second_writer_fails(spark, table):
    number, version = cf._current(spark, table)
    with pytest.raises(Exception, match="(?i)exists"):
        cf._publish(spark, table, number, version | {"layers": []})
    assert cf.read_table(spark, table).count() == 1_000
    with pytest.raises(FileNotFoundError):
        cf.read_table(spark, table + "-none")
