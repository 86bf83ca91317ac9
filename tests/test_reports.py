"""Written files: the returned rows are those of the file, and no single task holds them all."""

import csv

import pytest
from pyspark.sql import functions as F

from ledgerlens.sinks.csv import write_values_csv
from ledgerlens.sinks.reports import BAR, analysis_report_lines, values_report_lines, write_report


@pytest.fixture
def many_partitions(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_analysis_report_lines(spark, many_partitions, tmp_path):
    # Invented filings and analyses, some with line breaks inside or at the end.
    files = ["%d_2018.htm" % i for i in range(20)]
    infos = ["one line", "first\n\nthird", None, "ends with a break\n"]
    counts = spark.createDataFrame([(f, "REVENUE", len(infos)) for f in files], "filename string, feature string, n_chunks long")
    evidence = spark.createDataFrame(
        [(f, "REVENUE", "section_1_%d" % k, "%s_section_1_%d" % (f, k), info) for f in files for k, info in enumerate(infos)],
        "filename string, feature string, chunk_key string, full_key string, feature_info string",
    )
    expected = ["", f"{BAR}FINAL ANALYSIS:{BAR}"]
    for f in sorted(files):
        expected += [f"=== REVENUE Results for file {f}===", "Number of processed chunks: 4"]
        for k, info in enumerate(infos):
            expected += f"--{f}_section_1_{k}: {info or ''}".split("\n")
    path = tmp_path / "report.txt"
    got = write_report(analysis_report_lines(counts, evidence, ["REVENUE"]), str(path))
    assert path.read_bytes().decode() == "\n".join(expected)
    assert [tuple(r) for r in got.orderBy("line_no").collect()] == list(enumerate(expected, 1))
    assert got.select(F.spark_partition_id()).distinct().count() > 1


def test_values_csv_records(spark, many_partitions, tmp_path):
    # Invented values with everything that needs quotes.
    odd = ["1,5", 'a "b"', "two\r\nlines", " spaced ", "", None]
    grid = spark.createDataFrame(
        [("%d_2018.htm" % i, f, "2018", odd[i % 6]) for i in range(30) for f in ("LOSS", "REVENUE")],
        "filename string, feature string, year string, feature_value string",
    )
    path = tmp_path / "values.csv"
    got = write_values_csv(grid, ["REVENUE", "LOSS"], str(path))
    with open(path, newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert got.columns == header and [list(r) for r in got.collect()] == records and len(records) == 60
    assert got.select(F.spark_partition_id()).distinct().count() > 1


def test_values_report(spark, tmp_path):
    # Invented values: one empty, one with a line break.
    rows = [("2_2018.htm", "LOSS", "2018", "$5"), ("10_2018.htm", "LOSS", "2018", ""), ("2_2018.htm", "REVENUE", "2018", "a\nb"), ("2_2018.htm", "OTHER", "2018", "left out")]
    grid = spark.createDataFrame(rows, "filename string, feature string, year string, feature_value string")
    expected = [
        "", f"{BAR}FINAL VALUES:{BAR}", "=== REVENUE Results ===", "", "--File: 2_2018.htm has REVENUE in year 2018: a", "b",
        "=== LOSS Results ===", "", "--File: 10_2018.htm has LOSS in year 2018: ", "--File: 2_2018.htm has LOSS in year 2018: $5",
    ]
    path = tmp_path / "values.txt"
    got = write_report(values_report_lines(grid, ["REVENUE", "LOSS"]), str(path))
    assert path.read_text(encoding="utf-8") == "\n".join(expected)
    assert [tuple(r) for r in got.orderBy("line_no").collect()] == list(enumerate(expected, 1))
