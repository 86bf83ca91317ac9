"""Prompt building, unknown targets and resuming a stopped run, on rows built here.

The prompts, passages and replies are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ledgerlens.plans.requests import build_requests, resume_pending_requests
from ledgerlens.targets import Target

TARGETS = [
    Target("REVENUE", 0.5, ("revenue",), "Report {year} figures.", "Find {feature} for {year}:\n\n{content}"),
    Target("LOSS", 0.4, ("loss",), "Losses in {year}. Again {year}.", "{feature}/{year}: {content}"),
]
GATED = "rec_id long, filename string, chunk_key string, feature string, content string"


def test_prompts_fill_every_placeholder_and_cut_content(spark):
    long_text = "x" * 3999 + "\U0001F600" + "tail"
    rows = [(1, "1_2018.htm", "section_7_line_3", "REVENUE", long_text), (1, "1_2018.htm", "section_7_line_3", "LOSS", "short")]
    out = {r["feature"]: r for r in build_requests(spark.createDataFrame(rows, GATED), TARGETS, "2018").collect()}
    assert out["REVENUE"]["system_text"] == "Report 2018 figures."
    assert out["REVENUE"]["user_text"] == "Find REVENUE for 2018:\n\n" + "x" * 3999 + "\U0001F600"
    assert out["LOSS"]["system_text"] == "Losses in 2018. Again 2018."
    assert out["LOSS"]["user_text"] == "LOSS/2018: short"
    again = {r["feature"]: r["request_id"] for r in build_requests(spark.createDataFrame(rows, GATED), TARGETS, "2018").collect()}
    assert again == {f: r["request_id"] for f, r in out.items()}
    assert out["REVENUE"]["request_id"] != out["LOSS"]["request_id"]


def test_unknown_target_fails(spark):
    rows = [(1, "1_2018.htm", "section_1_line_0", "EMPLOYEES", "text")]
    with pytest.raises((PySparkException, Py4JJavaError)):
        build_requests(spark.createDataFrame(rows, GATED), TARGETS, "2018").collect()


REPLIES = (
    "reply_id long, run_id string, filename string, chunk_key string, feature string, model string, "
    "requested_at timestamp, latency_ms int, raw_reply string, error string"
)


def test_resume_lists_requests_without_a_successful_call(spark):
    rows = [(1, "1_2018.htm", f"section_1_line_{i}", "REVENUE", "text") for i in range(4)]
    requests = build_requests(spark.createDataFrame(rows, GATED), TARGETS, "2018")
    t = dt.datetime(2022, 5, 1)
    log = [
        (10, "run-01", "1_2018.htm", "section_1_line_0", "REVENUE", "m", t, 5, '{"revenue value": "1"}', None),
        (11, "run-01", "1_2018.htm", "section_1_line_1", "REVENUE", "m", t, None, None, "timeout"),
        (11, "run-01", "1_2018.htm", "section_1_line_1", "REVENUE", "m", t, None, None, "timeout"),
        (12, "run-02", "1_2018.htm", "section_1_line_1", "REVENUE", "m", t, None, None, None),
        (13, "run-02", "1_2018.htm", "section_1_line_2", "REVENUE", "m2", t, 7, "not json", None),
        (14, "run-02", "1_2018.htm", "section_1_line_3", "revenue", "m", t, 7, "{}", None),
    ]
    pending = resume_pending_requests(requests, spark.createDataFrame(log, REPLIES))
    got = {(r["chunk_key"], r["attempts"]) for r in pending.collect()}
    # line 0 succeeded; line 2 returned text (a parse error is still a completed call);
    # line 1 only failed (the twice-written row counts once); line 3's reply names another target.
    assert got == {("section_1_line_1", 2), ("section_1_line_3", 0)}
