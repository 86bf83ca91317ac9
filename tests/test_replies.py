"""Reply parsing and value resolution on small logs built here.

The replies below are made up for the tests.
"""

import datetime as dt

from ledgerlens.operators.replies import collect_evidence, parse_model_replies, resolve_feature_values

SCHEMA = (
    "reply_id long, run_id string, filename string, chunk_key string, feature string, model string, "
    "requested_at timestamp, latency_ms int, raw_reply string, error string"
)


def _log(spark, rows):
    t0 = dt.datetime(2021, 1, 1)
    full = [
        (i, "run-01", f, k, feat, "m", t0 + dt.timedelta(minutes=m), 10, raw, err)
        for i, (f, k, feat, m, raw, err) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(full, SCHEMA)


def test_reply_statuses(spark):
    cases = [
        ('{"revenue analysis": "a", "revenue value": "$5"}', None, "ok", "a", "$5"),
        ('{"revenue value": 123}', None, "ok", "No analysis found", "123"),
        ("{}", None, "not_found", "No analysis found", "Not found"),
        ('{"revenue analysis": "a", "revenue value": null}', None, "not_found", "a", None),
        ('{"revenue analysis": "a", "revenue value": ""}', None, "not_found", "a", ""),
        ('{"REVENUE VALUE": "x"}', None, "not_found", "No analysis found", "Not found"),
        ('{"revenue value": "x", "revenue value": "y"}', None, "ok", "No analysis found", "y"),
        ("{'revenue value': 'x'}", None, "parse_error", None, None),
        ('{"revenue value": "x"} thanks', None, "parse_error", None, None),
        ('```json\n{"revenue value": "x"}\n```', None, "parse_error", None, None),
        ("", None, "parse_error", None, None),
        ('{"revenue analysis":"a","revenue value":"5"},1]', None, "parse_error", None, None),
        ('{"revenue value":"5"},"end":0}', None, "parse_error", None, None),
        ('{"revenue value":"5"} {"revenue value":"6"}', None, "parse_error", None, None),
        ('{"revenue value": 15983000000.50}', None, "ok", "No analysis found", "15983000000.50"),
        ('{"revenue value": 1e3, "revenue analysis": "a"}', None, "ok", "a", "1e3"),
        ('{"revenue value": 5.0, "revenue value": "5"}', None, "ok", "No analysis found", "5"),
        ("[1]", None, "api_error", "API error: not an object", "API error"),
        ("null", None, "api_error", "API error: not an object", "API error"),
        (None, "timeout", "api_error", "API error: timeout", "API error"),
        (None, None, "api_error", "API error: empty content", "API error"),
    ]
    log = _log(spark, [("f.htm", f"section_1_line_{i}", "REVENUE", i, raw, err) for i, (raw, err, *_) in enumerate(cases)])
    got = {r["chunk_key"]: r for r in parse_model_replies(log).collect()}
    for i, (raw, err, status, info, value) in enumerate(cases):
        r = got[f"section_1_line_{i}"]
        assert r["status"] == status, (raw, r)
        if status == "parse_error":
            assert r["feature_info"] == raw and r["feature_value"] == "JSON parse error: " + raw
        else:
            assert r["feature_info"] == info and r["feature_value"] == value, (raw, r)


def test_twice_written_rows_collapse(spark):
    log = _log(spark, [("f.htm", "section_1_line_0", "LOSS", 0, '{"loss value": "1"}', None)])
    assert parse_model_replies(log.unionByName(log)).count() == 1


def test_last_accepted_passage_in_document_order_wins(spark):
    ok = '{"industry value": "%s"}'
    log = _log(spark, [
        ("f.htm", "section_1_line_9", "INDUSTRY", 0, ok % "nine", None),
        ("f.htm", "section_1_line_10", "INDUSTRY", 1, ok % "ten", None),
        ("f.htm", "section_2_line_0", "INDUSTRY", 2, ok % "two", None),
        ("g.htm", "section_2_line_0", "INDUSTRY", 0, ok % "two", None),
        ("g.htm", "section_10_line_0", "INDUSTRY", 1, ok % "ten", None),
        # a later failed call does not replace the current reply
        ("g.htm", "section_10_line_0", "INDUSTRY", 5, None, "timeout"),
        # a later not-found reply does replace it
        ("h.htm", "section_3_line_0", "INDUSTRY", 0, ok % "x", None),
        ("h.htm", "section_3_line_0", "INDUSTRY", 9, '{"industry value": "Not found"}', None),
    ])
    parsed = parse_model_replies(log)
    got = {r["filename"]: (r["feature_value"], r["chunk_key"]) for r in resolve_feature_values(parsed).collect()}
    assert got == {"f.htm": ("two", "section_2_line_0"), "g.htm": ("ten", "section_10_line_0")}
    evidence = {(r["filename"], r["chunk_key"]): r["status"] for r in collect_evidence(parsed).collect()}
    assert evidence[("g.htm", "section_10_line_0")] == "api_error"
    assert evidence[("h.htm", "section_3_line_0")] == "not_found"
