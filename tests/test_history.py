"""Histories, stale replies, the company panel and request costs against plain Python."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from ledgerlens import jobs
from ledgerlens.operators import chunks

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _section_order(key):
    head, line = key.removeprefix("section_").split("_line_")
    digits = head.rstrip("AB")
    return int(digits), head[len(digits):], int(line)


def _current(calls):
    latest = {}
    for r in sorted((r for r in calls if r["status"] != "api_error"), key=lambda r: (r["requested_at"], r["reply_id"])):
        latest[r["filename"], r["chunk_key"], r["feature"]] = r
    return latest


def _winners(calls):
    out = {}
    for (filename, key, feature), r in sorted(_current(calls).items(), key=lambda e: _section_order(e[0][1])):
        if r["status"] == "ok":
            out[filename, feature] = r
    return out


def _versions(calls):
    runs = sorted({r["run_id"] for r in calls})
    standing, want = {}, []
    for run in [*runs, None]:
        now = standing if run is None else {k: (r["feature_value"], r["chunk_key"]) for k, r in _winners([r for r in calls if r["run_id"] <= run]).items()}
        for key in list(standing):
            if run is None or now.get(key) != standing[key][:2]:
                value, chunk_key, start = standing.pop(key)
                want.append((*key, start, run, value, chunk_key))
        if run is not None:
            standing |= {k: (*v, run) for k, v in now.items() if k not in standing}
    return Counter(want)


@FOLDERS
def test_value_history(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    calls = [r.asDict() for r in jobs.parse_model_replies(spark, root).collect()]
    assert Counter(tuple(r) for r in jobs.value_history(spark, root).collect()) == _versions(calls)


def _texts(spark, root):
    records = spark.read.parquet(os.path.join(root, "report_records.parquet"))
    deliveries = defaultdict(list)
    for r in records.select("filename", "ingested_at", "rec_id").collect():
        if r.filename is not None:
            deliveries[r.filename].append((r.ingested_at, r.rec_id))
    return {k: sorted(v) for k, v in deliveries.items()}, {(r.rec_id, r.chunk_key): r for r in chunks.chunk_documents(records).collect()}


@FOLDERS
def test_stale_replies(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    deliveries, texts = _texts(spark, root)
    calls = [r.asDict() for r in jobs.parse_model_replies(spark, root).collect()]
    final = {r["reply_id"] for r in _winners(calls).values()}
    want = set()
    for (filename, key, feature), r in _current(calls).items():
        if filename not in deliveries:
            continue
        all_ = deliveries[filename]
        read = ([rec for at, rec in all_ if at <= r["requested_at"]] or [all_[0][1]])[-1]
        new, old = texts.get((all_[-1][1], key)), texts.get((read, key))
        if new and new.is_long and (old is None or old.content != new.content):
            want.add((r["reply_id"], filename, key, feature, read, all_[-1][1], old and old.content, new.content, r["reply_id"] in final))
    got = jobs.stale_replies(spark, root).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@FOLDERS
def test_request_cost_estimate(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    deliveries, texts = _texts(spark, root)
    targets = {r.feature: r for r in spark.read.parquet(os.path.join(root, "target_specs.parquet")).collect()}
    want = defaultdict(lambda: [0] * 5)

    def add(run, model, rec_id, key, feature):
        row, passage, target = want[run, model], texts.get((rec_id, key)), targets.get(feature)
        row[0] += 1
        if passage is None or not passage.is_long or target is None:
            row[1] += 1
            return
        user = target.user_prompt.replace("{feature}", feature).replace("{year}", "2018").replace("{content}", passage.content[:4000])
        row[2] += len(target.system_prompt.replace("{year}", "2018")) + len(user)
        row[3] += len(passage.content) > 4000
        row[4] += max(len(passage.content) - 4000, 0)

    for r in spark.read.parquet(os.path.join(root, "model_replies.parquet")).dropDuplicates(["reply_id"]).collect():
        add(r.run_id, r.model, deliveries.get(r.filename, [(None, None)])[-1][1], r.chunk_key, r.feature)
    for r in jobs.resume_pending_requests(spark, root).collect():
        add("next", "any", r.rec_id, r.chunk_key, r.feature)
    assert {(r.run_id, r.model): list(r)[2:] for r in jobs.request_cost_estimate(spark, root).collect()} == dict(want)


@FOLDERS
def test_company_year_panel(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    amounts = {(r.filename, r.feature): r.amount for r in jobs.normalize_money_values(spark, root).collect()}
    names = {r.filename for r in spark.read.parquet(os.path.join(root, "report_records.parquet")).select("filename").collect() if r.filename}
    years = defaultdict(dict)
    for name in names:
        stem, _, year = name.removesuffix(".htm").partition("_")
        if name.endswith(".htm") and stem.isdigit() and year.isdigit() and len(year) == 4:
            years[stem][int(year)] = name
    want = {}
    for stem, by_year in years.items():
        before = None
        for year, name in sorted(by_year.items()):
            revenue = amounts.get((name, "REVENUE"))
            change = (revenue - before[1]) / abs(before[1]) if before and before[1] and revenue is not None else None
            want[stem, year] = (revenue, amounts.get((name, "LOSS")), before and before[0], change)
            before = (year, revenue) if revenue is not None else before
    got = jobs.company_year_panel(spark, root).collect()
    assert len(got) == len(want)
    assert {(r.company, r.fiscal_year): (r.revenue, r.loss, r.prev_year, r.revenue_change) for r in got} == want
    assert any(r.industry for r in got)
