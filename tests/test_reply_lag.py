"""Waiting times of made-up replies against a plain replay, and the same report however the stream is cut."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from ledgerlens.sources.tables import read_table
from ledgerlens.streaming.lag import reply_lag, start_call_ingest, stored_calls

START = datetime(1999, 12, 30, tzinfo=timezone.utc)


def replay(calls, landed, seconds):
    """Batch by batch: who holds each value at the end of the batch, and did it land there?"""
    number = lambda t: int(t.timestamp() // seconds)
    out = {}
    for batch in sorted({number(t) for t in landed.values()}):
        end, current = (batch + 1) * seconds, {}
        for reply_id, name, line, asked, status in calls:
            if reply_id in landed and landed[reply_id].timestamp() < end and status != "api_error":
                current[name, line] = max(current.get((name, line), (asked, reply_id, status)), (asked, reply_id, status))
        winners = defaultdict(tuple)
        for (name, line), (asked, reply_id, status) in current.items():
            if status == "ok":
                winners[name] = max(winners[name], (line, asked, reply_id))
        new = [(end - asked.timestamp(), end - landed[i].timestamp()) for _, asked, i in winners.values() if number(landed[i]) == batch]
        if new:
            lags, waits = zip(*new, strict=True)
            out[batch * seconds] = (len(new), sum(lags) / len(new), max(lags), sum(waits) / len(new))
    return out


@pytest.mark.parametrize("seconds", [3_600, 86_400])
def test_report_equals_a_replay(spark, seconds):
    chance = random.Random(seconds)
    calls, landed = [], {}
    for i in range(600):
        asked = START + timedelta(seconds=chance.randrange(0, 400_000), microseconds=chance.randrange(1_000_000))
        calls.append((i, f"{min(chance.randrange(9), 4)}_2001.htm", chance.randrange(12), asked, chance.choice(["ok", "ok", "not_found", "parse_error", "api_error"])))
        if chance.random() < 0.95:
            landed[i] = asked + timedelta(seconds=chance.choice([5, 90_000, -3_000]))
    rows = [(i, name, f"section_1_line_{line}", "LOSS", asked, status) for i, name, line, asked, status in calls]
    frame = spark.createDataFrame(rows, "reply_id long, filename string, chunk_key string, feature string, requested_at timestamp, status string")
    arrivals = spark.createDataFrame(list(landed.items()), "reply_id long, landed_at timestamp")
    found = {r.batch_start.timestamp(): tuple(r)[1:] for r in reply_lag(frame, arrivals, seconds).collect()}
    want = replay(calls, landed, seconds)
    assert found.keys() == want.keys()
    assert all(found[b] == pytest.approx(want[b], rel=1e-9) for b in want)
    assert reply_lag(frame.where("false"), arrivals, seconds).collect() == []


def test_order_and_pieces_of_the_stream_do_not_matter(spark, small, tmp_path):
    log, arrivals = read_table(spark, small, "model_replies"), read_table(spark, small, "reply_arrivals")
    reports = []
    for seed, pieces in ((1, 1), (2, 3), (3, 4)):
        source, calls, progress = (str(tmp_path / f"{name}-{seed}") for name in ("source", "calls", "progress"))
        for part in log.randomSplit([1.0] * pieces, seed):
            part.coalesce(1).write.mode("append").parquet(source)
            start_call_ingest(spark, source, calls, progress).awaitTermination()  # stops and starts again for every piece
        reports.append(sorted(tuple(r) for r in reply_lag(stored_calls(spark, calls), arrivals).collect()))
        assert stored_calls(spark, calls).count() == log.select("reply_id").distinct().count()
    assert reports[0] and all([r[:2] for r in report] == [r[:2] for r in reports[0]] for report in reports)
    assert all(a[2:] == pytest.approx(b[2:]) for report in reports for a, b in zip(report, reports[0], strict=True))
