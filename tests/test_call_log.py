"""Model calls against a made-up client that notes every call and can take its worker process down."""

import os
from collections import Counter
from functools import partial

import pytest

from ledgerlens.plans.extraction import call_extraction_model


def noting_client():
    """A class made in a function travels to the workers, which don't import this file."""

    class Client:
        model = "made-up"

        def __init__(self, folder, dies_at):
            self.folder, self.dies_at = folder, dies_at

        def complete(self, feature, system, user):
            if user == self.dies_at and not os.path.exists(f"{self.folder}/died"):
                open(f"{self.folder}/died", "w").close()
                os._exit(1)
            with open(f"{self.folder}/{os.getpid()}.calls", "a") as notes:
                notes.write(user + "\n")
            return "{}"

    return Client


def calls(folder):
    return Counter(line for f in folder.glob("*.calls") for line in f.read_text().splitlines())


@pytest.fixture
def requests(spark):
    rows = [(f"id{i}", "1_2001.htm", f"section_1_line_{i}", "LOSS", "s", f"text {i}") for i in range(200)]
    return spark.createDataFrame(rows, "request_id string, filename string, chunk_key string, feature string, system_text string, user_text string")


def test_a_killed_task_repeats_its_batch_only(spark, requests, tmp_path):
    notes, log = tmp_path / "notes", str(tmp_path / "log")
    notes.mkdir()
    start = partial(call_extraction_model, requests, partial(noting_client(), str(notes), "text 77"), log, "run-1", concurrency=2, batch_size=20)
    with pytest.raises(Exception, match="(?i)worker|crash|exit"):
        start()
    before = calls(notes)
    found = start()
    assert found.count() == found.select("request_id").distinct().count() == 200
    after = calls(notes)
    batch = found.where("request_id = 'id77'").first()["batch"]
    unfinished = {f"text {r.request_id[2:]}" for r in found.where(found.batch == batch).collect()}
    assert set(after) == {f"text {i}" for i in range(200)}
    assert {text for text, n in after.items() if n > 1} <= unfinished and max(after.values()) <= 2
    assert sum(before.values()) < 200 and len(unfinished) < 50
    assert start().count() == 200 and calls(notes) == after


def test_requests_are_read_once_and_runs_stay_apart(spark, requests, tmp_path):
    notes, log = tmp_path / "notes", str(tmp_path / "log")
    notes.mkdir()
    client = partial(noting_client(), str(notes), None)
    read = spark.sparkContext.accumulator(0)
    counted = requests.rdd.map(lambda r: (read.add(1), r)[1]).toDF(requests.schema)
    call_extraction_model(counted, client, log, "07", batch_size=10)
    assert read.value <= 2 * 200  # once to count them, once to store them, for 20 batches
    assert call_extraction_model(requests.limit(3), client, log, "08").count() == 3
    assert call_extraction_model(requests.where("false"), client, log, "09").count() == 0
    assert {(r["run_id"], r["count"]) for r in spark.read.schema("request_id string, run_id string, batch int").parquet(log).groupBy("run_id").count().collect()} == {("07", 200), ("08", 3)}
    with pytest.raises(ValueError, match="run id"):
        call_extraction_model(requests, client, log, "a/b")
