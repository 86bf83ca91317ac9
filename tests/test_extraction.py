"""The whole extraction with a made-up encoder and chat client: a failed call, a resumed run, reused vectors."""

import os
from functools import partial

import numpy as np

from ledgerlens.plans.extraction import extract_features
from ledgerlens.sources.tables import read_table
from ledgerlens.targets import load_targets


def _made_up_models():
    """Classes made in a function travel to the workers, which don't import this file."""

    class CountingEncoder:
        """Notes every text it encodes in a file of a shared folder."""

        def __init__(self, folder):
            self.folder = folder

        def encode(self, texts):
            with open(os.path.join(self.folder, f"{os.getpid()}.txt"), "a", encoding="utf-8") as notes:
                notes.writelines(repr(t) + "\n" for t in texts)
            return np.ones((len(texts), 4), np.float32)

    class Client:
        model = "made-up"

        def __init__(self, fails):
            self.fails = fails

        def complete(self, feature, system, user):
            if self.fails and feature == "LOSS":
                raise TimeoutError("no answer")
            return f'{{"{feature.lower()} analysis": "seen", "{feature.lower()} value": "7"}}'

    return CountingEncoder, Client


def test_failed_calls_are_resumed_and_vectors_reused(spark, small, tmp_path):
    CountingEncoder, Client = _made_up_models()
    notes = tmp_path / "notes"
    notes.mkdir()
    texts = lambda: [line for f in notes.iterdir() for line in f.read_text(encoding="utf-8").splitlines()]
    targets = load_targets(read_table(spark, small, "target_specs"), ["REVENUE", "LOSS"])
    run = lambda run_id, fails: extract_features(
        read_table(spark, small, "report_records"), read_table(spark, small, "manifest_entries"), targets, "2018",
        partial(CountingEncoder, str(notes)), "ones", partial(Client, fails), str(tmp_path / "log"), run_id,
    )
    first = run("run-1", True)
    keywords = sum(len(t.keywords) for t in targets)
    stored = spark.read.parquet(str(tmp_path / "log.vectors")).count()
    assert stored and len(texts()) == stored + keywords  # each passage text once, however many filings hold it
    values = {(r.feature, r.feature_value) for r in first["values"].collect()}
    assert ("REVENUE", "7") in values and ("LOSS", "7") not in values
    assert first["evidence"].where("feature = 'LOSS'").count()
    calls = first["log"].count()
    second = run("run-2", False)
    assert len(texts()) == stored + 2 * keywords
    assert ("LOSS", "7") in {(r.feature, r.feature_value) for r in second["values"].collect()}
    again = second["log"].where("run_id = 'run-2'")
    assert again.count() == first["log"].where("error IS NOT NULL").count() and second["log"].count() == calls + again.count()
