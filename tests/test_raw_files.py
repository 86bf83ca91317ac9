"""Values straight from manifest and JSON-lines files.  All filings, replies and vectors are made up."""

import json

import pytest

from ledgerlens.models.clients import RuleClient
from ledgerlens.plans.raw_files import extract_from_raw_files
from ledgerlens.targets import BUILT_IN_TARGETS

FIELDS = "rec_id long, filename string, year string, ingested_at timestamp, section_1 string, section_7 string"
REVENUE = "total revenue was $5 million in this fiscal year"
OTHER = "the weather stayed mild in most of the country"


def record(filename, year, section_7, **more):
    return {"filename": filename, "year": year, "section_1": None, "section_7": section_7, **more}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    files = {
        "2001/test/a.jsonl": [record("1_2001.htm", "2001", "old\n" + REVENUE, rec_id=1), record("1_2001.htm", "2001", f"{OTHER}\n{REVENUE}\n{REVENUE} too", rec_id=2), '{"filename": "x"'],
        "2002/test/a.jsonl": [record("2_2002.htm", None, REVENUE), record(None, "2002", REVENUE, rec_id=4)],
        "2001/train/a.jsonl": [record("3_2001.htm", "2001", REVENUE, rec_id=5), "not read, so not reported"],
        "shared/test/a.jsonl": [record("4_2001.htm", "2002", OTHER, rec_id=6)],
    }
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join((x if isinstance(x, str) else json.dumps(x)) + "\n" for x in lines))
    return str(root)


@pytest.fixture(scope="module")
def run(spark, corpus, tmp_path_factory):
    schema = spark.createDataFrame([], FIELDS).schema
    lines = ["# files by year", "{year}/test/*.jsonl", " shared/test/?.jsonl ", "{year}/test/a.jsonl", "{year}/missing/*.jsonl", "", "{year}/train/*.jsonl"]
    entries = spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, entry string")
    keywords = spark.createDataFrame([("REVENUE", "revenue", "m", [1.0, 0.0])], "feature string, keyword string, model string, vector array<float>")
    vectors = spark.createDataFrame(
        [(2, "section_7_line_1", "m", [1.0, 0.1]), (2, "section_7_line_2", "m", [1.0, 0.2]), (6, "section_7_line_0", "m", [0.0, 1.0])],
        "rec_id long, chunk_key string, model string, vector array<float>",
    )
    answer = lambda value: json.dumps({"revenue analysis": "stated", "revenue value": value})
    log = spark.createDataFrame(
        [
            (1, "r", "1_2001.htm", "section_7_line_1", "REVENUE", "chat", "2024-01-01 00:00:00", 5, answer("$5 million"), None),
            (2, "r", "1_2001.htm", "section_7_line_2", "REVENUE", "chat", "2024-01-01 00:00:01", 5, answer("Not found"), None),
            (3, "r", "1_2001.htm", "section_7_line_9", "REVENUE", "chat", "2024-01-01 00:00:02", 5, answer("$9 million"), None),
        ],
        "reply_id long, run_id string, filename string, chunk_key string, feature string, model string, requested_at string, latency_ms int, raw_reply string, error string",
    ).selectExpr("* EXCEPT (requested_at)", "to_timestamp(requested_at) AS requested_at")
    return lambda: extract_from_raw_files(spark, corpus, schema, entries, keywords, vectors, log, str(tmp_path_factory.mktemp("run")), ("2001", "2002"), model="m")


def test_values_of_all_years(run):
    found = run()
    values = {(r.year, r.filename, r.feature): (r.n_requests, r.feature_value, r.chunk_key) for r in found.values.collect()}
    filings = {("2001", "1_2001.htm"), ("2001", "4_2001.htm"), ("2002", "2_2002.htm"), ("2002", "4_2001.htm")}
    assert set(values) == {(*f, t) for f in filings for t in ("REVENUE", "LOSS", "INDUSTRY")}
    assert values.pop(("2001", "1_2001.htm", "REVENUE")) == (2, "$5 million", "section_7_line_1")
    assert set(values.values()) == {(0, "", None)}
    assert {(r.year, r.chunk_key, r.feature_info, r.status) for r in found.evidence.collect()} == {("2001", "section_7_line_1", "stated", "ok"), ("2001", "section_7_line_2", "stated", "not_found")}


def test_side_outputs(run):
    found = run()
    assert [(r.src_file, r.src_line) for r in found.malformed.collect()] == [("2001/test/a.jsonl", 3)]
    assert [r.line_no for r in found.unmatched_entries.collect()] == [5]


def test_records_without_id_get_the_same_one_each_time(spark, run):
    ids = []
    for _ in range(2):
        folder = run().values.inputFiles()[0].rsplit("/values/", 1)[0]
        records = spark.read.parquet(f"{folder}/records")
        assert records.count() == records.select("rec_id").distinct().count() == 5
        ids.append(records.where("filename = '2_2002.htm'").first()["rec_id"])
    assert ids[0] == ids[1] < 0


def test_built_in_prompts_ask_for_what_the_parser_reads(spark):
    """The offline client answers the filled-in prompts in the format that they ask for."""
    answered = {}
    for target in BUILT_IN_TARGETS:
        fill = lambda text: text.replace("{year}", "2001").replace("{feature}", target.feature).replace("{content}", "total revenue in 2001 was $5 million")
        system, user = fill(target.system_prompt), fill(target.user_prompt)
        assert "{" not in user and f'"{target.feature.lower()} value"' in system and '"Not found"' in system
        answered[target.feature] = json.loads(RuleClient().complete(target.feature, system, user))[f"{target.feature.lower()} value"]
    assert answered == {"REVENUE": "$5 million", "LOSS": "Not found", "INDUSTRY": "Not found"}
