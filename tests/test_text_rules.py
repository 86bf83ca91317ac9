"""White space, tokens, terms and passage order agree with their definitions."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.text import chunk_order, count_tokens, strip_ws, unigrams_and_bigrams, words
from ledgerlens.operators.chunks import chunk_documents

SPACES = [" ", "\t", "\r", "\n", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\xa0", " ", "　"]


def test_strip_and_tokens_match_python(spark):
    texts = ["  a b  ", "\t x\r", "\xa0 word\x85", "", "one two three four five six", "a　b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(strip_ws(F.col("t")).alias("s"), count_tokens(F.col("t")).alias("n")).collect()
    for t, r in zip(texts, got):
        assert r["s"] == t.strip()
        assert r["n"] == len(t.split())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(SPACES + list("ab1_é")), max_size=12), min_size=1, max_size=6))
def test_strip_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip_ws(F.col("t"))).collect()]
    assert got == [t.strip() for t in texts]


def test_chunk_keys_count_blank_lines(spark):
    rec = spark.createDataFrame([(1, "a\n\n\t b c d e f g \r\n", None, "")], "rec_id long, section_1 string, section_1A string, section_2 string")
    rows = {r["chunk_key"]: r for r in chunk_documents(rec).collect()}
    assert set(rows) == {"section_1_line_0", "section_1_line_2"}
    assert rows["section_1_line_0"]["content"] == "a"
    assert rows["section_1_line_2"]["content"] == "b c d e f g"
    assert rows["section_1_line_2"]["n_tokens"] == 6 and rows["section_1_line_2"]["is_long"]
    assert not rows["section_1_line_0"]["is_long"]


def test_terms_bigrams_span_stop_words(spark):
    df = spark.createDataFrame([("The LINE of Business, a b net-loss",)], "t string")
    terms = df.select(unigrams_and_bigrams(words(F.col("t"), ["the", "of", "a"])).alias("x")).first()["x"]
    assert terms[:4] == ["line", "business", "net", "loss"]
    assert "line business" in terms and "business net" in terms and "net loss" in terms
    assert "b" not in terms


def test_chunk_order_numeric_then_suffix(spark):
    keys = ["section_10_line_0", "section_1A_line_3", "section_1_line_10", "section_1_line_9", "section_2_line_0", "section_1B_line_0"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r["k"] for r in df.orderBy(chunk_order(F.col("k"))).collect()]
    assert got == ["section_1_line_9", "section_1_line_10", "section_1A_line_3", "section_1B_line_0", "section_2_line_0", "section_10_line_0"]
