"""Term statistics per filing: what is exchanged, and very long filings counted over many tasks."""

import pytest

from ledgerlens import jobs
from ledgerlens.operators import lexical


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", ["top_terms_per_document", "tfidf_weights", "keyword_scores", "document_vocabulary"])
def test_terms_are_not_exchanged_and_long_filings_count_alike(spark, small, monkeypatch, name):
    df = getattr(jobs, name)(spark, small)
    ordinary = _rows(df)
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert [line for line in final.splitlines() if "Exchange hashpartitioning" in line and "term#" in line] == []
    monkeypatch.setattr(lexical, "WHOLE_CHARS", 28_000)  # some filings of the table are longer
    assert _rows(getattr(jobs, name)(spark, small)) == ordinary
