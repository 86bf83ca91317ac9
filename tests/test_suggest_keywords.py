"""Proposed keywords against a count in Python dictionaries."""

from collections import Counter, defaultdict

from ledgerlens import jobs
from ledgerlens.operators.lexical import passage_terms
from ledgerlens.operators.replies import current_replies, parse_model_replies
from ledgerlens.sources.records import latest_delivery
from ledgerlens.sources.tables import read_table
from ledgerlens.targets import load_targets


def test_suggested_keywords_equal_a_plain_count(spark, medium):
    answered = {}
    latest = {r.filename: r.rec_id for r in latest_delivery(read_table(spark, medium, "report_records")).collect()}
    for r in current_replies(parse_model_replies(read_table(spark, medium, "model_replies"))).collect():
        if r.filename in latest:
            answered.setdefault((latest[r.filename], r.chunk_key), []).append((r.feature, r.status == "ok"))
    positives, counts = Counter(), defaultdict(Counter)
    for r in passage_terms(read_table(spark, medium, "report_records")).collect():
        for feature, positive in answered.get((r.rec_id, r.chunk_key), []):
            positives[feature] += positive
            for term in set(r.terms):
                counts[feature, term].update(n=1, positive=int(positive))
    keywords = {t.feature: t.keywords for t in load_targets(read_table(spark, medium, "target_specs"))}
    want = set()
    for feature, own in keywords.items():
        scored = sorted((-2 * c["positive"] / (c["n"] + positives[feature]), term.encode(), c["n"], c["positive"]) for (f, term), c in counts.items() if f == feature and c["positive"] and term not in own)
        want |= {(feature, i, term.decode(), n, p, -f1) for i, (f1, term, n, p) in enumerate(scored[:20], 1)}
    assert {tuple(r) for r in jobs.suggest_keywords(spark, medium).collect()} == want
