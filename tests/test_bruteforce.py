"""Spark jobs against direct Python computations over the same tables."""

import json
import math
import os
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from ledgerlens import jobs
from ledgerlens.operators.lexical import default_stop_words

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _pd(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _parse(feature, raw, error):
    if error is not None or raw is None:
        return "api_error", "API error: " + (error if error is not None else "empty content"), "API error"
    try:
        obj = json.loads(raw.strip(WS))
    except ValueError:
        return "parse_error", raw, "JSON parse error: " + raw
    if not isinstance(obj, dict):
        return "api_error", "API error: not an object", "API error"
    f = feature.lower()
    info = obj.get(f"{f} analysis", "No analysis found")
    value = obj.get(f"{f} value", "Not found")
    if value is not None and not isinstance(value, str):
        value = json.dumps(value)
    if info is not None and not isinstance(info, str):
        info = json.dumps(info)
    status = "not_found" if value in (None, "", "Not found") else "ok"
    return status, info, value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_model_replies(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    log = _pd(root, "model_replies").drop_duplicates("reply_id")
    want = {
        r.reply_id: _parse(r.feature, None if pd.isna(r.raw_reply) else r.raw_reply, None if pd.isna(r.error) else r.error)
        for r in log.itertuples()
    }
    got = {r["reply_id"]: (r["status"], r["feature_info"], r["feature_value"]) for r in jobs.parse_model_replies(spark, root).collect()}
    assert got == want


def _chunk_keys(text_by_section, stops):
    out = []
    for section, text in text_by_section:
        if not text:
            continue
        for i, line in enumerate(text.split("\n")):
            content = line.strip()
            if content and len(content.split()) > 5:
                words = [w for w in re.findall(r"[^\W]{2,}", content.lower()) if w not in stops]
                terms = words + [a + " " + b for a, b in zip(words, words[1:])]
                out.append((f"{section}_line_{i}", content, terms))
    return out


def _long_chunks(root, stops):
    records = _pd(root, "report_records")
    sections = [c for c in records.columns if c.startswith("section_")]
    per = {}
    for r in records.itertuples(index=False):
        row = r._asdict()
        per[row["rec_id"]] = (row["filename"], _chunk_keys([(s, row[s]) for s in sections], stops))
    return per


def _targets(root):
    specs = _pd(root, "target_specs")
    return {r.feature: (float(r.threshold), list(r.keywords)) for r in specs.itertuples()}


def test_lexical_candidates_and_scores(spark, medium):
    stops = set(default_stop_words())
    per = _long_chunks(medium, stops)
    targets = _targets(medium)
    want = set()
    for rec_id, (_, chunks) in per.items():
        for feature, (_, kws) in targets.items():
            hits = [k for k, _, terms in chunks if set(kws) & set(terms)]
            if hits:
                want |= {(rec_id, k, feature, False) for k in hits}
            else:
                want |= {(rec_id, k, feature, True) for k, _, _ in chunks}
    got = {tuple(r) for r in jobs.lexical_candidates(spark, medium).collect()}
    assert got == want
    scores = jobs.keyword_scores(spark, medium).collect()
    hit = {(r[0], r[1], r[2]) for r in want if not r[3]}
    assert len(scores) == sum(len(c) for _, c in per.values()) * len(targets)
    assert {(r["rec_id"], r["chunk_key"], r["feature"]) for r in scores if r["score"] > 0} == hit


def test_tfidf_weights_formula(spark, medium):
    stops = set(default_stop_words())
    per = _long_chunks(medium, stops)
    want = {}
    for rec_id, (_, chunks) in per.items():
        n = len(chunks)
        df = defaultdict(int)
        for _, _, terms in chunks:
            for t in set(terms):
                df[t] += 1
        for key, _, terms in chunks:
            tf = defaultdict(int)
            for t in terms:
                tf[t] += 1
            raw = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in tf.items()}
            norm = math.sqrt(sum(v * v for v in raw.values()))
            for t, v in raw.items():
                want[(rec_id, key, t)] = (tf[t], round(v / norm, 9))
    got = {(r["rec_id"], r["chunk_key"], r["term"]): (r["tf"], round(r["weight"], 9)) for r in jobs.tfidf_weights(spark, medium).collect()}
    assert got == want


def _cos(a, b):
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    d = float(np.dot(a, b))
    n = float(np.linalg.norm(a) * np.linalg.norm(b))
    if n == 0 or math.isnan(d) or math.isnan(n):
        return 0.0
    c = d / n
    return 0.0 if math.isnan(c) else c


def test_semantic_gate(spark, medium):
    cands = {(r["rec_id"], r["chunk_key"], r["feature"]): r["is_fallback"] for r in jobs.lexical_candidates(spark, medium).collect()}
    pv = _pd(medium, "passage_vectors")
    pv = pv[pv.model == "encoder-mini-384"]
    vec = {(r.rec_id, r.chunk_key): r.vector for r in pv.itertuples()}
    kv = _pd(medium, "keyword_vectors")
    kv = kv[kv.model == "encoder-mini-384"].drop_duplicates(["feature", "keyword"])
    kvs = defaultdict(list)
    for r in kv.itertuples():
        kvs[r.feature].append(r.vector)
    targets = _targets(medium)
    want = {}
    for (rec_id, key, feature), fb in cands.items():
        v = vec.get((rec_id, key))
        if v is None:
            continue
        best = max((_cos(v, k) for k in kvs[feature]), default=0.0)
        if best > targets[feature][0]:
            want[(rec_id, key, feature)] = (round(best, 9), fb)
    got = {(r["rec_id"], r["chunk_key"], r["feature"]): (round(r["max_score"], 9), r["is_fallback"]) for r in jobs.semantic_gate(spark, medium).collect()}
    assert got == want


def _parsed_log(root):
    log = _pd(root, "model_replies").drop_duplicates("reply_id")
    out = []
    for r in log.itertuples():
        raw = None if pd.isna(r.raw_reply) else r.raw_reply
        err = None if pd.isna(r.error) else r.error
        status, info, value = _parse(r.feature, raw, err)
        out.append(dict(reply_id=r.reply_id, run_id=r.run_id, filename=r.filename, chunk_key=r.chunk_key,
                        feature=r.feature, at=r.requested_at.value, latency=None if pd.isna(r.latency_ms) else int(r.latency_ms),
                        status=status, info=info, value=value))
    return out


def _current(parsed, skip_failed):
    best = {}
    for p in parsed:
        if skip_failed and p["status"] == "api_error":
            continue
        k = (p["filename"], p["chunk_key"], p["feature"])
        if k not in best or (p["at"], p["reply_id"]) > (best[k]["at"], best[k]["reply_id"]):
            best[k] = p
    return best


def _doc_order(chunk_key):
    m = re.fullmatch(r"section_(\d+)([A-Za-z]*)_line_(\d+)", chunk_key)
    return (int(m.group(1)), m.group(2), int(m.group(3)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resolution_and_evidence(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    parsed = _parsed_log(root)
    winners = {}
    for p in _current(parsed, True).values():
        if p["status"] != "ok":
            continue
        k = (p["filename"], p["feature"])
        if k not in winners or _doc_order(p["chunk_key"]) > _doc_order(winners[k]["chunk_key"]):
            winners[k] = p
    want = {k: (p["value"], p["chunk_key"], p["reply_id"]) for k, p in winners.items()}
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.resolve_feature_values(spark, root).collect()}
    assert got == want

    evidence = {
        (f, feat, ck): (f + "_" + ck, p["info"], p["status"]) for (f, ck, feat), p in _current(parsed, False).items()
    }
    got_ev = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in jobs.collect_evidence(spark, root).collect()}
    assert got_ev == evidence


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_summary_and_value_checks(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    parsed = _parsed_log(root)
    runs = defaultdict(list)
    for p in parsed:
        runs[p["run_id"]].append(p)
    want = {
        run: (
            len(ps), len({p["filename"] for p in ps}), len({(p["filename"], p["chunk_key"], p["feature"]) for p in ps}),
            sum(p["status"] == "ok" for p in ps), sum(p["status"] == "api_error" for p in ps),
            sum(p["status"] == "parse_error" for p in ps), sum(p["latency"] or 0 for p in ps),
        )
        for run, ps in runs.items()
    }
    got = {
        r["run_id"]: (r["n_calls"], r["n_filings"], r["n_requests"], r["n_ok"], r["n_failed"], r["n_parse_error"], r["total_latency_ms"])
        for r in jobs.run_summary(spark, root).collect()
    }
    assert got == want

    ok = defaultdict(list)
    for p in _current(parsed, True).values():
        if p["status"] == "ok":
            ok[(p["filename"], p["feature"])].append(p)
    resolved = {(r[0], r[1]): r[2] for r in jobs.resolve_feature_values(spark, root).collect()}
    conflicts = {}
    votes = {}
    for k, ps in ok.items():
        vals = sorted({p["value"].strip(WS) for p in ps})
        if len(vals) >= 2:
            conflicts[k] = (len(vals), len(ps), tuple(vals), resolved[k])
        count = defaultdict(list)
        for p in ps:
            count[p["value"].strip(WS)].append(_doc_order(p["chunk_key"]))
        win = max(count, key=lambda v: (len(count[v]), max(count[v])))
        votes[k] = (win, len(count[win]), len(ps), win == resolved[k].strip(WS))
    got_c = {(r[0], r[1]): (r[2], r[3], tuple(r[4]), r[5]) for r in jobs.value_conflicts(spark, root).collect()}
    assert got_c == conflicts
    got_v = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in jobs.majority_vote_values(spark, root).collect()}
    assert got_v == votes


def _resolved(root):
    parsed = _parsed_log(root)
    winners = {}
    for p in _current(parsed, True).values():
        k = (p["filename"], p["feature"])
        if p["status"] == "ok" and (k not in winners or _doc_order(p["chunk_key"]) > _doc_order(winners[k]["chunk_key"])):
            winners[k] = p
    return {k: p["value"] for k, p in winners.items()}


def _money(v):
    s = v.strip(WS)
    neg = len(s) >= 2 and s.startswith("(") and s.endswith(")")
    inner = s[1:-1].strip(WS) if neg else s
    cleaned = inner.replace("$", "").replace(",", "").strip(WS)
    m = re.fullmatch(r"(\d+(?:\.\d+)?)(?:[ \t]+(thousand|million|billion))?", cleaned, re.IGNORECASE)
    if not m:
        return None, None
    unit = m.group(2).lower() if m.group(2) else None
    scale = {"thousand": 1e3, "million": 1e6, "billion": 1e9}.get(unit, 1.0)
    return float(m.group(1)) * scale * (-1.0 if neg else 1.0), unit


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_money_and_industry_labels(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    resolved = _resolved(root)
    want = {k: (v, *_money(v)) for k, v in resolved.items() if k[1] in ("REVENUE", "LOSS")}
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.normalize_money_values(spark, root).collect()}
    assert set(got) == set(want)
    for k, (v, amount, unit) in want.items():
        assert got[k][0] == v and got[k][2] == unit, (k, got[k], want[k])
        assert (got[k][1] is None) == (amount is None) and (amount is None or math.isclose(got[k][1], amount, rel_tol=1e-12)), (k, got[k], want[k])

    labels = defaultdict(lambda: (set(), set()))
    for (f, feat), v in resolved.items():
        if feat != "INDUSTRY":
            continue
        label = re.sub(f"[{re.escape(WS)}]+", " ", v.strip(WS)).lower()
        label = label[: -len(" industry")] if label.endswith(" industry") else label
        labels[label][0].add(f)
        labels[label][1].add(v)
    want_l = {k: (len(a), len(b)) for k, (a, b) in labels.items()}
    got_l = {r[0]: (r[1], r[2]) for r in jobs.industry_label_counts(spark, root).collect()}
    assert got_l == want_l


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reply_status_and_model_agreement(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    log = _pd(root, "model_replies").drop_duplicates("reply_id").set_index("reply_id")
    parsed = _parsed_log(root)
    per = defaultdict(lambda: defaultdict(int))
    for p in parsed:
        per[(p["run_id"], log.loc[p["reply_id"], "model"])][p["status"]] += 1
    want = {
        (run, model, st): (n, n / sum(c.values())) for (run, model), c in per.items() for st, n in c.items()
    }
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.reply_status_by_run_model(spark, root).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1]) for k in want)

    latest = {}
    for p in parsed:
        if p["status"] != "ok":
            continue
        k = (p["filename"], p["chunk_key"], p["feature"], log.loc[p["reply_id"], "model"])
        if k not in latest or (p["at"], p["reply_id"]) > (latest[k]["at"], latest[k]["reply_id"]):
            latest[k] = p
    by_passage = defaultdict(dict)
    for (f, ck, feat, model), p in latest.items():
        by_passage[(f, ck, feat)][model] = p["value"].strip(WS)
    pairs = defaultdict(lambda: [0, 0])
    for (f, ck, feat), vals in by_passage.items():
        for a, b in combinations(sorted(vals), 2):
            pairs[(a, b, feat)][0] += 1
            pairs[(a, b, feat)][1] += vals[a] == vals[b]
    got_m = {(r[0], r[1], r[2]): [r[3], r[4]] for r in jobs.model_agreement(spark, root).collect()}
    assert got_m == dict(pairs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_and_processed_counts(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    resolved = _resolved(root)
    records = _pd(root, "report_records")
    names = {f for f in records["filename"].dropna() if re.fullmatch(r"\d+_\d{4}\.htm", f)}
    cov = {}
    for year in {f.split("_")[1][:4] for f in names}:
        in_year = {f for f in names if f.split("_")[1][:4] == year}
        for feat in ("REVENUE", "LOSS", "INDUSTRY"):
            n = sum((f, feat) in resolved for f in in_year)
            cov[(year, feat)] = (len(in_year), n, n / len(in_year))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.value_coverage_by_year(spark, root).collect()}
    assert got == cov

    grid = {(r["filename"], r["feature"]) for r in jobs.complete_value_grid(spark, root).collect()}
    evidence = _current(_parsed_log(root), False)
    counts = defaultdict(int)
    for (f, ck, feat) in evidence:
        counts[(f, feat)] += 1
    want = {k: counts.get(k, 0) for k in grid}
    got_c = {(r[0], r[1]): r[2] for r in jobs.count_processed_chunks(spark, root).collect()}
    assert got_c == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    log = _pd(root, "model_replies").drop_duplicates("reply_id")
    log = log[log.latency_ms.notna()]
    groups = {k: sorted(int(x) for x in g.latency_ms) for k, g in log.groupby(["model", "feature"])}
    got = {(r["model"], r["feature"]): r for r in jobs.latency_quantiles_by_model(spark, root).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        n = len(vals)
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[k][col]
            below = sum(x < v for x in vals)
            upto = sum(x <= v for x in vals)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n, (k, col, v, below, upto, n)


def test_funnel_and_status(spark, medium):
    selected = [r for r in jobs.select_filings_for_year(spark, medium).collect() if r["filename"] is not None]
    features = sorted(_targets(medium))
    chunks = defaultdict(lambda: [0, 0])
    for r in jobs.chunk_documents(spark, medium).collect():
        chunks[r["rec_id"]][0] += 1
        chunks[r["rec_id"]][1] += r["is_long"]
    lexical = defaultdict(int)
    for r in jobs.lexical_candidates(spark, medium).collect():
        lexical[(r["rec_id"], r["feature"])] += 1
    semantic = defaultdict(int)
    for r in jobs.semantic_gate(spark, medium).collect():
        semantic[(r["rec_id"], r["feature"])] += 1
    parsed = _parsed_log(medium)
    replied = defaultdict(int)
    for (f, _, feat) in _current(parsed, False):
        replied[(f, feat)] += 1
    accepted = defaultdict(int)
    for (f, _, feat), p in _current(parsed, True).items():
        accepted[(f, feat)] += p["status"] == "ok"
    want = {}
    for s in selected:
        rid, f = s["rec_id"], s["filename"]
        for feat in features:
            stages = {
                "chunks": chunks[rid][0], "long": chunks[rid][1], "lexical": lexical[(rid, feat)],
                "semantic": semantic[(rid, feat)], "replied": replied[(f, feat)], "accepted": accepted[(f, feat)],
            }
            want.update({(rid, feat, st): n for st, n in stages.items()})
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.funnel_counts(spark, medium).collect()}
    assert got == want
    status = {}
    for s in selected:
        rid = s["rec_id"]
        per = lambda st: [want[(rid, feat, st)] for feat in features]
        if chunks[rid][0] == 0:
            status[rid] = "no_sections"
        elif chunks[rid][1] == 0:
            status[rid] = "no_long_chunks"
        elif not any(per("semantic")):
            status[rid] = "no_semantic_match"
        elif not any(per("accepted")):
            status[rid] = "no_value"
        else:
            status[rid] = "ok"
    assert {r[0]: r[1] for r in jobs.document_status(spark, medium).collect()} == status


def test_threshold_calibration(spark, medium):
    cands = [(r["rec_id"], r["chunk_key"], r["feature"]) for r in jobs.lexical_candidates(spark, medium).collect()]
    names = dict(_pd(medium, "report_records")[["rec_id", "filename"]].itertuples(index=False))
    pv = _pd(medium, "passage_vectors")
    pv = pv[pv.model == "encoder-mini-384"]
    vec = {(r.rec_id, r.chunk_key): r.vector for r in pv.itertuples()}
    kv = _pd(medium, "keyword_vectors")
    kv = kv[kv.model == "encoder-mini-384"].drop_duplicates(["feature", "keyword"])
    kvs = defaultdict(list)
    for r in kv.itertuples():
        kvs[r.feature].append(r.vector)
    current = _current(_parsed_log(medium), True)
    labelled = defaultdict(list)
    for rec_id, key, feature in cands:
        v = vec.get((rec_id, key))
        reply = current.get((names.get(rec_id), key, feature))
        if v is None or reply is None:
            continue
        score = max((_cos(v, k) for k in kvs[feature]), default=0.0)
        labelled[feature].append((score, reply["status"] == "ok"))
    want = {}
    for feature, rows in labelled.items():
        if not any(lab for _, lab in rows):
            continue
        best = None
        for i in range(20):
            t = round(i * 0.05, 2)
            tp = sum(s > t and lab for s, lab in rows)
            fp = sum(s > t and not lab for s, lab in rows)
            fn = sum(s <= t and lab for s, lab in rows)
            f1 = 2 * tp / (2 * tp + fp + fn)
            if best is None or f1 > best[3]:
                best = (t, tp / (tp + fp) if tp + fp else 0.0, tp / (tp + fn), f1)
        want[feature] = (*(round(x, 9) for x in best), len(rows))
    got = {
        r["feature"]: (*(round(r[c], 9) for c in ("threshold", "precision", "recall", "f1")), r["n_labelled"])
        for r in jobs.threshold_calibration(spark, medium).collect()
    }
    assert got == want and len(got) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_provenance(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    resolved = {}
    parsed = _parsed_log(root)
    for p in _current(parsed, True).values():
        k = (p["filename"], p["feature"])
        if p["status"] == "ok" and (k not in resolved or _doc_order(p["chunk_key"]) > _doc_order(resolved[k]["chunk_key"])):
            resolved[k] = p
    records = _pd(root, "report_records")
    latest = {}
    for r in records.itertuples(index=False):
        if r.filename is None:
            continue
        key = (r.ingested_at.value, r.rec_id)
        if r.filename not in latest or key > latest[r.filename][0]:
            latest[r.filename] = (key, r._asdict())
    want = {}
    for (f, feat), p in resolved.items():
        row = None
        if f in latest:
            rec = latest[f][1]
            m = re.fullmatch(r"(section_\w+?)_line_(\d+)", p["chunk_key"])
            text = rec.get(m.group(1)) if m else None
            if text:
                lines = text.split("\n")
                i = int(m.group(2))
                if i < len(lines) and lines[i].strip(WS):
                    content = lines[i].strip(WS)
                    row = (rec["rec_id"], m.group(1), i, content, p["value"].strip(WS).lower() in content.lower())
        want[(f, feat)] = (p["value"], *(row or (None, None, None, None, None)))
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.value_provenance(spark, root).collect()}
    assert got == want
