"""One entry point per query: ``fn(spark, root) -> DataFrame``.

``root`` is a folder holding the filing tables as ``<name>.parquet``.  Each
function reads what it needs, composes the operators, and returns the result
lazily; jobs whose purpose includes writing a table (chunks, requests, values,
reports) write it under the session's shared checkpoint folder first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.replies import OK
from ledgerlens.operators import audit, chunks, corpus, history, lexical, replies, semantic, values, vectors
from ledgerlens.plans import requests as req
from ledgerlens.sources import manifest as mf
from ledgerlens.sources import records as rec
from ledgerlens.sources.tables import read_table
from ledgerlens.storage import work_dir
from ledgerlens.targets import DEFAULT_FEATURES, load_targets

DEFAULT_SPLIT = "test"
DEFAULT_YEAR = "2018"


# ----------------------------------------------------------------- helpers

def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_records")


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_replies")


def _targets(spark: SparkSession, root: str, features: Sequence[str] | None = None):
    return load_targets(read_table(spark, root, "target_specs"), features)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _selected(spark: SparkSession, root: str, split: str = DEFAULT_SPLIT, year: str = DEFAULT_YEAR) -> DataFrame:
    return rec.select_filings_for_year(_records(spark, root), split, year)


def _selected_records(spark: SparkSession, root: str, selected: DataFrame) -> DataFrame:
    return _records(spark, root).join(selected.select("rec_id"), "rec_id", "left_semi")


def _scored(spark: SparkSession, root: str, records: DataFrame, targets, model: str = semantic.DEFAULT_MODEL) -> DataFrame:
    cands = lexical.lexical_candidates(records, targets, keep=("filename",))
    vectors = semantic.current_vectors(read_table(spark, root, "passage_vectors"), model)
    kv = semantic.keyword_vector_sets(read_table(spark, root, "keyword_vectors"), targets, model)
    return semantic.score_candidates(cands, vectors, kv)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return replies.parse_model_replies(_replies(spark, root))


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return replies.resolve_feature_values(_parsed(spark, root))


def _grid(spark: SparkSession, root: str, features: Sequence[str] = DEFAULT_FEATURES, year: str = DEFAULT_YEAR) -> DataFrame:
    return values.complete_value_grid(_selected(spark, root, DEFAULT_SPLIT, year), _resolved(spark, root), features, year)


# ----------------------------------------------------------------- sources

def scan_manifest_records(spark: SparkSession, root: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Records matched by each usable manifest entry, tagged with the entry's split."""
    entries = mf.parse_manifest(read_table(spark, root, "manifest_entries"), year)
    matched = mf.scan_manifest_records(_records(spark, root).select("rec_id", "src_file"), entries)
    _written(mf.manifest_issues(matched, entries, (DEFAULT_SPLIT,)), "manifest-issues")
    return matched


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Validity and first failing reason per record; routes records to clean and quarantine tables."""
    records = _records(spark, root)
    base = work_dir(spark, "records")
    rec.route_records(records, f"{base}/clean", f"{base}/quarantine")
    return rec.validate_records(records)


def select_filings_for_year(spark: SparkSession, root: str) -> DataFrame:
    """The test-split filings of 2018, one record per filename, in source order."""
    return _selected(spark, root)


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    """Line passages of every record, written as the chunk table."""
    return _written(chunks.chunk_documents(_records(spark, root)), "chunks").select(
        "rec_id", "section", "line_idx", "chunk_key", "content", "n_tokens", "is_long"
    )


# ----------------------------------------------------------------- gates

def lexical_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Keyword-gate candidates with fallback, for every record and target."""
    return lexical.lexical_candidates(_records(spark, root), _targets(spark, root)).select(
        "rec_id", "chunk_key", "feature", "is_fallback"
    )


_SCORE_COLUMNS = ("rec_id", "filename", "chunk_key", "feature", "is_fallback", "has_vector", "max_score", "threshold")


def _scores_written(scored: DataFrame) -> DataFrame:
    """The candidate scores (keys and numbers, no text), written once for several readers.

    The side outputs and the gate then read the stored table instead of
    re-running the term and vector work, and a lost executor recomputes
    nothing upstream of it.
    """
    return _written(scored.select(*_SCORE_COLUMNS), "candidate-scores")


def semantic_gate(spark: SparkSession, root: str) -> DataFrame:
    """Lexical candidates whose best keyword cosine is above the target threshold."""
    scored = _scores_written(_scored(spark, root, _records(spark, root), _targets(spark, root)))
    _written(semantic.missing_vector_counts(scored), "missing-vectors")
    return semantic.semantic_gate(scored).select("rec_id", "chunk_key", "feature", "max_score", "is_fallback")


def _gated_selected(spark: SparkSession, root: str, year: str = DEFAULT_YEAR):
    selected = _selected(spark, root, DEFAULT_SPLIT, year)
    targets = _targets(spark, root)
    scored = _scored(spark, root, _selected_records(spark, root, selected), targets)
    return selected, targets, scored


def build_requests(spark: SparkSession, root: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Prompts for every gated passage of the selected filings, written before any call."""
    _, targets, scored = _gated_selected(spark, root, year)
    gated = semantic.semantic_gate(scored)
    return _written(req.build_requests(gated, targets, year), "requests")


def resume_pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that still need a model call after a stopped run."""
    return req.resume_pending_requests(build_requests(spark, root), _replies(spark, root))


# ----------------------------------------------------------------- replies and values

def parse_model_replies(spark: SparkSession, root: str) -> DataFrame:
    """Analysis, value and status of every distinct logged call."""
    return _parsed(spark, root)


def resolve_feature_values(spark: SparkSession, root: str) -> DataFrame:
    """Final value per filing and target: the accepted passage last in document order."""
    return _resolved(spark, root)


def complete_value_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every selected filing x requested target, empty when unresolved; written as the values table."""
    return _written(_grid(spark, root), "values")


def collect_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Latest analysis of every consulted passage, failures included; written as the evidence table."""
    return _written(replies.collect_evidence(_parsed(spark, root)), "evidence")


def count_processed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Passages sent to the model per grid filing and target."""
    return values.count_processed_chunks(_grid(spark, root), replies.collect_evidence(_parsed(spark, root)))


def pivot_values_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per filing with a column per target; also written as a wide CSV."""
    from ledgerlens.sinks.csv import write_csv

    wide = values.pivot_values_wide(_grid(spark, root), DEFAULT_FEATURES, DEFAULT_YEAR)
    path = work_dir(spark, "values-wide") + "/values_wide.csv"
    write_csv(wide.orderBy("Filename"), path)
    return wide


def write_values_csv(spark: SparkSession, root: str) -> DataFrame:
    """The long values CSV, written and returned as strings."""
    from ledgerlens.sinks.csv import write_values_csv as write

    path = work_dir(spark, "values-csv") + "/values.csv"
    return write(_written(_grid(spark, root), "values-grid"), DEFAULT_FEATURES, path)


def write_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """The analysis text report, written and returned line by line."""
    from ledgerlens.sinks.reports import analysis_report_lines, write_report

    parsed = _parsed(spark, root)
    evidence = replies.collect_evidence(parsed)
    counts = values.count_processed_chunks(_grid(spark, root), evidence)
    lines = analysis_report_lines(counts, evidence, DEFAULT_FEATURES)
    path = work_dir(spark, "analysis-report") + "/feature_analysis.txt"
    return write_report(lines, path)


def write_values_report(spark: SparkSession, root: str) -> DataFrame:
    """The final-values text report, written and returned line by line."""
    from ledgerlens.sinks.reports import values_report_lines, write_report

    lines = values_report_lines(_grid(spark, root), DEFAULT_FEATURES)
    path = work_dir(spark, "values-report") + "/feature_values.txt"
    return write_report(lines, path)


def funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each stage per selected filing and target."""
    selected, targets, scored = _gated_selected(spark, root)
    scored = _scores_written(scored)
    sel_records = _selected_records(spark, root, selected)
    parsed = _parsed(spark, root)
    return audit.funnel_counts(
        selected.select("rec_id", "filename"),
        chunks.chunk_documents(sel_records),
        scored,
        semantic.semantic_gate(scored),
        replies.collect_evidence(parsed),
        replies.current_replies(parsed),
        [t.feature for t in targets],
    )


def document_status(spark: SparkSession, root: str) -> DataFrame:
    """Where extraction ran dry for each selected filing."""
    return audit.document_status(funnel_counts(spark, root))


# ----------------------------------------------------------------- term statistics

def _terms(spark: SparkSession, root: str, records: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    return lexical.passage_terms(records if records is not None else _records(spark, root), keep=keep)


def document_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct terms per record with their long-passage document frequency."""
    return lexical.document_vocabulary(_records(spark, root))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per-document smoothed, L2-normalized TF-IDF weights of every long passage."""
    return lexical.tfidf_weights(_records(spark, root))


def keyword_scores(spark: SparkSession, root: str) -> DataFrame:
    """Keyword score of every long passage for every target."""
    return lexical.keyword_scores(spark, _records(spark, root), _targets(spark, root))


def top_terms_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Ten terms of largest total weight per record."""
    return lexical.top_terms_per_document(_records(spark, root))


def corpus_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Filings and long passages using each term, one record per filename."""
    records = _records(spark, root)
    last = rec.last_in_source_order(records).select("rec_id")
    return lexical.corpus_term_frequency(records.join(last, "rec_id", "left_semi"))


def keyword_hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Records and passages each target keyword matches, and whether it can match at all."""
    return lexical.keyword_hit_rates(spark, _terms(spark, root), _targets(spark, root))


def passage_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms of every long passage: words without stop words, then their bigrams."""
    return _terms(spark, root).select("rec_id", "chunk_key", "terms")


def document_keyword_matches(spark: SparkSession, root: str) -> DataFrame:
    """Target keywords present in each record's vocabulary, with the long passages holding them."""
    return lexical.document_keyword_matches(_terms(spark, root), _targets(spark, root))


def fallback_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of documents per target and fiscal year that fell back to all long passages."""
    cands = lexical.lexical_candidates(_records(spark, root), _targets(spark, root), keep=("filename",))
    return lexical.fallback_share(cands)


# ----------------------------------------------------------------- reply log statistics

def dedupe_reply_log(spark: SparkSession, root: str) -> DataFrame:
    """The reply log with twice-written rows collapsed; written as the deduplicated log."""
    return _written(replies.dedupe_reply_log(_replies(spark, root)), "reply-log-dedup")


def retry_chains(spark: SparkSession, root: str) -> DataFrame:
    """Calls, failures, runs and first success per request."""
    return replies.retry_chains(_replies(spark, root))


def reply_status_by_run_model(spark: SparkSession, root: str) -> DataFrame:
    """Status mix of the replies of each run and model."""
    return replies.reply_status_by_run_model(_replies(spark, root))


def latency_quantiles_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 call latency per model and target."""
    return replies.latency_quantiles_by_model(_replies(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per batch run."""
    return replies.run_summary(_replies(spark, root))


def daily_reply_windows(spark: SparkSession, root: str) -> DataFrame:
    """Calls, failures and mean latency per model and UTC day."""
    return replies.daily_reply_windows(_replies(spark, root))


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often two chat models give the same accepted value."""
    log = _replies(spark, root)
    return replies.model_agreement(replies.chat_models(log), replies.parse_with_log(log))


# ----------------------------------------------------------------- value checks

def value_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Filings whose accepted passages disagree on a target's value."""
    parsed = _parsed(spark, root)
    return values.value_conflicts(parsed, replies.resolve_feature_values(parsed))


def majority_vote_values(spark: SparkSession, root: str) -> DataFrame:
    """The value most passages agree on, next to the last-passage value."""
    parsed = _parsed(spark, root)
    return values.majority_vote_values(parsed, replies.resolve_feature_values(parsed))


def normalize_money_values(spark: SparkSession, root: str) -> DataFrame:
    """Resolved revenue and loss texts as dollar amounts."""
    return values.normalize_money_values(_resolved(spark, root))


def industry_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Filings per folded industry label."""
    return values.industry_label_counts(_resolved(spark, root))


def value_provenance(spark: SparkSession, root: str) -> DataFrame:
    """The passage of the latest delivery that supplied each resolved value."""
    records = _records(spark, root)
    latest = rec.latest_delivery(records)
    latest_chunks = chunks.chunk_documents(records.join(latest.select("rec_id"), "rec_id", "left_semi"))
    return values.value_provenance(_resolved(spark, root), latest, latest_chunks)


def value_coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of filings per fiscal year and target with a resolved value."""
    return values.value_coverage_by_year(_records(spark, root), _resolved(spark, root), DEFAULT_FEATURES)


def accepted_replies(spark: SparkSession, root: str) -> DataFrame:
    """The current reply of every requested passage whose value was accepted (status ok)."""
    return (
        replies.current_replies(_parsed(spark, root))
        .filter(F.col("status") == OK)
        .select("reply_id", "filename", "chunk_key", "feature", "run_id", "requested_at", "feature_value")
    )


# ----------------------------------------------------------------- corpus audits

def filings_by_year_split(spark: SparkSession, root: str) -> DataFrame:
    """Corpus size per fiscal year and split."""
    return corpus.filings_by_year_split(_records(spark, root))


def filing_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per company, fiscal years missing between its first and last filing."""
    return corpus.filing_year_gaps(_records(spark, root))


def section_presence_stats(spark: SparkSession, root: str) -> DataFrame:
    """How often each section is missing, empty or filled, and how long it runs."""
    records = _records(spark, root)
    return corpus.section_presence_stats(records, chunks.chunk_documents(records))


def oversize_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Long passages cut by the prompt limit."""
    return corpus.oversize_chunks(chunks.chunk_documents(_records(spark, root)))


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Long passages repeated verbatim across many filings."""
    return corpus.boilerplate_lines(chunks.chunk_documents(_records(spark, root), keep=("filename",)))


def redelivered_filings(spark: SparkSession, root: str) -> DataFrame:
    """Filings delivered more than once, and whether the deliveries differ."""
    return corpus.redelivered_filings(_records(spark, root))


def changed_sections(spark: SparkSession, root: str) -> DataFrame:
    """Sections changed by each re-delivery against the delivery before it."""
    return corpus.changed_sections(_records(spark, root))


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that arrived after a newer fiscal year of the same company."""
    return corpus.late_records(_records(spark, root))


def _latest_long_chunks(records: DataFrame):
    latest = rec.latest_delivery(records)
    current = records.join(latest.select("rec_id"), "rec_id", "left_semi")
    return latest, chunks.long_chunks(current)


def orphan_replies(spark: SparkSession, root: str) -> DataFrame:
    """Replies pointing at no current filing or passage."""
    latest, long_current = _latest_long_chunks(_records(spark, root))
    return corpus.orphan_replies(_replies(spark, root), latest, long_current)


def stale_replies(spark: SparkSession, root: str) -> DataFrame:
    """Current replies on text that a later delivery of the filing rewrote."""
    records = _records(spark, root)
    superseded = _written(history.superseded_deliveries(records), "superseded-deliveries")
    wanted = superseded.select(F.explode(F.array("read_rec_id", "rec_id")).alias("rec_id")).distinct()
    passages = _written(chunks.chunk_documents(records.join(wanted, "rec_id", "left_semi")), "redelivered-passages")
    return history.stale_replies(_parsed(spark, root), superseded, passages)


# ----------------------------------------------------------------- values over runs and years

def value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each final value and the runs between which it stood; written as the history table."""
    return _written(history.value_history(_parsed(spark, root)), "value-history")


def company_year_panel(spark: SparkSession, root: str) -> DataFrame:
    """Extracted facts per company and fiscal year; written as the panel table."""
    return _written(history.company_year_panel(_records(spark, root), _resolved(spark, root)), "company-year-panel")


def request_cost_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Prompt characters sent and cut off per run and model, and for the requests still to be made."""
    records = _records(spark, root)
    pending = resume_pending_requests(spark, root)
    return req.request_cost_estimate(_replies(spark, root), pending, rec.latest_delivery(records), chunks.long_chunks(records), _targets(spark, root))


# ----------------------------------------------------------------- vector audits and tuning

def embedding_backlog(spark: SparkSession, root: str, model: str = semantic.DEFAULT_MODEL) -> DataFrame:
    """Long passages still lacking a vector from the current encoder; written for the embedder."""
    backlog = vectors.embedding_backlog(
        chunks.long_chunks(_records(spark, root)), read_table(spark, root, "passage_vectors"), model
    )
    return _written(backlog, "embedding-backlog")


def vector_health(spark: SparkSession, root: str) -> DataFrame:
    """Stored vectors that cannot be scored, with the problem found."""
    return vectors.vector_health(read_table(spark, root, "passage_vectors"), chunks.long_chunks(_records(spark, root)))


def store_vectors_by_text(spark: SparkSession, root: str, model: str = semantic.DEFAULT_MODEL) -> DataFrame:
    """One stored vector per distinct passage text; writes the store and the texts that still need encoding."""
    known = semantic.current_vectors(read_table(spark, root, "passage_vectors"), model)
    texts = _written(vectors.vectors_by_text(chunks.long_chunks(_records(spark, root)), known), "vectors-by-text")
    keyed = texts.select(F.lit(model).alias("model"), vectors.text_digest(F.col("content")).alias("text_key"), "content", "vector")
    keyed.where("vector IS NOT NULL").drop("content").write.parquet(work_dir(spark, "vector-store"))
    keyed.where("vector IS NULL").drop("vector").write.parquet(work_dir(spark, "texts-to-encode"))
    return texts


def suggest_keywords(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Terms that mark the passages whose replies gave a target's value, as proposals for its keywords."""
    current = replies.current_replies(replies.parse_model_replies(_replies(spark, root)))
    latest = rec.latest_delivery(_records(spark, root))
    answered = current.select("filename", "chunk_key", "feature", (F.col("status") == OK).alias("positive")).join(latest, "filename")
    return lexical.suggest_keywords(lexical.passage_terms(_records(spark, root)), answered, _targets(spark, root), k)


def candidate_keyword_cosines(spark: SparkSession, root: str, model: str = semantic.DEFAULT_MODEL) -> DataFrame:
    """Cosine of every lexical candidate that has a vector against each keyword of its target."""
    targets = _targets(spark, root)
    cands = lexical.lexical_candidates(_records(spark, root), targets).select("rec_id", "chunk_key", "feature")
    vecs = semantic.current_vectors(read_table(spark, root, "passage_vectors"), model)
    sets = semantic.keyword_vector_sets(read_table(spark, root, "keyword_vectors"), targets, model)
    return semantic.cosine_pairs(cands.join(vecs, ["rec_id", "chunk_key"]), sets).select(
        "rec_id", "chunk_key", "feature", "keyword", "cosine"
    )


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Candidates kept per target at thresholds 0.00-0.95."""
    return semantic.threshold_sweep(_scored(spark, root, _records(spark, root), _targets(spark, root)))


def threshold_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per target the semantic threshold with the best F1 against accepted replies."""
    scored = _scored(spark, root, _records(spark, root), _targets(spark, root)).filter("has_vector")
    current = replies.current_replies(_parsed(spark, root)).select(
        "filename", "chunk_key", "feature", (F.col("status") == OK).alias("label")
    )
    labelled = scored.join(current, ["filename", "chunk_key", "feature"])
    return semantic.threshold_calibration(labelled)


def semantic_gate_agreement(spark: SparkSession, root: str, model: str = semantic.DEFAULT_MODEL) -> DataFrame:
    """How often the keyword gate and the semantic gate disagree, per target."""
    targets = _targets(spark, root)
    hits = lexical.with_hits(_terms(spark, root), targets)
    vecs = semantic.current_vectors(read_table(spark, root, "passage_vectors"), model)
    kv = semantic.keyword_vector_sets(read_table(spark, root, "keyword_vectors"), targets, model)
    return semantic.semantic_gate_agreement(hits, vecs, kv, targets)


def nearest_passages_per_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Exact ten most similar stored passages per target keyword."""
    return semantic.nearest_passages_per_keyword(
        read_table(spark, root, "passage_vectors"), read_table(spark, root, "keyword_vectors")
    )


# ----------------------------------------------------------------- learned views of the vectors

def _current_model_vectors(spark: SparkSession, root: str, model: str = semantic.DEFAULT_MODEL) -> DataFrame:
    return read_table(spark, root, "passage_vectors").filter(F.col("model") == model).dropDuplicates(["rec_id", "chunk_key"])


def approx_nearest_passages(spark: SparkSession, root: str, model: str = semantic.DEFAULT_MODEL) -> DataFrame:
    """Approximate ten most similar passages per keyword from an inverted-file index."""
    from ledgerlens.operators.learning import ivf_nearest

    kws = semantic.keyword_vector_rows(read_table(spark, root, "keyword_vectors"), model)
    return ivf_nearest(_current_model_vectors(spark, root, model), kws)


def cluster_passage_vectors(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Topic clusters of the stored passage vectors by k-means; the model is saved."""
    from ledgerlens.operators.learning import cluster_passage_vectors as fit

    assignments, model = fit(_current_model_vectors(spark, root), k=k)
    model.write().overwrite().save(work_dir(spark, "kmeans-model"))
    return assignments


def value_passage_classifier(spark: SparkSession, root: str, model: str = semantic.DEFAULT_MODEL) -> DataFrame:
    """Probability that a passage yields an accepted value, learned from past replies.

    Trains on labelled passages of even ``rec_id``, saves the model and writes
    the held-out (odd ``rec_id``) area under the ROC curve next to it.
    """
    from ledgerlens.operators.learning import score_passages, train_value_classifier

    vecs = _current_model_vectors(spark, root, model)
    names = _records(spark, root).select("rec_id", "filename")
    current = replies.current_replies(_parsed(spark, root)).groupBy("filename", "chunk_key").agg(
        F.bool_or(F.col("status") == OK).alias("label")
    )
    labelled = vecs.join(names, "rec_id").join(current, ["filename", "chunk_key"])
    kw = semantic.keyword_vector_rows(read_table(spark, root, "keyword_vectors"), model)
    clf, auc = train_value_classifier(labelled, kw)
    base = work_dir(spark, "value-classifier")
    clf.write().overwrite().save(f"{base}/model")
    spark.createDataFrame([(float(auc),)], "held_out_auc double").write.mode("overwrite").parquet(f"{base}/metrics")
    return score_passages(clf, vecs, kw)


def near_duplicate_filings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of filings whose latest deliveries share almost all long passages."""
    from ledgerlens.operators.duplicates import near_duplicate_pairs, shingles

    records = _records(spark, root)
    latest = rec.latest_delivery(records).select("rec_id")
    long_latest = chunks.long_chunks(records.join(latest, "rec_id", "left_semi"), keep=("filename",))
    return near_duplicate_pairs(_written(shingles(long_latest), "shingles"))


# ----------------------------------------------------------------- model stages

def _offline_encoder_factory(width: int = 16):
    from functools import partial

    from ledgerlens.models.encoders import HashingEncoder

    stops = lexical.default_stop_words()
    return partial(HashingEncoder, width, stops), HashingEncoder(width).name


def _offline_client_factory():
    from ledgerlens.models.clients import RuleClient

    return RuleClient


def embed_passages(spark: SparkSession, root: str) -> DataFrame:
    """Embed every long passage that has no vector for the current encoder, and store the vectors.

    The encoder here is the offline hashing encoder; pass a real one through
    :func:`ledgerlens.plans.extraction.embed_passages` in production.
    """
    from ledgerlens.plans.extraction import embed_passages as embed

    factory, name = _offline_encoder_factory()
    records = _records(spark, root)
    long_all = chunks.long_chunks(records)
    backlog = vectors.embedding_backlog(long_all, read_table(spark, root, "passage_vectors"), name)
    todo = long_all.join(backlog.select("rec_id", "chunk_key"), ["rec_id", "chunk_key"], "left_semi")
    return _written(embed(todo, factory, name), "passage-vectors-new")


def call_extraction_model(spark: SparkSession, root: str, run_id: str = "run-resume") -> DataFrame:
    """Send the still-pending requests to the chat model and append every reply to a log copy."""
    from ledgerlens.plans.extraction import call_extraction_model as call

    requests = build_requests(spark, root)
    todo = requests.join(
        req.resume_pending_requests(requests, _replies(spark, root)).select("rec_id", "chunk_key", "feature"),
        ["rec_id", "chunk_key", "feature"],
        "left_semi",
    )
    log_path = work_dir(spark, "reply-log")
    _replies(spark, root).withColumn("batch", F.lit(0)).write.partitionBy("run_id", "batch").parquet(log_path)
    return call(_written(todo, "pending-requests"), _offline_client_factory(), log_path, run_id)


def extract_features(spark: SparkSession, root: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """The whole run for the test filings of a year with the offline encoder and client.

    Returns the values; the analysis of every passage consulted is written beside them.
    """
    from ledgerlens.plans.extraction import extract_features as run

    factory, name = _offline_encoder_factory()
    out = run(
        _records(spark, root),
        read_table(spark, root, "manifest_entries"),
        _targets(spark, root, DEFAULT_FEATURES),
        year,
        factory,
        name,
        _offline_client_factory(),
        work_dir(spark, "extraction-log"),
        run_id="run-extract",
    )
    _written(out["evidence"], "extraction-evidence")
    return out["values"]
