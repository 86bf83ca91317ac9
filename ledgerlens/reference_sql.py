"""DuckDB SQL stating what some queries return, used to test the Spark jobs.

Each statement runs over the filing tables registered as views under their
table names.  Only queries whose result plain SQL can state exactly are
listed; queries that depend on strict JSON parsing or approximate methods are
tested against brute-force versions instead.
"""

from __future__ import annotations

# Section columns of a delivered record, in the order of the report items.
SECTIONS = [
    "section_1", "section_1A", "section_1B", "section_2", "section_3", "section_4", "section_5",
    "section_6", "section_7", "section_7A", "section_8", "section_9", "section_9A", "section_9B",
    "section_10", "section_11", "section_12", "section_13", "section_14", "section_15",
]

# Python's white-space set: Unicode space separators, U+0009-U+000D, U+001C-U+001F, U+0085.
WS = r"[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


WELL_FORMED = r"'^(\d+)_(\d{4})\.htm$'"

CHUNKS_CTE = f"""
sections AS (
    SELECT rec_id, section, text
    FROM (UNPIVOT report_records ON {", ".join(SECTIONS)} INTO NAME section VALUE text)
    WHERE text IS NOT NULL AND text <> ''
),
lines AS (
    SELECT rec_id, section,
           UNNEST(string_split(text, chr(10))) AS line,
           UNNEST(range(len(string_split(text, chr(10))))) AS line_idx
    FROM sections
),
chunks AS (
    SELECT rec_id, section, CAST(line_idx AS INTEGER) AS line_idx,
           section || '_line_' || CAST(line_idx AS VARCHAR) AS chunk_key,
           content,
           CAST(len(regexp_extract_all(content, '[^\\p{{Z}}\\x{{09}}-\\x{{0D}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+')) AS INTEGER) AS n_tokens
    FROM (SELECT *, {_strip("line")} AS content FROM lines)
    WHERE content <> ''
)"""

CHUNK_DOCUMENTS = f"""
WITH {CHUNKS_CTE}
SELECT rec_id, section, line_idx, chunk_key, content, n_tokens, n_tokens > 5 AS is_long FROM chunks
"""

_ANY_TEXT = " OR ".join(f"coalesce({_strip(c)}, '') <> ''" for c in SECTIONS)

VALIDATE_RECORDS = f"""
SELECT rec_id, reason IS NULL AS valid, reason, year_mismatch
FROM (
    SELECT rec_id,
           CASE WHEN filename IS NULL OR {_strip("filename")} = '' THEN 'no_filename'
                WHEN NOT regexp_matches({_strip("filename")}, {WELL_FORMED}) THEN 'bad_filename'
                WHEN NOT ({_ANY_TEXT}) THEN 'no_sections'
           END AS reason,
           CASE WHEN filename IS NOT NULL AND regexp_matches({_strip("filename")}, {WELL_FORMED}) AND year IS NOT NULL
                THEN {_strip("year")} <> regexp_extract({_strip("filename")}, {WELL_FORMED}, 2)
           END AS year_mismatch
    FROM report_records
)
"""

SELECT_FILINGS_FOR_YEAR = """
WITH kept AS (
    SELECT rec_id, filename, year, src_file, src_line FROM report_records
    WHERE split = 'test' AND (contains(coalesce(filename, ''), '2018') OR contains(coalesce(year, ''), '2018'))
),
last AS (
    SELECT * FROM kept
    QUALIFY filename IS NULL OR row_number() OVER (PARTITION BY filename ORDER BY src_file DESC, src_line DESC) = 1
)
SELECT rec_id, filename, year, row_number() OVER (ORDER BY src_file, src_line) AS source_pos FROM last
"""

DEDUPE_REPLY_LOG = """
SELECT reply_id, any_value(run_id) AS run_id, any_value(filename) AS filename, any_value(chunk_key) AS chunk_key,
       any_value(feature) AS feature, any_value(model) AS model, any_value(requested_at) AS requested_at,
       any_value(latency_ms) AS latency_ms, any_value(raw_reply) AS raw_reply, any_value(error) AS error,
       count(*) AS n_copies
FROM model_replies GROUP BY reply_id
"""

_CALLS = "(SELECT DISTINCT * FROM model_replies)"

RETRY_CHAINS = f"""
SELECT filename, chunk_key, feature, count(*) AS n_calls,
       count(*) FILTER (WHERE error IS NOT NULL OR raw_reply IS NULL) AS n_failed,
       count(DISTINCT run_id) AS n_runs, min(requested_at) AS first_at, max(requested_at) AS last_at,
       min(requested_at) FILTER (WHERE error IS NULL AND raw_reply IS NOT NULL) AS first_success_at
FROM {_CALLS} GROUP BY filename, chunk_key, feature
"""

DAILY_REPLY_WINDOWS = f"""
SELECT date_trunc('day', requested_at) AS window_start, model, count(*) AS n_calls,
       count(*) FILTER (WHERE error IS NOT NULL OR raw_reply IS NULL) AS n_failed,
       avg(latency_ms) AS mean_latency_ms
FROM {_CALLS} GROUP BY ALL
"""

FILINGS_BY_YEAR_SPLIT = f"""
SELECT fiscal_year, split, count(*) AS n_records, count(DISTINCT filename) AS n_filings,
       count(DISTINCT cik) AS n_companies,
       count(*) FILTER (WHERE year IS NOT NULL AND {_strip("year")} <> fiscal_year) AS n_year_mismatch
FROM (SELECT *, CASE WHEN regexp_matches(filename, {WELL_FORMED}) THEN regexp_extract(filename, {WELL_FORMED}, 2) END AS fiscal_year
      FROM report_records)
GROUP BY fiscal_year, split
"""

FILING_YEAR_GAPS = f"""
WITH y AS (
    SELECT DISTINCT regexp_extract(filename, {WELL_FORMED}, 1) AS company,
           CAST(regexp_extract(filename, {WELL_FORMED}, 2) AS INTEGER) AS fy
    FROM report_records WHERE regexp_matches(filename, {WELL_FORMED})
)
SELECT company, min(fy) AS first_year, max(fy) AS last_year, CAST(count(*) AS INTEGER) AS n_years,
       list_sort(list_filter(range(min(fy), max(fy) + 1), lambda x: NOT list_contains(list(fy), x))) AS missing_years
FROM y GROUP BY company
"""

REDELIVERED_FILINGS = f"""
SELECT filename, count(*) AS n_deliveries,
       count(DISTINCT struct_pack({", ".join(f"{c} := {c}" for c in SECTIONS)})) AS n_distinct_content,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       arg_max(rec_id, (ingested_at, rec_id)) AS latest_rec_id
FROM report_records WHERE filename IS NOT NULL
GROUP BY filename HAVING count(*) >= 2
"""

LATE_RECORDS = f"""
WITH r AS (
    SELECT rec_id, ingested_at, regexp_extract(filename, {WELL_FORMED}, 1) AS company,
           CAST(regexp_extract(filename, {WELL_FORMED}, 2) AS INTEGER) AS fiscal_year
    FROM report_records WHERE regexp_matches(filename, {WELL_FORMED})
),
n AS (
    SELECT a.rec_id, min(b.ingested_at) AS newer_first
    FROM r a JOIN r b ON a.company = b.company AND b.fiscal_year > a.fiscal_year AND b.ingested_at < a.ingested_at
    GROUP BY a.rec_id
)
SELECT r.rec_id, r.company, r.fiscal_year, r.ingested_at,
       CAST(floor((epoch_us(r.ingested_at) - epoch_us(n.newer_first)) / 86400000000.0) AS INTEGER) AS lag_days
FROM r JOIN n USING (rec_id)
"""

SECTION_PRESENCE_STATS = f"""
WITH {CHUNKS_CTE},
vals AS (
    SELECT section, text FROM report_records UNPIVOT INCLUDE NULLS (text FOR section IN ({", ".join(SECTIONS)}))
),
per AS (
    SELECT section, count(*) FILTER (WHERE text IS NULL) AS n_null, count(*) FILTER (WHERE text = '') AS n_empty,
           count(*) FILTER (WHERE text <> '') AS n_filled, CAST(max(length(text)) FILTER (WHERE text <> '') AS INTEGER) AS max_chars
    FROM vals GROUP BY section
),
lc AS (SELECT section, count(*) AS total_lines, count(*) FILTER (WHERE n_tokens > 5) AS total_long FROM chunks GROUP BY section)
SELECT per.section, n_null, n_empty, n_filled, coalesce(total_lines, 0) AS total_lines, coalesce(total_long, 0) AS total_long, max_chars
FROM per LEFT JOIN lc USING (section)
"""

OVERSIZE_CHUNKS = f"""
WITH {CHUNKS_CTE}
SELECT rec_id, chunk_key, CAST(length(content) AS INTEGER) AS n_chars, CAST(length(content) - 4000 AS INTEGER) AS cut_chars,
       substring(content, 3981, 20) AS kept_tail
FROM chunks WHERE n_tokens > 5 AND length(content) > 4000
"""

BOILERPLATE_LINES = f"""
WITH {CHUNKS_CTE}
SELECT content, count(DISTINCT filename) AS n_filings, count(*) AS n_chunks
FROM chunks JOIN report_records USING (rec_id)
WHERE n_tokens > 5 AND filename IS NOT NULL
GROUP BY content HAVING count(DISTINCT filename) >= 5
"""

# Spark's default English stop-word list (the library's default stop list), in its own order.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
it its itself they them their theirs themselves what which who whom this that these those am is are was were be
been being have has had having do does did doing a an the and but if or because as until while of at by for with
about against between into through during before after above below to from up down in out on off over under
again further then once here there when where why how all any both each few more most other some such no nor not
only own same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd
he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot
could here's how's let's ought that's there's what's when's where's who's why's would
""".split()

_STOPS = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
MODEL = "'encoder-mini-384'"
_FISCAL_YEAR = f"CASE WHEN regexp_matches(filename, {WELL_FORMED}) THEN regexp_extract(filename, {WELL_FORMED}, 2) END"

# Long passages with their terms: lower-cased word runs, stop words dropped, then bigrams.
TERMS_CTE = f"""{CHUNKS_CTE},
words AS (
    SELECT rec_id, chunk_key, section, line_idx, content,
           list_filter(regexp_extract_all(lower(content), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                       lambda x: NOT list_contains({_STOPS}, x)) AS w
    FROM chunks WHERE n_tokens > 5
),
long_terms AS (
    SELECT rec_id, chunk_key, section, line_idx, content,
           list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS terms
    FROM words
),
kw AS (SELECT DISTINCT feature, keyword FROM (SELECT feature, UNNEST(keywords) AS keyword FROM target_specs)),
hits AS (
    SELECT t.rec_id, t.chunk_key, s.feature, list_has_any(t.terms, list_distinct(s.keywords)) AS hit
    FROM long_terms t CROSS JOIN target_specs s
),
candidates AS (
    SELECT h.rec_id, h.chunk_key, h.feature, NOT h.hit AS is_fallback
    FROM hits h JOIN (SELECT rec_id, feature, bool_or(hit) AS any_hit FROM hits GROUP BY ALL) d USING (rec_id, feature)
    WHERE h.hit OR NOT d.any_hit
)"""

TFIDF_CTE = f"""{TERMS_CTE},
tf AS (SELECT rec_id, chunk_key, term, count(*) AS tf FROM (SELECT rec_id, chunk_key, UNNEST(terms) AS term FROM long_terms) GROUP BY ALL),
nl AS (SELECT rec_id, count(*) AS n FROM long_terms GROUP BY rec_id),
dfs AS (SELECT rec_id, term, count(*) AS df FROM tf GROUP BY ALL),
raw AS (
    SELECT rec_id, chunk_key, term, tf, tf * (ln((1.0 + n) / (1.0 + df)) + 1.0) AS raw
    FROM tf JOIN dfs USING (rec_id, term) JOIN nl USING (rec_id)
),
weights AS (SELECT rec_id, chunk_key, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY rec_id, chunk_key)) AS weight FROM raw)"""

LEXICAL_CANDIDATES = f"""
WITH {TERMS_CTE}
SELECT rec_id, chunk_key, feature, is_fallback FROM candidates
"""

DOCUMENT_VOCABULARY = f"""
WITH {TERMS_CTE}
SELECT rec_id, term, count(*) AS df FROM (SELECT rec_id, UNNEST(list_distinct(terms)) AS term FROM long_terms) GROUP BY ALL
"""

TFIDF_WEIGHTS = f"""
WITH {TFIDF_CTE}
SELECT rec_id, chunk_key, term, tf, weight FROM weights
"""

KEYWORD_SCORES = f"""
WITH {TFIDF_CTE},
sc AS (SELECT w.rec_id, w.chunk_key, kw.feature, sum(w.weight) AS score FROM weights w JOIN kw ON w.term = kw.keyword GROUP BY ALL)
SELECT t.rec_id, t.chunk_key, s.feature, coalesce(sc.score, 0.0) AS score
FROM long_terms t CROSS JOIN target_specs s
LEFT JOIN sc ON sc.rec_id = t.rec_id AND sc.chunk_key = t.chunk_key AND sc.feature = s.feature
"""

TOP_TERMS_PER_DOCUMENT = f"""
WITH {TFIDF_CTE}
SELECT rec_id, CAST(rank AS INTEGER) AS rank, term, total FROM (
    SELECT rec_id, term, total, row_number() OVER (PARTITION BY rec_id ORDER BY total DESC, term) AS rank
    FROM (SELECT rec_id, term, sum(weight) AS total FROM weights GROUP BY ALL)
) WHERE rank <= 10
"""

CORPUS_TERM_FREQUENCY = f"""
WITH {TERMS_CTE},
docs AS (
    SELECT rec_id, filename FROM report_records WHERE filename IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY src_file DESC, src_line DESC) = 1
)
SELECT term, count(DISTINCT filename) AS n_filings, count(*) AS n_chunks
FROM (SELECT rec_id, UNNEST(list_distinct(terms)) AS term FROM long_terms) JOIN docs USING (rec_id)
GROUP BY term
"""

KEYWORD_HIT_RATES = f"""
WITH {TERMS_CTE},
per AS (
    SELECT kw.feature, kw.keyword, count(DISTINCT t.rec_id) AS n_docs, count(*) AS n_chunks
    FROM long_terms t JOIN kw ON list_contains(t.terms, kw.keyword) GROUP BY ALL
)
SELECT kw.feature, kw.keyword, coalesce(n_docs, 0) AS n_docs, coalesce(n_chunks, 0) AS n_chunks,
       regexp_full_match(kw.keyword, '[\\p{{Ll}}\\p{{Nd}}_]{{2,}}( [\\p{{Ll}}\\p{{Nd}}_]{{2,}})?') AS can_match
FROM kw LEFT JOIN per USING (feature, keyword)
"""

FALLBACK_SHARE = f"""
WITH {TERMS_CTE},
per AS (SELECT rec_id, feature, bool_or(is_fallback) AS fb, count(*) AS n_rows FROM candidates GROUP BY ALL)
SELECT feature, fiscal_year, count(*) AS n_docs, count(*) FILTER (WHERE fb) AS n_fallback,
       count(*) FILTER (WHERE fb) / count(*) AS share, coalesce(sum(n_rows) FILTER (WHERE fb), 0) AS fallback_chunks
FROM (SELECT per.*, {_FISCAL_YEAR} AS fiscal_year FROM per JOIN report_records USING (rec_id))
GROUP BY feature, fiscal_year
"""


def _cosine(v: str, k: str) -> str:
    """Cosine in double; 0 for a width mismatch, a missing element, a zero norm or NaN."""
    d = (
        f"CASE WHEN len({v}) = len({k}) AND list_count({v}) = len({v}) AND list_count({k}) = len({k}) "
        f"THEN list_sum(list_transform(range(1, len({v}) + 1), lambda i: {v}[i] * {k}[i])) END"
    )
    n = f"(sqrt(list_sum(list_transform({v}, lambda x: x * x))) * sqrt(list_sum(list_transform({k}, lambda x: x * x))))"
    return f"CASE WHEN ({d}) IS NULL OR {n} IS NULL OR {n} = 0 OR isnan(({d}) / {n}) THEN 0.0 ELSE ({d}) / {n} END"


VECTORS_CTE = f"""
vecs AS (
    SELECT rec_id, chunk_key, CAST(any_value(vector) AS DOUBLE[]) AS v FROM passage_vectors
    WHERE model = {MODEL} GROUP BY rec_id, chunk_key
),
kvs AS (
    SELECT feature, keyword, CAST(any_value(vector) AS DOUBLE[]) AS k FROM keyword_vectors
    WHERE model = {MODEL} GROUP BY feature, keyword
)"""

SCORED_CTE = f"""{TERMS_CTE},{VECTORS_CTE},
scored AS (
    SELECT c.rec_id, c.chunk_key, c.feature, c.is_fallback, s.threshold,
           coalesce(max({_cosine("vecs.v", "kvs.k")}), 0.0) AS max_score
    FROM candidates c JOIN vecs USING (rec_id, chunk_key) JOIN target_specs s USING (feature)
    LEFT JOIN kvs USING (feature)
    GROUP BY c.rec_id, c.chunk_key, c.feature, c.is_fallback, s.threshold
)"""

SEMANTIC_GATE = f"""
WITH {SCORED_CTE}
SELECT rec_id, chunk_key, feature, max_score, is_fallback FROM scored WHERE max_score > threshold
"""

THRESHOLD_SWEEP = f"""
WITH {SCORED_CTE},
ts AS (SELECT round(CAST(i AS DOUBLE) * 0.05, 2) AS t FROM range(0, 20) r(i))
SELECT feature, t AS threshold, count(*) FILTER (WHERE max_score > t) AS n_kept,
       count(*) FILTER (WHERE max_score > t AND is_fallback) AS n_fallback_kept,
       count(*) FILTER (WHERE max_score > t) / count(*) AS share
FROM scored CROSS JOIN ts GROUP BY feature, t
"""

SEMANTIC_GATE_AGREEMENT = f"""
WITH {TERMS_CTE},{VECTORS_CTE},
rows AS (
    SELECT h.rec_id, h.chunk_key, h.feature, h.hit AS lexical, s.threshold,
           coalesce(max({_cosine("vecs.v", "kvs.k")}), 0.0) AS max_score
    FROM hits h JOIN vecs USING (rec_id, chunk_key) JOIN target_specs s USING (feature)
    LEFT JOIN kvs USING (feature)
    GROUP BY ALL
),
grid AS (SELECT feature, l AS lexical, m AS semantic FROM target_specs, (VALUES (false), (true)) a(l), (VALUES (false), (true)) b(m)),
counts AS (SELECT feature, lexical, max_score > threshold AS semantic, count(*) AS n FROM rows GROUP BY ALL)
SELECT feature, lexical, semantic, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (feature, lexical, semantic)
"""

NEAREST_PASSAGES_PER_KEYWORD = f"""
WITH {VECTORS_CTE},
pairs AS (
    SELECT kvs.feature, kvs.keyword, p.rec_id, p.chunk_key, {_cosine("CAST(p.vector AS DOUBLE[])", "kvs.k")} AS cosine
    FROM passage_vectors p CROSS JOIN kvs WHERE p.model = {MODEL}
)
SELECT feature, keyword, CAST(rank AS INTEGER) AS rank, rec_id, chunk_key, cosine FROM (
    SELECT *, row_number() OVER (PARTITION BY feature, keyword ORDER BY cosine DESC, rec_id, chunk_key) AS rank FROM pairs
) WHERE rank <= 10
"""

EMBEDDING_BACKLOG = f"""
WITH {CHUNKS_CTE}
SELECT c.rec_id, c.chunk_key,
       EXISTS (SELECT 1 FROM passage_vectors p WHERE p.rec_id = c.rec_id AND p.chunk_key = c.chunk_key AND p.model <> {MODEL}) AS has_old
FROM chunks c
WHERE c.n_tokens > 5
  AND NOT EXISTS (SELECT 1 FROM passage_vectors p WHERE p.rec_id = c.rec_id AND p.chunk_key = c.chunk_key AND p.model = {MODEL})
"""

VECTOR_HEALTH = f"""
WITH {CHUNKS_CTE},
v AS (
    SELECT rec_id, chunk_key, model, CAST(vector AS DOUBLE[]) AS x,
           EXISTS (SELECT 1 FROM chunks c WHERE c.rec_id = p.rec_id AND c.chunk_key = p.chunk_key AND c.n_tokens > 5) AS has_chunk
    FROM passage_vectors p
),
checked AS (
    SELECT rec_id, chunk_key, model,
           CASE WHEN len(x) <> 16 THEN 'wrong_width'
                WHEN list_count(x) <> len(x) OR list_bool_or(list_transform(x, lambda e: isnan(e))) THEN 'nan'
                WHEN list_bool_and(list_transform(x, lambda e: e = 0)) THEN 'zero'
                WHEN NOT has_chunk THEN 'orphan'
                WHEN abs(sqrt(list_sum(list_transform(x, lambda e: e * e))) - 1) > 1e-3 THEN 'not_unit'
           END AS problem
    FROM v
)
SELECT * FROM checked WHERE problem IS NOT NULL
"""

ORPHAN_REPLIES = f"""
WITH {CHUNKS_CTE},
cur AS (
    SELECT filename, arg_max(rec_id, (ingested_at, rec_id)) AS rec_id FROM report_records
    WHERE filename IS NOT NULL GROUP BY filename
),
r AS (SELECT DISTINCT reply_id, filename, chunk_key FROM model_replies)
SELECT r.reply_id, r.filename, r.chunk_key,
       CASE WHEN cur.rec_id IS NULL THEN 'no_filing' ELSE 'no_passage' END AS reason
FROM r LEFT JOIN cur USING (filename)
WHERE cur.rec_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM chunks c WHERE c.rec_id = cur.rec_id AND c.chunk_key = r.chunk_key AND c.n_tokens > 5)
"""

CHANGED_SECTIONS = f"""
WITH vals AS (
    SELECT rec_id, filename, ingested_at, section, text
    FROM report_records UNPIVOT INCLUDE NULLS (text FOR section IN ({", ".join(SECTIONS)}))
    WHERE filename IS NOT NULL
),
seq AS (
    SELECT *, lag(text) OVER w AS prev_text, lag(rec_id) OVER w AS prev_rec_id, row_number() OVER w AS k
    FROM vals WINDOW w AS (PARTITION BY filename, section ORDER BY ingested_at, rec_id)
)
SELECT rec_id, section, filename, prev_rec_id,
       CASE WHEN coalesce(prev_text, '') = '' AND coalesce(text, '') <> '' THEN 'added'
            WHEN coalesce(text, '') = '' AND coalesce(prev_text, '') <> '' THEN 'removed'
            ELSE 'edited' END AS change,
       CAST(CASE WHEN coalesce(prev_text, '') = '' THEN 0 ELSE len(string_split(prev_text, chr(10))) END AS INTEGER) AS lines_before,
       CAST(CASE WHEN coalesce(text, '') = '' THEN 0 ELSE len(string_split(text, chr(10))) END AS INTEGER) AS lines_after
FROM seq WHERE k > 1 AND text IS DISTINCT FROM prev_text
"""

SCAN_MANIFEST_RECORDS = """
WITH e AS (
    SELECT line_no, replace(""" + _strip("entry") + """, '{year}', '2018') AS pat FROM manifest_entries
),
usable AS (SELECT * FROM e WHERE pat <> '' AND NOT starts_with(pat, '#')),
globs AS (
    SELECT line_no,
           '^' || replace(replace(regexp_replace(pat, '([.+()^$|\\[\\]{}\\\\])', '\\\\\\1', 'g'), '*', '[^/]*'), '?', '[^/]') || '$' AS rx,
           CASE WHEN contains(pat, '/') THEN string_split(pat, '/')[-2] ELSE 'default' END AS split
    FROM usable
)
SELECT g.line_no, r.rec_id, g.split FROM globs g JOIN report_records r ON regexp_full_match(r.src_file, g.rx)
"""

PASSAGE_TERMS = f"""
WITH {TERMS_CTE}
SELECT rec_id, chunk_key, terms FROM long_terms
"""

DOCUMENT_KEYWORD_MATCHES = f"""
WITH {TERMS_CTE}
SELECT t.rec_id, kw.feature, kw.keyword, count(*) AS n_chunks
FROM long_terms t JOIN kw ON list_contains(t.terms, kw.keyword) GROUP BY ALL
"""

CANDIDATE_KEYWORD_COSINES = f"""
WITH {TERMS_CTE},{VECTORS_CTE}
SELECT c.rec_id, c.chunk_key, c.feature, kvs.keyword, {_cosine("vecs.v", "kvs.k")} AS cosine
FROM candidates c JOIN vecs USING (rec_id, chunk_key)
JOIN kvs USING (feature)
"""

STORE_VECTORS_BY_TEXT = f"""
WITH {CHUNKS_CTE},
usable AS (
    SELECT DISTINCT rec_id, chunk_key, vector FROM passage_vectors
    WHERE model = 'encoder-mini-384' AND len(vector) = 16
      AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0 AND len(list_filter(vector, lambda x: x <> 0)) > 0
),
passages AS (
    SELECT content, c.rec_id, c.chunk_key, vector,
           row_number() OVER (PARTITION BY content ORDER BY vector IS NULL, c.rec_id, c.chunk_key) AS place
    FROM chunks c LEFT JOIN usable u ON c.rec_id = u.rec_id AND c.chunk_key = u.chunk_key
    WHERE n_tokens > 5
)
SELECT content, count(*) AS n_passages, count(*) FILTER (vector IS NULL) AS n_missing,
       max(rec_id) FILTER (place = 1 AND vector IS NOT NULL) AS rec_id,
       max(chunk_key) FILTER (place = 1 AND vector IS NOT NULL) AS chunk_key,
       max(vector) FILTER (place = 1 AND vector IS NOT NULL) AS vector
FROM passages GROUP BY content
"""

ALL = {
    "chunk_documents": CHUNK_DOCUMENTS,
    "validate_records": VALIDATE_RECORDS,
    "select_filings_for_year": SELECT_FILINGS_FOR_YEAR,
    "dedupe_reply_log": DEDUPE_REPLY_LOG,
    "retry_chains": RETRY_CHAINS,
    "daily_reply_windows": DAILY_REPLY_WINDOWS,
    "filings_by_year_split": FILINGS_BY_YEAR_SPLIT,
    "filing_year_gaps": FILING_YEAR_GAPS,
    "redelivered_filings": REDELIVERED_FILINGS,
    "late_records": LATE_RECORDS,
    "section_presence_stats": SECTION_PRESENCE_STATS,
    "oversize_chunks": OVERSIZE_CHUNKS,
    "boilerplate_lines": BOILERPLATE_LINES,
    "lexical_candidates": LEXICAL_CANDIDATES,
    "document_vocabulary": DOCUMENT_VOCABULARY,
    "tfidf_weights": TFIDF_WEIGHTS,
    "keyword_scores": KEYWORD_SCORES,
    "top_terms_per_document": TOP_TERMS_PER_DOCUMENT,
    "corpus_term_frequency": CORPUS_TERM_FREQUENCY,
    "keyword_hit_rates": KEYWORD_HIT_RATES,
    "fallback_share": FALLBACK_SHARE,
    "semantic_gate": SEMANTIC_GATE,
    "threshold_sweep": THRESHOLD_SWEEP,
    "semantic_gate_agreement": SEMANTIC_GATE_AGREEMENT,
    "nearest_passages_per_keyword": NEAREST_PASSAGES_PER_KEYWORD,
    "embedding_backlog": EMBEDDING_BACKLOG,
    "vector_health": VECTOR_HEALTH,
    "store_vectors_by_text": STORE_VECTORS_BY_TEXT,
    "orphan_replies": ORPHAN_REPLIES,
    "changed_sections": CHANGED_SECTIONS,
    "scan_manifest_records": SCAN_MANIFEST_RECORDS,
    "passage_terms": PASSAGE_TERMS,
    "document_keyword_matches": DOCUMENT_KEYWORD_MATCHES,
    "candidate_keyword_cosines": CANDIDATE_KEYWORD_COSINES,
}
