"""The keyword gate and the per-document TF-IDF statistics behind it.

Terms of a long passage are its lower-cased word runs of two or more letters,
digits or underscores, stop words removed, plus every pair of consecutive
remaining words.  A passage *hits* a target when one of the target's keywords
equals one of its terms.  Per document and target, the hitting passages go on
to the semantic gate; a document with no hit for a target sends all of its
long passages instead (``is_fallback``).

TF-IDF treats each document's long passages as the corpus, with smoothed idf
``ln((1 + n) / (1 + df)) + 1`` and L2-normalized rows.  Every weight is
positive, so a passage's keyword score is positive exactly when it hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import term_counts
from ledgerlens.functions.filenames import fiscal_year
from ledgerlens.functions.ranking import join_key_facts
from ledgerlens.functions.text import unigrams_and_bigrams, words
from ledgerlens.operators.chunks import long_chunks
from ledgerlens.sources.tables import section_columns
from ledgerlens.targets import Target, feature_names, keyword_sets, keywords_frame

_STOP_CACHE: list[str] = []


def default_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    if not _STOP_CACHE:
        from pyspark.ml.feature import StopWordsRemover

        _STOP_CACHE.extend(StopWordsRemover.loadDefaultStopWords("english"))
    return list(_STOP_CACHE)


def _with_terms(passages: DataFrame, stop_words: Iterable[str] | None) -> DataFrame:
    """Add ``terms``.

    The word list is its own column so that the bigram lambda reads it instead
    of re-running the tokenizer per element.
    """
    stops = default_stop_words() if stop_words is None else list(stop_words)
    return passages.withColumn("words", words(F.col("content"), stops)).withColumn("terms", unigrams_and_bigrams(F.col("words"))).drop("words")


def passage_terms(
    records: DataFrame, stop_words: Iterable[str] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Long passages with their ``terms`` array, spread by passage.

    Hash-partitioning on ``(rec_id, chunk_key)`` splits one very long filing
    over many tasks before the term work, and is the partitioning the later
    joins with stored vectors and the TF-IDF windows ask for.
    """
    passages = long_chunks(records, keep=keep).select("rec_id", *keep, "section", "line_idx", "chunk_key", "content")
    return _with_terms(passages.repartition("rec_id", "chunk_key"), stop_words)


def with_hits(terms: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Add ``hit_features``: the targets one of whose keywords is a term of the passage.

    Terms are first looked up in one hash set of all keywords.  Only the few
    that are keywords meet the keyword lists of the targets, so the cost of a
    passage hardly depends on how many keywords there are.
    """
    keywords = sorted({k for t in targets for k in t.keywords if k is not None})
    sets = keyword_sets(targets)
    hits = F.transform(
        F.filter(sets, lambda t: F.arrays_overlap(F.col("_found"), t["keywords"])),
        lambda t: t["feature"],
    )
    found = terms.withColumn("_found", F.filter("terms", lambda t: t.isin(keywords)))
    return found.withColumn("hit_features", F.when(F.size("_found") > 0, hits).otherwise(F.array().cast("array<string>"))).drop("_found")


def lexical_candidates(
    records: DataFrame,
    targets: Sequence[Target],
    stop_words: Iterable[str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Candidates per (record, passage, target) with ``is_fallback``.

    Hits are found where the sections are read.  The exchange that follows
    carries keys and hits, and the passage text only if the caller selects it.
    Which targets a document hits at all comes from a partial aggregate (one
    flag per target and document), joined back by ``rec_id`` with salts so a
    huge filing is split over many tasks; no window holds a whole document
    in one task.
    """
    passages = long_chunks(records, keep=keep).select("rec_id", *keep, "section", "line_idx", "chunk_key", "content")
    hit = with_hits(_with_terms(passages, stop_words), targets).drop("terms").repartition("rec_id", "chunk_key")
    flags = [F.bool_or(F.array_contains("hit_features", F.lit(t.feature))).alias(f"_h{i}") for i, t in enumerate(targets)]
    doc_hits = hit.groupBy("rec_id").agg(*flags).select(
        "rec_id",
        F.filter(
            F.array(*[F.when(F.col(f"_h{i}"), F.lit(t.feature)) for i, t in enumerate(targets)]),
            lambda f: f.isNotNull(),
        ).alias("doc_hit_features"),
    )
    all_features = feature_names(targets)
    joined = join_key_facts(hit, doc_hits, "rec_id", ["chunk_key"]).withColumn(
        "doc_hit_features", F.coalesce(F.col("doc_hit_features"), F.array().cast("array<string>"))
    )
    chosen = F.transform(
        F.filter(
            all_features,
            lambda f: F.array_contains(F.col("hit_features"), f)
            | ~F.array_contains(F.col("doc_hit_features"), f),
        ),
        lambda f: F.struct(f.alias("feature"), (~F.array_contains(F.col("hit_features"), f)).alias("is_fallback")),
    )
    return joined.select(
        "rec_id", *keep, "section", "line_idx", "chunk_key", "content", F.inline(chosen)
    )


# Filings of more characters than this are counted over many tasks.
WHOLE_CHARS = 1 << 22


def _by_length(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of ordinary filings, and those of very long ones.

    Each very long filing stands for millions of characters, so the list of
    their ids is short and broadcast.
    """
    chars = sum((F.coalesce(F.length(c), F.lit(0)).cast("long") for c in section_columns(records)), F.lit(0).cast("long"))
    long = F.broadcast(records.groupBy("rec_id").agg(F.sum(chars).alias("chars")).where(F.col("chars") > WHOLE_CHARS).select("rec_id"))
    return records.join(long, "rec_id", "left_anti"), records.join(long, "rec_id", "left_semi")


def _per_filing(records: DataFrame, count: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``count`` of the passages and terms of each filing.

    Only the passage texts are exchanged and sorted; their terms, many times
    larger, are made and counted where they arrive.
    """
    passages = long_chunks(records).select("rec_id", "chunk_key", "content")
    sorted_ = passages.repartition("rec_id").sortWithinPartitions("rec_id")
    return _with_terms(sorted_, None).select("rec_id", "chunk_key", "terms").groupBy("rec_id").applyInArrow(count, schema)


def document_vocabulary(records: DataFrame) -> DataFrame:
    """``(rec_id, term, df)``: long passages of the record holding the term."""
    ordinary, long = _by_length(records)
    spread = (
        passage_terms(long)
        .select("rec_id", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("rec_id", "term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return _per_filing(ordinary, term_counts.vocabulary, "rec_id long, term string, df long").unionByName(spread)


def _spread_weights(terms: DataFrame) -> DataFrame:
    """TF-IDF of filings too long for one task: passages and terms are counted over many.

    The passages are already hash-partitioned on ``(rec_id, chunk_key)``, which
    satisfies the first count.  ``n`` (long passages per record, those without
    terms included) reads only the keys.
    """
    tf = (
        terms.select("rec_id", "chunk_key", F.explode("terms").alias("term"))
        .groupBy("rec_id", "chunk_key", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    n_long = terms.groupBy("rec_id").agg(F.count(F.lit(1)).alias("n"))
    idf = (
        join_key_facts(tf.groupBy("rec_id", "term").agg(F.count(F.lit(1)).alias("df")), n_long, "rec_id", ["term"], "inner")
        .select(
            "rec_id",
            "term",
            (F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
        )
    )
    raw = tf.join(idf, ["rec_id", "term"]).withColumn("raw", F.col("tf") * F.col("idf"))
    per_chunk = Window.partitionBy("rec_id", "chunk_key")
    return raw.select(
        "rec_id",
        "chunk_key",
        "term",
        "tf",
        (F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(per_chunk))).alias("weight"),
    )


def tfidf_weights(records: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Smoothed, L2-normalized TF-IDF of every long passage within its own document.

    With ``only``, weights of other terms are left out of the result; they
    count in the normalization all the same.
    """
    wanted = None if only is None else pa.array(only, pa.string())
    ordinary, long = _by_length(records)
    spread = _spread_weights(passage_terms(long))
    if only is not None:
        spread = spread.filter(F.col("term").isin(list(only)))
    schema = "rec_id long, chunk_key string, term string, tf long, weight double"
    return _per_filing(ordinary, lambda passages: term_counts.weights(passages, wanted), schema).unionByName(spread)


def keyword_scores(spark: SparkSession, records: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Score of every long passage for every target, zeros included.

    Weights of the passage's terms that equal one of the target's distinct
    keywords are summed; the keyword table is settings-sized and broadcast.
    Passages meet their scores before they are repeated for every target.
    """
    kw = F.broadcast(keywords_frame(spark, targets))
    scores = (
        tfidf_weights(records, sorted({k for t in targets for k in t.keywords if k is not None}))
        .join(kw, F.col("term") == F.col("keyword"))
        .groupBy("rec_id", "chunk_key", "feature")
        .agg(F.sum("weight").alias("score"))
        .groupBy("rec_id", "chunk_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("feature", "score"))).alias("scores"))
    )
    passages = long_chunks(records).select("rec_id", "chunk_key").join(scores, ["rec_id", "chunk_key"], "left")
    return passages.select("rec_id", "chunk_key", "scores", F.explode(feature_names(targets)).alias("feature")).select(
        "rec_id", "chunk_key", "feature", F.coalesce(F.try_element_at("scores", F.col("feature")), F.lit(0.0)).alias("score")
    )


def top_terms_per_document(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms of largest total weight per record; ties by term.

    For very long filings, ``row_number() <= k`` lets Spark insert a partial
    group limit before the shuffle, so they are cut to ``k`` rows per task map-side.
    """
    ordinary, long = _by_length(records)
    totals = _spread_weights(passage_terms(long)).groupBy("rec_id", "term").agg(F.sum("weight").alias("total"))
    w = Window.partitionBy("rec_id").orderBy(F.col("total").desc(), F.col("term").asc())
    spread = (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("rec_id", F.col("rank").cast("int").alias("rank"), "term", "total")
    )
    schema = "rec_id long, rank int, term string, total double"
    return _per_filing(ordinary, lambda passages: term_counts.top_terms(passages, k), schema).unionByName(spread)


def document_keyword_matches(terms: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """``(rec_id, feature, keyword, n_chunks)``: target keywords found in each record's vocabulary.

    The keyword table is settings-sized and broadcast; the count per record
    and keyword is a partial aggregate, so a long filing never sits in one task.
    """
    kw = F.broadcast(keywords_frame(terms.sparkSession, targets))
    return (
        terms.select("rec_id", F.explode(F.array_distinct("terms")).alias("term"))
        .join(kw, F.col("term") == F.col("keyword"))
        .groupBy("rec_id", "feature", "keyword")
        .agg(F.count(F.lit(1)).alias("n_chunks"))
    )


def corpus_term_frequency(records: DataFrame) -> DataFrame:
    """Per term, filings and long passages using it (two-level count, no distinct)."""
    return (
        document_vocabulary(records)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_filings"), F.sum("df").cast("long").alias("n_chunks"))
    )


# A keyword can equal a term only if it is one or two words of two or more
# lower-case letters, digits or underscores, separated by a single space.
POSSIBLE_TERM = r"^[\p{Ll}\p{Nd}_]{2,}( [\p{Ll}\p{Nd}_]{2,})?$"


def keyword_hit_rates(spark: SparkSession, terms: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Per target keyword: records and long passages where it is a term."""
    kw = keywords_frame(spark, targets)
    per_doc = (
        terms.select("rec_id", F.explode(F.array_distinct("terms")).alias("term"))
        .join(F.broadcast(kw), F.col("term") == F.col("keyword"))
        .groupBy("feature", "keyword", "rec_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("feature", "keyword")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").cast("long").alias("n_chunks"))
    )
    return kw.join(per_doc, ["feature", "keyword"], "left").select(
        "feature",
        "keyword",
        F.coalesce(F.col("n_docs"), F.lit(0)).cast("long").alias("n_docs"),
        F.coalesce(F.col("n_chunks"), F.lit(0)).cast("long").alias("n_chunks"),
        F.col("keyword").rlike(POSSIBLE_TERM).alias("can_match"),
    )


def fallback_share(candidates: DataFrame) -> DataFrame:
    """Per target and fiscal year: documents, fallback documents, their share and rows.

    ``candidates`` must carry ``filename``.
    """
    per_doc = candidates.groupBy("rec_id", "feature").agg(
        F.first("filename", ignorenulls=True).alias("filename"),
        F.max(F.col("is_fallback").cast("int")).alias("fb"),
        F.count(F.lit(1)).alias("rows"),
    )
    return (
        per_doc.withColumn("fiscal_year", fiscal_year(F.col("filename")))
        .groupBy("feature", "fiscal_year")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.sum("fb").cast("long").alias("n_fallback"),
            F.sum(F.when(F.col("fb") == 1, F.col("rows")).otherwise(0)).cast("long").alias("fallback_chunks"),
        )
        .select(
            "feature",
            "fiscal_year",
            "n_docs",
            "n_fallback",
            (F.col("n_fallback") / F.col("n_docs")).alias("share"),
            "fallback_chunks",
        )
    )


def suggest_keywords(terms: DataFrame, answered: DataFrame, targets: Sequence[Target], k: int = 20) -> DataFrame:
    """Per target the ``k`` terms that best tell passages with a value from the other answered ones.

    ``answered`` names the passages a model was asked about (``rec_id``,
    ``chunk_key``, ``feature``) and whether the answer was a value
    (``positive``).  A term's ``f1`` weighs how many of its passages are positive
    against how many of the positive passages hold it.  The target's own keywords
    and terms without a positive passage are left out.
    """
    passages = terms.select("rec_id", "chunk_key", F.array_distinct("terms").alias("terms")).join(answered.select("rec_id", "chunk_key", "feature", "positive"), ["rec_id", "chunk_key"])
    positives = passages.groupBy("feature").agg(F.count_if("positive").alias("_all"))
    counts = passages.select("feature", "positive", F.explode("terms").alias("term")).groupBy("feature", "term").agg(F.count("*").alias("n_passages"), F.count_if("positive").alias("n_positive"))
    known = keywords_frame(terms.sparkSession, targets).withColumnRenamed("keyword", "term")
    fresh = counts.where("n_positive > 0").where(F.col("feature").isin([t.feature for t in targets])).join(known, ["feature", "term"], "left_anti")
    scored = fresh.join(positives, "feature").withColumn("f1", 2 * F.col("n_positive") / (F.col("n_passages") + F.col("_all")))
    best = Window.partitionBy("feature").orderBy(F.desc("f1"), "term")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("feature", "rank", "term", "n_passages", "n_positive", "f1")
