"""Text column expressions: white space, tokens, terms and passage order.

All of these are built-in Spark expressions, so they stay inside the JVM and
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip()/str.split() see it: every Unicode space
# separator plus U+0009-U+000D, U+001C-U+001F and U+0085.
WS_CLASS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"
NON_WS_RUN = r"[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+"
# Word characters of a term: letters, digits and underscore, two or more in a run.
TERM_RUN = r"[\p{L}\p{N}_]{2,}"

PROMPT_CHARS = 4000


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` semantics)."""
    return F.regexp_replace(col, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def count_tokens(col: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(col, F.lit(NON_WS_RUN)).cast("int")


def fold_ws(col: Column) -> Column:
    """Strip, then fold every inner white-space run to one space."""
    return F.regexp_replace(strip_ws(col), rf"{WS_CLASS}+", " ")


def words(col: Column, stop_words: Iterable[str]) -> Column:
    """Lower-cased word runs of two or more characters, stop words removed.

    ``filter`` keeps repeats and order (unlike ``array_except``), which the
    term frequencies and bigrams need.  The stop list is an ``IN`` over
    literals, which the optimizer turns into a hash-set lookup.
    """
    stops = sorted(set(stop_words))
    tokens = F.regexp_extract_all(F.lower(col), F.lit(TERM_RUN), 0)
    if not stops:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(*stops))


def unigrams_and_bigrams(tokens: Column) -> Column:
    """The words followed by every pair of consecutive words joined by a space.

    ``zip_with`` pairs each word with the next one; the last pairing has no
    partner and is dropped.  No lambda indexes back into ``tokens``, so the
    cost stays linear even if the optimizer inlines the token expression.
    """
    pairs = F.zip_with(tokens, F.slice(tokens, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, F.filter(pairs, lambda x: x.isNotNull()))


def chunk_order(chunk_key: Column) -> Column:
    """Document order of ``section_<n><s>_line_<i>`` as a sortable struct.

    Section number as an integer, then the suffix ("" before "A" before "B"),
    then the line index as an integer.  Keys of another shape sort last.
    """
    pattern = r"^section_(\d+)([A-Za-z]*)_line_(\d+)$"
    num = F.regexp_extract(chunk_key, pattern, 1)
    return F.struct(
        F.when(num == "", F.lit(None)).otherwise(num.cast("long")).isNull().alias("odd"),
        F.when(num == "", F.lit(None)).otherwise(num.cast("long")).alias("section_no"),
        F.regexp_extract(chunk_key, pattern, 2).alias("suffix"),
        F.when(num == "", F.lit(None))
        .otherwise(F.regexp_extract(chunk_key, pattern, 3).cast("long"))
        .alias("line_no"),
        chunk_key.alias("key"),
    )


def truncate_chars(col: Column, n: int = PROMPT_CHARS) -> Column:
    """The first ``n`` Unicode code points of a text."""
    return F.substring(col, 1, n)
