"""Term statistics of one filing's passages, as Arrow tables.

Each function takes the passages of one filing (``rec_id``, ``chunk_key`` and
their ``terms``) and returns rows for Spark.  Terms stay Arrow strings; the
counting is done on their codes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _counts(passages: pa.Table, place: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms; then per place and term: the place, the number of the term and its occurrences."""
    lists = passages["terms"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    size = max(1, len(coded.dictionary))
    pairs, tf = np.unique(np.repeat(place, lengths) * size + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
    return coded.dictionary, pairs // size, pairs % size, tf


def _same(value: pa.Scalar, n: int) -> pa.Array:
    return pa.repeat(value, n)


def vocabulary(passages: pa.Table) -> pa.Table:
    """``(rec_id, term, df)`` of one filing."""
    terms, _, term, _ = _counts(passages, np.arange(len(passages)))
    df = np.bincount(term, minlength=len(terms))
    return pa.table({"rec_id": _same(passages["rec_id"][0], len(terms)), "term": terms, "df": pa.array(df, pa.int64())})


def _weights(passages: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    keys = passages["chunk_key"].combine_chunks().dictionary_encode()
    terms, place, term, tf = _counts(passages, keys.indices.to_numpy(zero_copy_only=False).astype(np.int64))
    df = np.bincount(term, minlength=len(terms))
    raw = tf * (np.log((1.0 + len(passages)) / (1.0 + df)) + 1.0)[term]
    return keys.dictionary, terms, place, term, tf, raw / np.sqrt(np.bincount(place, raw * raw))[place]


def weights(passages: pa.Table, only: pa.Array | None = None) -> pa.Table:
    """``(rec_id, chunk_key, term, tf, weight)`` of one filing, of all terms or those in ``only``."""
    keys, terms, place, term, tf, weight = _weights(passages)
    if only is not None:
        kept = pc.is_in(terms, value_set=only).to_numpy(zero_copy_only=False)[term]
        place, term, tf, weight = place[kept], term[kept], tf[kept], weight[kept]
    return pa.table(
        {
            "rec_id": _same(passages["rec_id"][0], len(term)),
            "chunk_key": keys.take(pa.array(place)),
            "term": terms.take(pa.array(term)),
            "tf": pa.array(tf, pa.int64()),
            "weight": pa.array(weight, pa.float64()),
        }
    )


def top_terms(passages: pa.Table, k: int) -> pa.Table:
    """``(rec_id, rank, term, total)``: the ``k`` terms of largest total weight of one filing; ties by term."""
    _, terms, _, term, _, weight = _weights(passages)
    totals = pa.table({"term": terms, "total": pa.array(np.bincount(term, weight, minlength=len(terms)), pa.float64())})
    best = totals.take(pc.sort_indices(totals, [("total", "descending"), ("term", "ascending")])[:k])
    return pa.table(
        {
            "rec_id": _same(passages["rec_id"][0], len(best)),
            "rank": pa.array(range(1, len(best) + 1), pa.int32()),
            "term": best["term"],
            "total": best["total"],
        }
    )
