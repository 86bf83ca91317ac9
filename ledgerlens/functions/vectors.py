"""Cosines in double precision: column expressions for single pairs, array code for many keyword vectors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def safe_cosine(a: Column, b: Column) -> Column:
    """``dot / (|a| |b|)``; 0 when a norm is 0, a value is missing or the result is NaN.

    ``try_divide`` keeps a zero norm from raising under ANSI mode, and
    ``nanvl`` stops a NaN from passing a ``>`` threshold test.
    """
    ratio = F.try_divide(dot(a, b), norm(a) * norm(b))
    return F.nanvl(F.coalesce(ratio, F.lit(0.0)), F.lit(0.0))


def cosines(vectors: pa.Array, keys: Sequence[Sequence[float]]) -> np.ndarray:
    """:func:`safe_cosine` of every vector of a batch against every key: one row a vector, one column a key.

    Works for any width.  Sums run element by element from the left, as the
    column expression's do, so both give the same double.
    """
    out = np.zeros((len(vectors), len(keys)))
    widths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    for width in {len(k) for k in keys}:
        rows, columns = np.flatnonzero(widths == width), [i for i, k in enumerate(keys) if len(k) == width]
        if not len(rows) or not width:
            continue
        own = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
        other = np.array([keys[i] for i in columns], float)
        dots, own_square, other_square = np.zeros((len(rows), len(columns))), np.zeros(len(rows)), np.zeros(len(columns))
        for x, y in zip(own.T, other.T, strict=True):
            dots += np.outer(x, y)
            own_square += x * x
            other_square += y * y
        lengths = np.outer(np.sqrt(own_square), np.sqrt(other_square))
        ratio = np.divide(dots, lengths, out=np.zeros_like(dots), where=lengths != 0)
        out[np.ix_(rows, columns)] = np.where(np.isnan(ratio), 0.0, ratio)
    return out
