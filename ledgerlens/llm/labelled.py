"""Bounded training samples from labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.terms import by_text
from ledgerlens.llm.words import slices

FOLDS = 5
#: Text whose features are held at a time; a longer text is still taken whole.
SLICE_BYTES = 1 << 20
#: Codes are counted in parts by their first bits, as counting takes several times the memory of the codes.
PART_BITS = 4


def fold(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document; fold 0 is held out from all training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def training_features(docs: DataFrame, labels: DataFrame, label: str, features: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], max_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature codes and 0/1 labels of at most ``max_rows`` labelled documents outside fold 0.

    The rows are those with the smallest hash of their id, so the sample is
    random but repeatable.  Only their ids are broadcast, and only the codes of
    their whole texts reach the driver.  Rows without an id, label or text are
    left out; the codes come back in id order, so training is repeatable.
    """
    sample = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
        .where(F.col("_label").isin(0, 1) & (fold(F.col("_id")) != 0))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(max_rows)
    )

    @F.arrow_udf("binary")
    def codes(texts: pa.Array) -> pa.Array:
        parts = [texts[s.start : s.stop] for s in slices(texts, SLICE_BYTES)]
        return pa.array([row.tobytes() for part in parts for row in by_text(*features(part), len(part))], pa.binary())

    texts = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")).where(F.col("_text").isNotNull())
    rows = texts.join(F.broadcast(sample), "_id").select("_id", "_label", codes("_text").alias("_codes")).toArrow().combine_chunks()
    order = pc.sort_indices(rows, [(name, "ascending") for name in rows.column_names])
    found = rows["_codes"]
    return [np.frombuffer(found[i].as_buffer(), np.uint64) for i in order.to_pylist()], rows["_label"].take(order).to_numpy().astype(np.int8)


def frequent_codes(rows: list[np.ndarray], least: int) -> np.ndarray:
    """Sorted codes that at least ``least`` of the rows hold."""
    found = [np.zeros(0, np.uint64)]
    for part in range(1 << PART_BITS):
        own = [row[row >> np.uint64(64 - PART_BITS) == part] for row in rows]
        codes, counts = np.unique(np.concatenate([found[0][:0], *own]), return_counts=True)
        found.append(codes[counts >= least])
    return np.concatenate(found)


def telling_codes(rows: list[np.ndarray], labels: np.ndarray, least: int, evidence: float) -> np.ndarray:
    """Frequent codes whose presence depends on the label: likelihood-ratio statistic of at least ``evidence``."""
    codes = frequent_codes(rows, least)
    held = np.zeros((2, len(codes)))
    for row, label in zip(rows, labels, strict=True):
        held[label, positions(row, codes)] += 1
    sizes = np.array([[(labels == 0).sum()], [(labels == 1).sum()]], float)
    share = held.sum(axis=0) / sizes.sum()

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0.0)

    statistic = 2 * (part(held, sizes * share) + part(sizes - held, sizes * (1 - share))).sum(axis=0)
    return codes[statistic >= evidence]


def positions(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where ``codes`` stand in the sorted array ``known``; unknown codes are left out."""
    if not len(known) or not len(codes):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return at[known[at] == codes]


def platt_scale(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method on smoothed labels."""
    n1, n0 = float((labels == 1).sum()), float((labels == 0).sum())
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    a, b = 1.0, float(np.log((n1 + 1) / (n0 + 1)))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        g, h = p - target, p * (1 - p) + 1e-9
        gradient = np.array([g @ margins + 1e-3 * a, g.sum()])
        hessian = np.array([[(h * margins) @ margins + 1e-3, h @ margins], [h @ margins, h.sum() + 1e-6]])
        step = np.linalg.solve(hessian, gradient)
        step *= min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
        a, b = a - step[0], b - step[1]
    return float(a), float(b)
