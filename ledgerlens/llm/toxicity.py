"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector for each term;
the product of two vectors is the weight of both terms standing in one text, so
an insult together with a group mention can count for more than their sum.

A null, empty or blank text has no terms and gets the score of the offset
alone.  Terms that too few training texts hold, or that stand as often in texts
of either label, carry no weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import platt_scale, positions, telling_codes, training_features
from ledgerlens.llm.terms import KnownCodes, term_codes

TRAINING_ROWS = 20_000
FACTORS = 4


@dataclass(frozen=True)
class ToxicityModel:
    codes: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, text: np.ndarray, at: np.ndarray, texts: int) -> np.ndarray:
        """Margin of each text from the distinct positions of its codes."""
        pairs = np.zeros(texts)
        for v in self.factors[at].T:
            pairs += np.bincount(text, v, texts) ** 2 - np.bincount(text, v * v, texts)
        return self.bias + np.bincount(text, self.weights[at], texts) + 0.5 * pairs

    def scores(self, texts: pa.Array, known: KnownCodes | None = None) -> np.ndarray:
        known = known or KnownCodes(self.codes)
        z = self.slope * self.margins(*known.positions(*term_codes(texts)), len(texts)) + self.offset
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_machine(at: list[np.ndarray], labels: np.ndarray, width: int, passes: int = 12, rate: float = 0.1, decay: float = 2e-4, seed: int = 11) -> tuple[np.ndarray, np.ndarray, float]:
    """Term weights, term vectors and bias by adaptive gradient steps on the logistic loss."""
    chance = np.random.default_rng(seed)
    w, v, bias = np.zeros(width), chance.normal(0, 0.01, (width, FACTORS)), 0.0
    seen_w, seen_v, seen_b = np.full(width, 1e-2), np.full((width, FACTORS), 1e-2), 1e-2
    heavier = np.where(labels == 1, min(5.0, (labels == 0).sum() / max(1, (labels == 1).sum())), 1.0)
    for _ in range(passes):
        for i in chance.permutation(len(at)):
            a = at[i]
            va = v[a]
            total = va.sum(axis=0)
            z = bias + w[a].sum() + 0.5 * (total @ total - (va * va).sum())
            g = heavier[i] * (1 / (1 + np.exp(-min(max(z, -30), 30))) - labels[i])
            if abs(g) < 1e-3:
                continue
            gw, gv = g + decay * w[a], g * (total - va) + decay * va
            seen_w[a] += gw * gw
            seen_v[a] += gv * gv
            seen_b += g * g
            w[a] -= rate * gw / np.sqrt(seen_w[a])
            v[a] -= 0.3 * rate * gv / np.sqrt(seen_v[a])
            bias -= rate * g / np.sqrt(seen_b)
    return w, v, float(bias)


def fit_rows(rows: list[np.ndarray], labels: np.ndarray, least: int = 3, evidence: float = 8.0) -> ToxicityModel:
    """Fit on term codes; a fifth of the rows is kept aside to calibrate the scores."""
    if not len(labels) or labels.min() == labels.max():
        share = (float(labels.sum()) + 1) / (len(labels) + 2)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, FACTORS)), 0.0, 0.0, float(np.log(share / (1 - share))))
    codes = telling_codes(rows, labels, least, evidence)
    at = [positions(r, codes) for r in rows]
    everyone = np.arange(len(rows))
    aside = everyone % 5 == 0
    trial = ToxicityModel(codes, *fit_machine([at[i] for i in everyone[~aside]], labels[~aside], len(codes)), 1.0, 0.0)
    slope, offset = platt_scale(np.array([trial.margins(np.zeros(len(at[i]), np.int64), at[i], 1)[0] for i in everyone[aside]]), labels[aside])
    return ToxicityModel(codes, *fit_machine(at, labels, len(codes)), slope, offset)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents (a random, repeatable sample outside the held-out fold)."""
    return fit_rows(*training_features(docs, labels, label, term_codes, max_rows))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability of label 1 for every whole text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = KnownCodes(model.codes)
        for texts in batches:
            yield pa.array(model.scores(texts, known))

    return score(text)
