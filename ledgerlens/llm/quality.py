"""Quality scores from naive Bayes support vectors.

Indicators of word n-grams are scaled by the log ratio of their counts in good
and in poor documents; a linear hinge-loss model on the scaled vectors, brought
to unit length, is fitted by dual coordinate descent and its margins are turned
into probabilities.

A null, empty or blank text has no features and gets the score of the offset
alone.  Without training rows of both classes every text scores the share of
label 1 (0.5 without any rows).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import frequent_codes, platt_scale, positions, training_features
from ledgerlens.llm.terms import KnownCodes, ngram_codes
from ledgerlens.llm.words import slices

TRAINING_ROWS = 8_000
KEEP_FROM = 0.3
#: Text whose n-grams are held at a time; a longer text is still scored whole.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityModel:
    codes: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, text: np.ndarray, at: np.ndarray, texts: int) -> np.ndarray:
        """Margin of each text from the distinct positions of its codes."""
        ratios = self.ratios[at]
        length = np.sqrt(np.bincount(text, ratios * ratios, texts))
        return np.bincount(text, self.weights[at] * ratios, texts) / np.where(length > 0, length, 1.0)

    def scores(self, texts: pa.Array, known: KnownCodes | None = None) -> np.ndarray:
        known = known or KnownCodes(self.codes)
        z = self.slope * self.margins(*known.positions(*ngram_codes(texts)), len(texts)) + self.offset
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def hinge_weights(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, width: int, cost: float = 1.0, passes: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model, by dual coordinate descent over sparse rows."""
    weights, alpha = np.zeros(width), np.zeros(len(rows))
    squares = np.array([v @ v for _, v in rows])
    upper = cost * len(rows) / (2 * np.maximum(1, np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            if squares[i]:
                at, values = rows[i]
                moved = min(max(alpha[i] - (signs[i] * (weights[at] @ values) - 1) / squares[i], 0.0), upper[i])
                if moved != alpha[i]:
                    weights[at] += (moved - alpha[i]) * signs[i] * values
                    alpha[i] = moved
    return weights


def fit_rows(rows: list[np.ndarray], labels: np.ndarray, least: int = 5) -> QualityModel:
    """Fit on feature codes; a fifth of the rows is kept aside to calibrate the scores."""
    none = np.zeros(0)
    if not len(labels) or labels.min() == labels.max():
        share = (float(labels.sum()) + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(0, np.uint64), none, none, 0.0, float(np.log(share / (1 - share))))
    codes = frequent_codes(rows, least)
    at = [positions(r, codes).astype(np.int32) for r in rows]

    def fitted(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.ones((2, len(codes)))
        for i in chosen:
            counts[labels[i], at[i]] += 1
        ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        vectors = []
        for i in chosen:
            v = ratios[at[i]]
            vectors.append((at[i], v / (np.linalg.norm(v) or 1.0)))
        return ratios, hinge_weights(vectors, np.where(labels[chosen] == 1, 1.0, -1.0), len(codes))

    everyone = np.arange(len(rows))
    aside = everyone % 5 == 0
    ratios, weights = fitted(everyone[~aside])
    trial = QualityModel(codes, ratios, weights, 1.0, 0.0)
    slope, offset = platt_scale(np.array([trial.margins(np.zeros(len(at[i]), np.int64), at[i], 1)[0] for i in everyone[aside]]), labels[aside])
    ratios, weights = fitted(everyone)
    return QualityModel(codes, ratios, weights, slope, offset)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents (a random, repeatable sample outside the held-out fold)."""
    return fit_rows(*training_features(docs, labels, label, ngram_codes, max_rows))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability of label 1 for every whole text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = KnownCodes(model.codes)
        for texts in batches:
            parts = [model.scores(texts[s.start : s.stop], known) for s in slices(texts, SLICE_BYTES)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)
