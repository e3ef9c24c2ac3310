"""Document quality scores learned from preference pairs.

A Bradley-Terry model gives every document a strength ``w . x`` over
features of its text alone; the probability that document i is preferred to
document j is the logistic function of the difference of their strengths.
Pairs come from labelled documents (one accepted, one rejected), the weights
minimise the logistic loss on the feature differences, and the accept
threshold is the quantile of the labelled strengths at the share of rejected
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Reported score of a document that lies exactly on the accept threshold.
ACCEPT_SCORE = 0.3

FEATURES = ("lower", "upper", "digit", "stop", "symbol", "distinct", "repeated",
            "long_words", "short", "empty")

_CLASS = np.full(256, 6, dtype=np.uint8)          # bytes of non-ASCII letters
_CLASS[:128] = 4                                   # symbols and control characters
_CLASS[[9, 10, 11, 12, 13, 32]] = 5                # white space
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[ord(c) for c in ".,;:'\"?!()-"]] = 3


def text_features(text: str | None) -> list[float]:
    """The features of one text, each between 0 and 1; null counts as empty."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    n = np.bincount(_CLASS[raw], minlength=7)
    words = (text or "").split()
    if not words:
        return [0.0] * (len(FEATURES) - 2) + [1.0, 1.0]
    seen = n.sum() - n[5]
    k = len(words)
    repeated = sum(map(eq, words, words[1:])) / k
    # the distinct share falls with length in any prose, so it is taken against k ** 0.75
    distinct = min(1.0, len(set(words)) / k ** 0.75)
    mean_length = seen / k
    return [(n[0] + n[6]) / seen, n[1] / seen, n[2] / seen, n[3] / seen, n[4] / seen,
            distinct, repeated, min(1.0, mean_length / 20), 1 / (1 + k / 10), 0.0]


@dataclass(frozen=True)
class QualityModel:
    """Weights over ``FEATURES``, the accepted strength and a scale that maps
    strengths to scores between 0 and 1."""

    weights: tuple[float, ...]
    threshold: float
    scale: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; ``ACCEPT_SCORE`` on the threshold."""
        strength = features @ np.array(self.weights)
        shift = np.log(ACCEPT_SCORE / (1 - ACCEPT_SCORE))
        z = np.clip((strength - self.threshold) / self.scale + shift, -30, 30)
        return 1 / (1 + np.exp(-z))


def fit_preferences(features: np.ndarray, accepted: np.ndarray, partners: int = 32,
                    penalty: float = 1e-3, steps: int = 30, seed: int = 7) -> QualityModel:
    """Fit the pairwise model: every rejected row meets ``partners`` random
    accepted rows.  With only one class there are no pairs and every document
    scores the same, on the accepting side unless all were rejected."""
    good, bad = features[accepted], features[~accepted]
    width = features.shape[1]
    if not len(good) or not len(bad):
        return QualityModel((0.0,) * width, -1.0 if len(good) or not len(bad) else 1.0, 1.0)
    rng = np.random.default_rng(seed)
    diff = good[rng.integers(0, len(good), len(bad) * partners)] - np.repeat(bad, partners, axis=0)
    w = np.zeros(width)
    for _ in range(steps):                         # Newton's method on the logistic loss
        p = 1 / (1 + np.exp(np.clip(diff @ w, -30, 30)))
        gradient = diff.T @ p / len(diff) - penalty * w
        curvature = (diff * (p * (1 - p))[:, None]).T @ diff / len(diff) + penalty * np.eye(width)
        step = np.linalg.solve(curvature, gradient)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    strengths = np.sort(features @ w)
    threshold = float(np.quantile(strengths, len(bad) / len(features), method="midpoint"))
    spread = float(np.median(good @ w) - np.median(bad @ w))
    return QualityModel(tuple(map(float, w)), threshold, max(spread / 8, 1e-9))


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        max_labelled: int = 20_000) -> QualityModel:
    """Fit the model on about ``max_labelled`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 accepted, 0 rejected); rows
    with another or no value are left out, repeated rows count again.  A hash
    of the id picks the rows when there are more.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .select("doc_id", (F.col("quality") == 1).alias("accepted")))
    share = min(1.0, max_labelled / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    features = F.pandas_udf(lambda texts: texts.map(text_features), "array<double>")
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "accepted", features("text").alias("features")).toPandas())
    rows = rows.sort_values(["doc_id", "accepted"], kind="stable")
    x = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_preferences(x, rows["accepted"].to_numpy(dtype=bool))


def quality_score(model: QualityModel, text):
    """Column: the score of a text column, between 0 and 1.  Null and empty
    texts score alike, by what the labels say of texts without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([text_features(t) for t in texts], dtype=float)
            yield pd.Series(model.score(x.reshape(-1, len(FEATURES))))

    return score(text)
