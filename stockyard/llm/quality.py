"""Text quality learned from trusted good texts and unlabelled ones.

Texts marked as good are the only labels: the classifier is a small neural
network that minimises the non-negative unbiased risk of positive-unlabelled
learning.  That risk takes the good texts' share out of the unlabelled ones by
an estimate of how common good texts are, and never lets the rest fall below
zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import fold, labelled_texts, per_worker, text_bytes

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = bytes(range(48, 58))
_SENTENCE = b".,;:?'\"()-"
_SYMBOLS = bytes(c for c in range(33, 127)
                 if c not in _LETTERS and c not in _DIGITS and c not in _SENTENCE)


def features(text: bytes) -> list[float]:
    """Length, repetition and character make-up of a whole text."""
    words, lines = text.split(), text.split(b"\n")
    n, size = max(1, len(words)), max(1, len(text) - text.count(b" "))

    def share(kind: bytes) -> float:
        return (len(text) - len(text.translate(None, kind))) / size

    letters = share(_LETTERS)
    return [np.log1p(len(words)), len(set(words)) / n, (len(set(words)) / n) * np.log1p(len(words)),
            len(set(lines)) / len(lines), size / n / 10, letters,
            share(_UPPER) / max(letters, 1e-3), share(_DIGITS), share(_SENTENCE), share(_SYMBOLS),
            min(1.0, 3 * share(_SYMBOLS) * size / n)]


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def raw(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.c_[np.clip((x - self.centre) / self.scale, -6, 6), np.ones(len(x))]
        hidden = np.c_[np.tanh(x @ self.layers[0]), np.ones(len(x))]
        return x, hidden, hidden @ self.layers[1]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        x = np.array([features(t) for t in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(self.raw(x)[2], -30, 30))) if len(texts) else np.zeros(0)


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16,
        steps: int = 1500, rate: float = 0.01, seed: int = 5) -> QualityModel:
    """Minimise the non-negative risk with sigmoid loss over feature rows (Adam, full batches).

    ``prior`` is the estimated share of good texts among the unlabelled.
    """
    rng = np.random.default_rng(seed)
    both = np.vstack([good, unlabelled])
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-3,
                         [rng.normal(0, 0.3, (good.shape[1] + 1, hidden)),
                          rng.normal(0, 0.3, hidden + 1)])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model.layers]
    from_good = np.arange(len(both)) < len(good)
    for step in range(1, steps + 1):
        x, h, out = model.raw(both)
        # Loss of calling a text bad is p, of calling it good 1 - p.
        p = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        slope = p * (1 - p)
        bad_risk = p[~from_good].mean() - prior * p[from_good].mean()
        grad = np.where(from_good, -2 * prior / len(good), 1 / len(unlabelled)) * slope
        if bad_risk < 0:  # below what is possible: step back on this part alone
            grad = np.where(from_good, prior / len(good), -1 / len(unlabelled)) * slope
        back = np.outer(grad, model.layers[1][:-1]) * (1 - h[:, :-1] ** 2)
        for w, m, g in zip(model.layers, moments, (x.T @ back, h.T @ grad)):
            g = g + 1e-5 * w
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.999 * m[1] + 0.001 * g * g
            w -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                  most: int = 6000) -> DataFrame:
    """``docs`` with ``quality`` from 0 to 1, learned from texts whose ``labels.quality`` is 1.

    Trains on about ``most`` texts known to be good and ``most`` from all rows of
    ``labels`` whose label is not looked at, outside the held-out fold.  The
    share of good texts among the latter is estimated by that of rows known to
    be good.  Null texts count as empty.
    Without any good text all score 0.5.
    """
    good = labelled_texts(docs, labels, "quality", folds, held_out, most, only=1).toPandas()
    # Labelled rows again, but without a look at their label.
    web = labelled_texts(docs, labels.select("doc_id", F.lit(0).alias("unseen")), "unseen", folds,
                         held_out, most).toPandas()
    is_good = F.coalesce(F.col("quality") == 1, F.lit(False)).cast("double")
    prior = labels.filter(fold("doc_id", folds) != held_out).agg(F.avg(is_good)).first()[0]
    if not len(good) or not len(web):
        return docs.withColumn("quality", F.lit(0.5))
    rows = [np.array([features(bytes(t)) for t in part["text"]]) for part in (good, web)]
    fitted = fit(*rows, min(prior, 0.99))
    model = per_worker(docs.sparkSession, lambda: fitted)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(model().score([bytes(t) for t in texts]))

    return docs.withColumn("quality", quality(text_bytes("text")))
