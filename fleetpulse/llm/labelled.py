"""Bounded samples of labelled documents, and the calibration of scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id), F.lit(folds)) == 0


def sample(docs: DataFrame, labels: DataFrame, per_label: int, id_col: str, text_col: str, label_col: str, seed: int = 0) -> DataFrame:
    """At most ``per_label`` documents (id, text, label, draw) of each label 0 and 1, drawn by hash of the id.

    Rows with a null id or label, or another label, are left out. Only the drawn ids, whose
    number is bounded, are broadcast to find the texts.
    """
    known = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col, F.lit(seed)).alias("draw"))
    drawn = [known.where(F.col("label") == x).orderBy("draw", "id").limit(per_label) for x in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn[0].union(drawn[1])), "id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the intercept last) by Newton's method; without both labels, the smoothed share of ones."""
    share = (y.sum() + 1) / (len(y) + 2)
    w = np.array([0.0] * x.shape[1] + [np.log(share / (1 - share))])
    if len(set(y.tolist())) < 2:
        return w
    mean, spread = x.mean(0), x.std(0) + 1e-12
    x = np.column_stack([(x - mean) / spread, np.ones(len(y))])
    penalty = np.array([ridge] * (len(w) - 1) + [1e-6])
    for _ in range(100):
        p = probability(x[:, :-1], w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    slopes = w[:-1] / spread
    return np.array([*slopes, w[-1] - slopes @ mean])


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_monotone(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve, as points to interpolate, that fits labels ``y`` best (pooled neighbours)."""
    pools: list[list[float]] = []  # sum of labels, number, least x, greatest x
    for a, b in sorted(zip(x.tolist(), y.tolist(), strict=True)):
        pools.append([b, 1, a, a])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            ones, n, _, most = pools.pop()
            pools[-1] = [pools[-1][0] + ones, pools[-1][1] + n, pools[-1][2], most]
    ones, n, least, most = np.array(pools or [[0, 0, 0, 0]], float).T
    chance = np.maximum.accumulate((ones + 0.5) / (n + 1))
    return np.column_stack([least, most]).ravel(), np.repeat(chance, 2)
