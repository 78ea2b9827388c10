"""Labelled samples of documents, and logistic regression on small feature matrices."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of the ids that no model learns from; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """At most ``most`` labelled documents outside the held-out fifth, as (text, label), picked by a hash of the id.

    Ids with labels of both kinds are left out. The bound keeps training on Spark's driver small.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    known = known.where(~held_out("id")).groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("high")).where("label = high")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    present = known.join(texts.select("id"), "id", "left_semi")
    picked = F.broadcast(present.orderBy(F.xxhash64("id"), "id").limit(most).select("id", "label"))
    found = texts.join(picked, "id").groupBy("id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
    return found.orderBy(F.xxhash64("id"), "id").select("text", "label").toArrow().combine_chunks()


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights, the last one for a constant, by Newton's method; ``ridge`` penalises all but the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-6]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x @ w)
        slope = x.T @ (p - y) + penalty * w
        bend = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return w


class Held(NamedTuple):
    """Which texts (rows) hold which words (columns): a pair for each, and further dense columns."""

    rows: np.ndarray
    columns: np.ndarray
    words: int
    more: np.ndarray

    def times(self, w: np.ndarray) -> np.ndarray:
        """The matrix, with a last column of ones, times the weights."""
        return np.bincount(self.rows, w[self.columns], len(self.more)) + self.more @ w[self.words : -1] + w[-1]

    def back(self, r: np.ndarray) -> np.ndarray:
        return np.r_[np.bincount(self.columns, r[self.rows], self.words), self.more.T @ r, r.sum()]


def fit_sparse_logistic(x: Held, y: np.ndarray, use: np.ndarray, ridge: float, steps: int = 30) -> np.ndarray:
    """Weights as of fit_logistic, learned from the rows that ``use`` marks; each step is solved by conjugate gradients.

    A word's penalty is divided by the square of its log ratio between the classes, so that the many words
    that tell nothing do not share the weight of those that do.
    """
    share = lambda of: (np.bincount(x.columns, of[x.rows], x.words) + 1) / (of.sum() + 2)
    ratio = np.log(share(use * y) / share(use * (1 - y)))
    penalty = np.r_[ridge / np.maximum(ratio**2, 1e-4), np.full(x.more.shape[1], ridge), 1e-6]
    w = np.zeros(len(penalty))
    for _ in range(steps):
        p = probability(x.times(w))
        slope = x.back(use * (p - y)) + penalty * w
        if np.abs(slope).max() < 1e-2:
            break
        bend = use * (p * (1 - p) + 1e-9)
        scale = np.r_[np.bincount(x.columns, bend[x.rows], x.words), (x.more**2).T @ bend, bend.sum()] + penalty
        step, left = np.zeros(len(w)), slope
        along = left / scale
        size = left @ along
        least = size * 1e-3
        for _ in range(50):
            ahead = x.back(bend * x.times(along)) + penalty * along
            far = size / (along @ ahead)
            step, left = step + far * along, left - far * ahead
            before, size = size, left @ (left / scale)
            if size <= least:
                break
            along = left / scale + size / before * along
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return w


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
