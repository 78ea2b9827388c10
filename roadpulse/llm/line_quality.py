"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines beside it speak for either state, and
two weights say how readily a state continues on the next line. Forward-backward gives each line's chance
of being good; the mean over the lines, weighted by length, is the document's quality, which a logistic
curve turns into the chance of a good label.

Labels exist for documents only. Training starts with each line labelled as its document, then lets lines
of bad documents that look good change sides, and fits again.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shingles import text_slices, word_hashes
from roadpulse.llm.training import fit_logistic, held_out, labelled_sample, probability

#: Documents that training reads at most.
TRAIN_DOCS = 4_000
ACCEPT = 0.3

_KIND = np.full(256, 1)  # letters, those outside ASCII included
_KIND[65:91] = 0
_KIND[[*range(0, 33), 127]] = 2
_KIND[48:58] = 3
_KIND[[ord(c) for c in ".,;:'\"-()?"]] = 4
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 5


class Lines(NamedTuple):
    """Features and lengths of the lines of consecutive texts; those of text i start at starts[i]."""

    features: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> Lines:
    breaks = np.flatnonzero(data == 10) + 1
    text_of_break = np.searchsorted(offsets, breaks - 1, "right") - 1
    bounds = np.concatenate([offsets[:-1], breaks])
    text = np.concatenate([np.arange(len(offsets) - 1), text_of_break])
    order = np.lexsort((bounds, text))
    begin, text = bounds[order], text[order]
    ends = np.r_[begin, len(data)]
    n, length = len(begin), np.diff(ends)
    kinds = np.bincount(np.repeat(np.arange(n) * 6, length) + _KIND[data], minlength=6 * n).reshape(n, 6).astype(float)
    words, firsts = word_hashes(data, ends)
    count = np.diff(firsts)
    again = np.r_[False, words[1:] == words[:-1]]
    twice = np.r_[0, np.cumsum(again)]
    letters = np.maximum(kinds[:, 0] + kinds[:, 1], 1)
    own = np.column_stack(
        [
            kinds[:, 0] / letters,
            np.minimum(kinds[:, 5] / np.maximum(count, 1), 4),
            kinds[:, 3] / np.maximum(length, 1),
            (twice[firsts[1:]] - twice[firsts[:-1]]) / np.maximum(count, 1),
            kinds[:, 4] / np.maximum(count, 1),
            np.log1p(count),
            np.minimum(letters / np.maximum(count, 1), 20) / 10,
        ]
    )
    inner = np.r_[False, text[1:] == text[:-1]]
    before = np.where(inner[:, None], np.roll(own, 1, axis=0), own)
    after = np.where(np.r_[inner[1:], False][:, None], np.roll(own, -1, axis=0), own)
    beside = (before + after)[:, :4] / 2
    return Lines(np.column_stack([own, beside, np.ones(n)]), length + 1.0, np.searchsorted(text, np.arange(len(offsets))))


def marginals(speaks: np.ndarray, starts: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance of being good, and the expected number of steps bad-bad and good-good.

    ``speaks`` has the log-odds of the features for good; ``stay`` the weights of bad-bad and good-good.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = starts[:-1][order], sizes[order]
    most = int(sizes[0]) if len(sizes) else 0
    active = [int(np.searchsorted(-sizes, -t, "left")) for t in range(most)]
    emit = np.exp(np.column_stack([np.zeros(len(speaks)), np.clip(speaks, -30, 30)]))
    emit /= emit.sum(axis=1, keepdims=True)
    step = np.exp(np.array([[stay[0], 0.0], [0.0, stay[1]]]))
    ahead, back = emit.copy(), np.ones_like(emit)
    for t in range(most):
        at = first[: active[t]] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t in range(most - 2, -1, -1):
        at = first[: active[t + 1]] + t
        back[at] = (back[at + 1] * emit[at + 1]) @ step.T
        back[at] /= back[at].sum(axis=1, keepdims=True)
    good = ahead * back
    good = good[:, 1] / good.sum(axis=1)
    later = np.ones(len(emit), bool)
    later[starts[:-1]] = False
    at = np.flatnonzero(later)
    pair = ahead[at - 1][:, :, None] * step * (emit[at] * back[at])[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return good, np.array([pair[:, 0, 0].sum(), pair[:, 1, 1].sum()])


class QualityModel(NamedTuple):
    weights: np.ndarray
    stay: np.ndarray
    curve: np.ndarray

    def lines(self, lines: Lines) -> np.ndarray:
        return marginals(lines.features @ self.weights, lines.starts, self.stay)[0]

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The chance of a good label for each text."""
        lines = line_features(data, offsets)
        return probability(np.column_stack([_weighted(self.lines(lines), lines), np.ones(len(offsets) - 1)]) @ self.curve)


def _weighted(good: np.ndarray, lines: Lines) -> np.ndarray:
    return np.add.reduceat(good * lines.lengths, lines.starts[:-1]) / np.add.reduceat(lines.lengths, lines.starts[:-1])


def _joined(parts: list[Lines]) -> Lines:
    shift = np.cumsum([0, *(len(p.lengths) for p in parts)])
    starts = np.concatenate([*(p.starts[:-1] + s for p, s in zip(parts, shift, strict=False)), shift[-1:]])
    return Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.lengths for p in parts]), starts)


def _fit_field(lines: Lines, good: np.ndarray, weights: np.ndarray, stay: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient steps (Adam) on the log-likelihood of the lines' states."""
    later = np.ones(len(good), bool)
    later[lines.starts[:-1]] = False
    same = later & (good == np.roll(good, 1))
    seen = np.array([(same & (good == 0)).sum(), (same & (good == 1)).sum()], float)
    w = np.r_[weights, stay]
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        p, pairs = marginals(lines.features @ w[:-2], lines.starts, w[-2:])
        slope = np.r_[lines.features.T @ (good - p), seen - pairs] / len(good) - 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w = w + 0.15 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w[:-2], w[-2:]


def fit_quality(texts: pa.Array, labels: np.ndarray, turns: int = 3, steps: int = 80) -> QualityModel:
    """A model from texts and their labels, 1 for good; without both labels it calls every text as the one given."""
    if len(np.unique(labels)) < 2:
        certain = 10.0 if len(labels) == 0 or labels[0] else -10.0
        return QualityModel(np.zeros(12), np.zeros(2), np.array([0.0, certain]))
    lines = _joined([line_features(data, offsets) for _, data, offsets in text_slices(texts)])
    label = np.repeat(labels, np.diff(lines.starts)).astype(float)
    good, weights, stay = label, np.zeros(lines.features.shape[1]), np.zeros(2)
    for _ in range(turns):
        weights, stay = _fit_field(lines, good, weights, stay, steps)
        p = marginals(lines.features @ weights, lines.starts, stay)[0]
        worst = np.repeat(np.minimum.reduceat(p, lines.starts[:-1]), np.diff(lines.starts))
        good = np.where((label == 0) & ((p < 0.5) | (p == worst)), 0.0, 1.0)
    p = marginals(lines.features @ weights, lines.starts, stay)[0]
    return QualityModel(weights, stay, fit_logistic(_weighted(p, lines)[:, None], labels, ridge=1e-3))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The documents with ``quality_score``, the chance of a good label from 0 to 1; all other columns stay.

    The model learns from at most TRAIN_DOCS labelled documents, none of them held out, and reads nothing
    but their texts. Null and empty texts are one empty line and get a score too. An existing column of the
    new one's name is replaced.
    """
    sample = labelled_sample(docs, labels, label_col, TRAIN_DOCS, id_col, text_col)
    texts = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    model = fit_quality(texts, sample["label"].to_numpy())

    @F.pandas_udf("double")
    def score(part: pd.Series) -> pd.Series:
        slices = text_slices(pa.Array.from_pandas(part, type=pa.large_string()))
        return pd.Series(np.concatenate([np.zeros(0), *(model.scores(data, offsets) for _, data, offsets in slices)]))

    return docs.withColumn("quality_score", score(F.col(text_col)))


def accepted(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """The documents whose score reaches ACCEPT, with their own columns."""
    return score_quality(docs, labels, **columns).where(F.col("quality_score") >= ACCEPT).select(*docs.columns)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted."""
    scored = score_quality(docs.select("doc_id", "text"), labels)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted")
    )
