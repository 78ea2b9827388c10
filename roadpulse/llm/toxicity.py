"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each classifier sees which words a text holds and
the probabilities that the categories before it got; in training, those come from models that did not see
the document. The last category is toxicity as a whole, learned from the labels. The ones before it are kinds of abuse that
the labelled documents themselves show: toxic texts are parted by the telling words that they use together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.shingles import text_slices, word_hashes
from roadpulse.llm.training import Held, fit_sparse_logistic, labelled_sample, probability

#: Fits weights for the same texts and categories to each of several choices of rows.
Fit = Callable[[Held, np.ndarray, list[np.ndarray]], list[np.ndarray]]

TRAIN_DOCS = 16_000
#: A word counts if so many different texts of the sample hold it.
LEAST_TEXTS = 5
FOLDS = 4
THRESHOLD = 0.3
RIDGE = 0.2
#: Toxic texts are parted into so many kinds.
KINDS = 2
_KIND_STEPS = 20

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _words(texts: pa.Array):
    """Yields (first row, words, each text's first word) by letters alone, for slices of the column."""
    for row, data, offsets in text_slices(texts):
        yield row, *word_hashes(data, offsets, _BETWEEN)


def _held(texts: pa.Array, vocabulary: np.ndarray) -> Held:
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, words, firsts in _words(texts):
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)) + row
        place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        hit = vocabulary[place] == words
        pairs = np.unique(text[hit] * len(vocabulary) + place[hit])
        rows.append(pairs // len(vocabulary))
        columns.append(pairs % len(vocabulary))
    return Held(np.concatenate(rows), np.concatenate(columns), len(vocabulary), np.zeros((len(texts), 0)))


class ToxicityModel(NamedTuple):
    vocabulary: np.ndarray
    chain: list[np.ndarray]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """A column of probabilities for each category of the chain."""
        x = _held(texts, self.vocabulary)
        for weights in self.chain:
            x = x._replace(more=np.column_stack([x.more, probability(x.times(weights))]))
        return x.more


def _known_words(texts: pa.Array) -> np.ndarray:
    """The words that at least LEAST_TEXTS texts hold."""
    found = [np.zeros(0, np.uint64)]
    for _, words, firsts in _words(texts):
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        order = np.lexsort((words, text))
        words, text = words[order], text[order]
        found.append(words[np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])][: len(words)]])
    words, total = np.unique(np.concatenate(found), return_counts=True)
    known = words[total >= LEAST_TEXTS]
    return known if len(known) else np.zeros(1, np.uint64)


def abuse_kinds(x: Held, toxic: np.ndarray) -> np.ndarray:
    """A row of 0 and 1 for each of KINDS kinds, which part the toxic texts by the telling words they hold.

    Each kind starts from the most telling word that the kinds before it leave without a text, and then takes
    the texts whose words it holds the largest share of, until no text moves (k-means by cosine).
    """
    shares = lambda texts: (np.bincount(x.columns, texts[x.rows], x.words) + 1) / (texts.sum() + 2)
    telling = np.maximum(np.log(shares(toxic) / shares(1 - toxic)), 0)
    kinds, free = np.zeros((KINDS, len(toxic))), toxic.copy()
    for kind in kinds:
        word = np.argmax(telling * np.bincount(x.columns, free[x.rows], x.words))
        kind[x.rows[x.columns == word]] = 1
        kind *= free
        free -= kind
    for _ in range(_KIND_STEPS):
        centres = [telling * np.bincount(x.columns, kind[x.rows], x.words) for kind in kinds]
        near = [np.bincount(x.rows, (telling * c)[x.columns], len(toxic)) / (np.linalg.norm(c) + 1e-12) for c in centres]
        moved = (np.arange(KINDS)[:, None] == np.argmax(near, axis=0)) * toxic
        if (moved == kinds).all():
            break
        kinds = moved
    return kinds


def _fit_here(x: Held, y: np.ndarray, uses: list[np.ndarray]) -> list[np.ndarray]:
    return [fit_sparse_logistic(x, y, use, RIDGE) for use in uses]


def _fit_on(spark: SparkSession) -> Fit:
    """Fits each of the models in a task of its own; what the tasks share is bounded by the labelled sample."""

    def fit_all(x: Held, y: np.ndarray, uses: list[np.ndarray]) -> list[np.ndarray]:
        shared = spark.sparkContext.broadcast((tuple(x), y, uses))

        def fit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                for k in part["id"]:
                    x, y, uses = shared.value
                    yield pd.DataFrame({"id": [k], "weights": _fit_here(Held(*x), y, [uses[k]])})

        found = spark.range(0, len(uses), 1, len(uses)).mapInPandas(fit, "id long, weights array<double>").collect()
        shared.destroy()
        return [np.array(r.weights) for r in sorted(found)]

    return fit_all


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, fit: Fit = _fit_here) -> ToxicityModel:
    """The chain over the kinds of abuse and toxicity; without both labels every probability is near that of the one given.

    Copies of a text with the same label count once.
    """
    once = pa.table({"text": texts, "toxic": toxic, "row": np.arange(len(texts))}).group_by(["text", "toxic"]).aggregate([("row", "min")])
    kept = np.sort(once["row_min"].to_numpy())
    texts, toxic = texts.take(pa.array(kept)), toxic[kept]
    vocabulary = _known_words(texts)
    if len(np.unique(toxic)) < 2:
        certain = 10.0 if len(toxic) and toxic[0] else -10.0
        return ToxicityModel(vocabulary, [np.r_[np.zeros(len(vocabulary) + k), certain] for k in range(KINDS + 1)])
    x, chain = _held(texts, vocabulary), []
    fold = np.arange(len(toxic)) % FOLDS
    every = np.ones(len(toxic))
    for y in abuse_kinds(x, toxic):
        weights, *parts = fit(x, y, [every, *((fold != k).astype(float) for k in range(FOLDS))])
        chain.append(weights)
        unseen = np.choose(fold, [probability(x.times(part)) for part in parts])
        x = x._replace(more=np.column_stack([x.more, unseen]))
    chain += fit(x, toxic, [every])
    return ToxicityModel(vocabulary, chain)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Per document: its id, the probability of each kind of abuse (p_kind1, p_kind2), p_toxic, and toxic (0 or 1).

    The model learns from at most TRAIN_DOCS labelled documents outside the held-out fifth. Null and empty
    texts hold no words and get the probabilities of such texts. Other columns are not returned.
    """
    sample = labelled_sample(docs, labels, label_col, TRAIN_DOCS, id_col, text_col)
    texts = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    model = fit_toxicity(texts, sample["label"].to_numpy().astype(float), _fit_on(docs.sparkSession))
    names = [*(f"p_kind{k + 1}" for k in range(KINDS)), "p_toxic"]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def predict(part: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.predict(pa.Array.from_pandas(part, type=pa.large_string())), columns=names)

    scored = docs.select(F.col(id_col).alias("doc_id"), predict(F.col(text_col)).alias("p"))
    return scored.select("doc_id", "p.*").withColumn("toxic", (F.col("p_toxic") >= THRESHOLD).cast("int"))
