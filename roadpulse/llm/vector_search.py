"""Approximate nearest neighbours by inner product over balanced posting lists.

Vectors are grouped by length, each group half as long as the one before. Within a group they are divided by
its largest length and given one more coordinate that brings them to length 1, so the largest inner product is
the smallest distance, and no vector is lost beside much longer ones. Centroids come from a bounded sample; clusters that
grow beyond their share are split. Every vector goes to its nearest centroid's list, and those near a
border also to the other lists about as near. Centroids are found by walking a graph of neighbouring
centroids held in memory. In each group of lengths, a query reads the lists whose distance is within a ratio of
the nearest one's. A query that finds too few vectors there reads all lists, which gives the exact answer.

Long lists and lists with many queries are dealt out in blocks, so no task holds a whole list. Of equal
vectors, only the smallest ids can be among the nearest found; the others are left out early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import shared_dir

#: Centroids are learned from at most so many vectors, and number at most MAX_LISTS.
SAMPLE = 40_000
LIST_SIZE = 250
MAX_LISTS = 4_096
BORDER_RATIO = 1.12
COPIES = 4
SEARCH_RATIO = 1.6
LISTS_READ = 64
BLOCK = 4_000


class CentroidGraph:
    """Centroids of length 1 with links to their nearest ones, searched from fixed entry points."""

    def __init__(self, centroids: np.ndarray, degree: int = 24):
        self.centroids = centroids
        n = len(centroids)
        near = centroids @ centroids.T
        np.fill_diagonal(near, -np.inf)
        links = np.argsort(-near, axis=1)[:, : min(degree, max(1, n - 1))]
        far = np.random.default_rng(7).integers(0, n, (n, 4))  # long links keep distant parts connected
        self.links = np.concatenate([links, far], axis=1)
        self.entries = np.unique(np.linspace(0, n - 1, min(n, 48)).astype(np.int64))

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(centroid numbers, squared distances) of about the nearest ``count`` centroids, nearest first."""
        n, lists = len(vectors), len(self.centroids)
        width = min(lists, 2 * count + 16)
        score = np.full((n, lists), -np.inf, np.float32)
        score[:, self.entries] = vectors @ self.centroids[self.entries].T
        opened = np.zeros((n, lists), bool)
        rows = np.arange(n)
        while True:
            front = np.argpartition(-score[rows], width - 1, axis=1)[:, :width]
            value = np.where(opened[rows[:, None], front], -np.inf, score[rows[:, None], front])
            best = np.argsort(-value, axis=1)[:, :4]
            more = np.take_along_axis(value, best, 1)
            going = more[:, 0] > -np.inf
            rows, best, front, more = rows[going], best[going], front[going], more[going]
            if not len(rows):
                break
            pick = np.take_along_axis(front, best, 1)
            opened[rows[:, None], pick] |= more > -np.inf
            new = self.links[pick].reshape(len(rows), -1)
            score[rows[:, None], new] = np.einsum("nd,nkd->nk", vectors[rows], self.centroids[new])
        found = np.argsort(-score, axis=1, kind="stable")[:, :count]
        return found, np.maximum(0, 2 - 2 * np.take_along_axis(score, found, 1))


def learn_centroids(vectors: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """k-means on the sphere; each round moves the emptiest clusters into the fullest ones to balance them."""
    rng = np.random.default_rng(3)
    lists = min(lists, len(vectors))
    centroids = vectors[rng.choice(len(vectors), lists, replace=False)].copy()
    for turn in range(rounds):
        of = np.concatenate([np.argmax(vectors[i : i + 4096] @ centroids.T, axis=1) for i in range(0, len(vectors), 4096)])
        size = np.bincount(of, minlength=lists)
        order = np.argsort(of, kind="stable")
        filled = np.flatnonzero(size)
        centroids[filled] = np.add.reduceat(vectors[order], np.cumsum(size)[filled] - size[filled], axis=0)
        if turn < rounds - 2:
            full = np.argsort(-size)[: max(1, lists // 20)]
            for a, b in zip(full, np.argsort(size), strict=False):
                if size[a] > 2 * len(vectors) / lists and size[b] < size[a] / 4:
                    centroids[b] = vectors[rng.choice(np.flatnonzero(of == a))]
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _lengths(x: np.ndarray) -> np.ndarray:
    """Lengths of vectors, also where squares would leave the range of a double."""
    most = np.abs(x).max(axis=1)
    return most * np.linalg.norm(x / most[:, None], axis=1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector that is neither null, empty nor zero and holds finite numbers alone."""
    fine = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(F.col("id").isNotNull() & F.col("v").isNotNull() & F.coalesce(fine, F.lit(False)))
        .where(F.exists("v", lambda x: x != 0))
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", exact: bool = False
) -> DataFrame:
    """For each query the ``count`` vectors of largest inner product: query_id, rank, vec_id, score.

    ``queries`` has the columns of ``vectors``; a query never finds its own id. Scores are inner products of
    the original vectors in double precision, ties go to the smaller id. Vectors that are null, empty, zero
    or hold null or non-finite components take no part, nor do rows without an id, nor vectors of another
    length than most. Every other vector is indexed. Repeated rows count once. A query finds ``count`` vectors if
    there are as many. With ``exact``, every query reads all lists, so the result is exact.
    """
    shared_dir(vectors.sparkSession)
    sc = vectors.sparkSession.sparkContext
    base, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    most = F.array_max(F.transform("v", lambda x: F.abs(x)))
    norm = most * F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + (x / most) * (x / most)))
    sizes = base.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max(norm).alias("norm")).orderBy(F.desc("rows"), "n").head()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, total, longest = sizes
    base, asked = base.where(F.size("v") == width), asked.where(F.size("v") == width)

    def halvings(x: np.ndarray) -> np.ndarray:
        """How often the largest length can be halved before it falls below a vector's own."""
        return np.maximum(0, np.floor(np.log2(longest) - np.log2(_lengths(x)))).astype(np.int64)

    def lifted(x: np.ndarray) -> np.ndarray:
        x = x / np.ldexp(longest, -halvings(x))[:, None]
        return np.concatenate([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1, keepdims=True)))], axis=1).astype(np.float32)

    picked = base.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(int(1.2e6 * SAMPLE / total) + 1)).select("v").limit(SAMPLE).toArrow()
    sample = _matrix(picked["v"].combine_chunks()) if picked.num_rows else _matrix(base.select("v").limit(SAMPLE).toArrow()["v"].combine_chunks())
    sample = np.unique(lifted(sample), axis=0)
    graph = sc.broadcast(CentroidGraph(learn_centroids(sample, max(1, min(MAX_LISTS, total // LIST_SIZE)))))

    def lists_of(x: np.ndarray, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        found, away = [], []
        for i in range(0, len(x), 1024):
            f, a = graph.value.nearest(x[i : i + 1024], most)
            found.append(f)
            away.append(a)
        found, away = np.concatenate(found), np.concatenate(away)
        return np.nonzero(away <= away[:, :1] * ratio**2 + 1e-9), found

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, x = batch["id"].to_numpy(), _matrix(batch["v"])
            keep = _smallest_ids(ids, x, count + 1)
            (row, place), found = lists_of(lifted(x[keep]), COPIES, BORDER_RATIO)
            yield _rows(found[row, place] + MAX_LISTS * halvings(x[keep])[row], ids[keep][row], x[keep][row])

    listed = "list int, id long, v array<double>"
    posted = base.mapInArrow(post, listed).checkpoint()
    lists = np.array([r[0] for r in posted.select("list").distinct().collect()], np.int64)  # MAX_LISTS for each group of lengths at most
    groups = np.unique(lists // MAX_LISTS)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["v"])
            direction = x / _lengths(x)[:, None]
            (row, place), found = lists_of(np.concatenate([direction, np.zeros((len(x), 1))], axis=1).astype(np.float32), LISTS_READ, SEARCH_RATIO)
            for group in groups:
                yield _rows(found[row, place] + MAX_LISTS * group, batch["id"].to_numpy()[row], x[row])

    def route_to_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["v"])
            for i, vec_id in enumerate(batch["id"].to_numpy()):
                yield _rows(lists, np.full(len(lists), vec_id), np.repeat(x[i : i + 1], len(lists), axis=0))

    asked = asked.dropDuplicates(["id"]).withColumn("same", F.xxhash64("v"))
    distinct = asked.groupBy("same").agg(F.first("v").alias("v")).select(F.col("same").alias("id"), "v")
    found = _read_lists(posted, distinct.mapInArrow(route_to_all if exact else route, listed).checkpoint(), count + 1).checkpoint()
    if not exact:
        held = found.groupBy(F.col("same").alias("id")).agg(F.count("*").alias("n"))
        short = distinct.join(held, "id", "left").where(F.coalesce("n", F.lit(0)) < min(count + 1, total)).select("id", "v").checkpoint()
        if not short.isEmpty():
            more = _read_lists(posted, short.mapInArrow(route_to_all, listed).checkpoint(), count + 1)
            found = found.join(short.select(F.col("id").alias("same")), "same", "left_anti").unionByName(more)
    answers = asked.select(F.col("id").alias("query_id"), "same").join(found, "same").where("vec_id <> query_id")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", ranked).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _read_lists(posted: DataFrame, routed: DataFrame, count: int) -> DataFrame:
    """The ``count`` best vectors in the lists that each query was sent to: same, vec_id, score."""
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    grid = F.broadcast(blocks(posted, "vector_blocks").join(blocks(routed, "query_blocks"), "list"))  # a row for each list
    dealt = lambda rows, own, other: rows.join(grid, "list").select(
        "list", "id", "v", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
    )
    left = dealt(posted, "vector_blocks", "query_blocks")
    right = dealt(routed, "query_blocks", "vector_blocks")
    keys = ["list", "vector_blocks", "query_blocks"]

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return _FOUND.empty_table()
        return _closest(vectors, queries, count)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "same long, vec_id long, score double")
    best = Window.partitionBy("same").orderBy(F.desc("score"), "vec_id")
    return found.dropDuplicates(["same", "vec_id"]).withColumn("place", F.row_number().over(best)).where(F.col("place") <= count).drop("place")


_FOUND = pa.schema([("same", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _rows(lists: np.ndarray, ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    flat = pa.array(x.reshape(-1))
    v = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), flat)
    return pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int32)), pa.array(ids), v], ["list", "id", "v"])


def _smallest_ids(ids: np.ndarray, x: np.ndarray, count: int) -> np.ndarray:
    """Rows to keep so that each distinct vector has its ``count`` smallest ids."""
    key = np.ascontiguousarray(x + 0.0).view(np.dtype((np.void, x.shape[1] * 8))).ravel()
    of = np.unique(key, return_inverse=True)[1]
    order = np.lexsort((ids, of))
    start = np.flatnonzero(np.r_[True, np.diff(of[order]) > 0])
    place = np.arange(len(ids)) - np.repeat(start, np.diff(np.r_[start, len(ids)]))
    return order[place < count]


def _closest(vectors: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    ids, x = vectors["id"].to_numpy(), _matrix(vectors["v"].combine_chunks())
    asked, q = queries["id"].to_numpy(), _matrix(queries["v"].combine_chunks())
    out = []
    for i in range(0, len(q), 512):
        about = q[i : i + 512] @ x.T
        least = np.partition(about, -count, axis=1)[:, -count] if len(x) > count else np.full(len(about), -np.inf)
        row, column = np.nonzero(about >= least[:, None] - 1e-9 * np.abs(least[:, None]).clip(1e-300, 1e300))
        score = np.sum(q[i + row] * x[column], axis=1)  # summed alike everywhere, so equal vectors tie
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        start = np.searchsorted(row, np.arange(len(about)))
        keep = np.arange(len(row)) - start[row] < count
        out.append(pd.DataFrame({"same": asked[i + row[keep]], "vec_id": ids[column[keep]], "score": score[keep]}))
    return pa.Table.from_pandas(pd.concat(out), schema=_FOUND, preserve_index=False)
