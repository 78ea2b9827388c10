"""Documents whose sets of word shingles overlap: an exact Jaccard self-join, reported as components.

A pair links when its sets' intersection is at least ``percent`` of their union. Candidates come from
prefix filtering under several global token orders. Under any order that all documents share, the first
tokens of two linked sets have one in common. The first order puts common shingles last, so that its
prefixes hold mostly rare ones, and is used as the join key, with bounds from sizes and positions. The
other orders are random ones; a candidate has to share a prefix token under each of them before its sets
are intersected.

No group is turned into all of its pairs. Documents with equal sets are one node. Documents that share a
prefix token are first compared with one pivot of theirs; later, only those that did not join the pivot's
component are compared with the rest, and never with members of their own component.

Sets and documents are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.bitmaps import key_bitmap, maybe_in
from roadpulse.llm.shingles import SHINGLE_WORDS, Shingles, distinct, mix, text_shingles
from roadpulse.operators.graph import connected_components
from roadpulse.session import shared_dir

#: A shingle counts as common from this number of documents on. At most COMMON_MAX are put last; the
#: choice affects the speed alone, as any order of tokens gives the same pairs.
COMMON_DOCS = 64
COMMON_MAX = 1 << 20
_SEEN_TOGETHER = 3
_OTHER_ORDERS = (np.uint64(0x51AFD7ED558CCD1), np.uint64(0x2545F4914F6CDD1D))

_DOCS = "row_key long, doc_id {id_type}, set_id long, size int, parity binary, token long, docs int"
_POSTINGS = "token long, set_id long, size int, place int"


def _set_ids(sets: Shingles) -> np.ndarray:
    """A hash of each whole set; 0 for the empty one."""
    sums = np.zeros(len(sets.hashes) + 1, np.uint64)
    np.cumsum(mix(sets.hashes), out=sums[1:])
    sizes = np.diff(sets.starts).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[sets.starts[1:]] - sums[sets.starts[:-1]] + sizes), np.uint64(0))


def _parities(sets: Shingles) -> pa.Array:
    """Bits that tell of each value of the hashes' lowest bits whether a set has an odd number of it.

    Two sets differ in at least as many tokens as in bits, so most candidates fall before their sets are
    fetched. The number of bits is a power of two of at least twice the set's size.
    """
    sizes = np.diff(sets.starts)
    bits = 1 << np.maximum(8, np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = (ends - bits)[text] + (sets.hashes & (bits[text] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(place, minlength=int(bits.sum())) & 1).astype(np.uint8)).tobytes()
    return pa.array([packed[(e - n) // 8 : e // 8] for e, n in zip(ends, bits, strict=True)], pa.binary())


def _least_apart(a: bytes, b: bytes) -> int:
    """At least so many tokens are in one of two sets alone; halves of the longer bits are folded together."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


def _prefix_size(size: np.ndarray, percent: int) -> np.ndarray:
    return size - -(-size * percent // 100) + 1


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document: row_key, doc_id, n_shingles, component (a node id) and component_id.

    ``component_id`` is the smallest id among the documents that links lead to, itself included. Texts
    without words and null texts have no shingles and link with nothing; a text of fewer than ``width``
    words is one shingle. Null ids are ignored by the minimum, so a component of null ids alone has a null
    id. Repeated rows stay repeated. ``row_key`` hashes id and text. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    scanned = _scan(rows, width).checkpoint()
    known = scanned.where("token is null").select("row_key", "doc_id", "set_id", "size")
    sets = scanned.where("size > 0").groupBy("set_id").agg(F.min("row_key").alias("row_key"), F.first("size").alias("size"), F.first("parity").alias("parity"))
    common = (
        scanned.where("token is not null").groupBy("token").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= COMMON_DOCS)
    )
    common = np.array([r.token for r in common.orderBy(F.desc("docs")).limit(COMMON_MAX).collect()], np.int64).view(np.uint64)
    common = docs.sparkSession.sparkContext.broadcast(np.sort(common))

    postings = _postings(rows.select("text"), common, percent, width)
    shared = postings.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high")
    shared = shared.select("token").checkpoint()
    postings = _postings(rows.select("text"), common, percent, width, key_bitmap(shared, "token"))
    postings = postings.join(shared, "token").dropDuplicates(["token", "set_id"]).checkpoint()  # tasks post equal sets each

    first = F.struct("place", F.col("size").alias("pivot_size"), F.col("set_id").alias("pivot"))
    pivots = postings.groupBy("token").agg(F.min(first).alias("p")).select("token", "p.*").withColumnRenamed("place", "pivot_place")
    pivots = pivots.checkpoint()
    near = postings.join(pivots, "token").where("set_id <> pivot").where(_may_link("size", "place", "pivot_size", "pivot_place", percent))
    links = _verified(near.select(F.col("set_id").alias("a"), F.col("pivot").alias("b")), rows, sets, percent, width)

    labels = _components(links)
    labelled = (
        postings.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left")
        .withColumn("label", F.coalesce("component", "set_id"))
        .drop("component")
        .checkpoint()
    )
    of_pivot = labelled.join(pivots, "token").where("set_id = pivot").select("token", "pivot", F.col("label").alias("pivot_label"))
    apart = labelled.join(of_pivot.dropDuplicates(["token"]), "token").where("label <> pivot_label")
    rest = apart.select("token", "pivot", "pivot_label", *(F.col(c).alias(f"x_{c}") for c in ("set_id", "size", "place", "label")))
    across = (
        rest.join(labelled, "token")
        .where("label <> x_label and set_id <> pivot and (label = pivot_label or set_id < x_set_id)")
        .where(_may_link("size", "place", "x_size", "x_place", percent))
    )
    more = _verified(across.select(F.col("set_id").alias("a"), F.col("x_set_id").alias("b")), rows, sets, percent, width)
    if not more.isEmpty():
        labels = _components(links.unionByName(more))

    joined = (
        known.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left")
        .select("row_key", "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.coalesce("component", "set_id")).alias("component"))
        .checkpoint()
    )
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "component", "left").select(
        "row_key",
        "doc_id",
        F.col("n_shingles").cast("long").alias("n_shingles"),
        "component",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The documents with one of each component left: that of the smallest id, nulls last.

    Documents without words are kept, once for each id. All columns stay as they are.
    """
    found = similar_documents(docs, id_col, text_col, percent).select(
        "doc_id", "row_key", F.coalesce("component", "row_key").alias("component"), F.isnull("component").alias("empty")
    )
    found = found.checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    groups = found.groupBy("component", "empty").agg(F.min(order).alias("first"), F.count("*").alias("rows")).checkpoint()
    # Rows that are alone in their group stay without a shuffle of their texts.
    grouped = key_bitmap(found.join(groups.where("rows > 1"), ["component", "empty"], "left_semi"), "row_key")

    @F.pandas_udf("boolean")
    def maybe_grouped(keys: pd.Series) -> pd.Series:
        return pd.Series(maybe_in(grouped.value, keys.to_numpy()))

    keyed = docs.withColumn("__row_key", F.xxhash64(F.col(id_col), F.col(text_col)))
    alone = keyed.where(~maybe_grouped("__row_key"))
    firsts = groups.select(F.col("first.row_key").alias("__row_key"))
    others = keyed.where(maybe_grouped("__row_key")).join(firsts, "__row_key", "left_semi").dropDuplicates(["__row_key"])
    return alone.unionByName(others).drop("__row_key")


def _may_link(size: str, place: str, other_size: str, other_place: str, percent: int):
    """Whether enough tokens can still be shared from the common token's places on."""
    left = F.least(F.col(size) - F.col(place), F.col(other_size) - F.col(other_place)).cast("long")
    return left * (100 + percent) >= (F.col(size) + F.col(other_size)) * percent


def _components(links: DataFrame) -> DataFrame:
    nodes = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id")))
    return connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _scan(rows: DataFrame, width: int) -> DataFrame:
    """A row for each document, and one for each shingle that several documents of a batch share."""

    names = ["row_key", "doc_id", "set_id", "size", "parity", "token", "docs"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            parities = [pa.array([], pa.binary())]
            for _, shingles in text_shingles(batch["text"], width):
                sets = distinct(shingles)
                of_set = _set_ids(sets)
                ids.append(of_set)
                sizes.append(np.diff(sets.starts))
                parities.append(_parities(sets))
                fresh = np.zeros(len(of_set), bool)
                fresh[np.unique(of_set, return_index=True)[1]] = True
                value, docs = np.unique(sets.hashes[np.repeat(fresh, np.diff(sets.starts))], return_counts=True)
                seen.append(np.repeat(value[docs > 1], docs[docs > 1]))
            n = batch.num_rows
            value, docs = np.unique(np.concatenate(seen), return_counts=True)
            value, docs = value[docs >= _SEEN_TOGETHER], docs[docs >= _SEEN_TOGETHER]
            none = pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row_key"], batch["doc_id"], pa.array(np.concatenate(ids).view(np.int64)),
                    pa.array(np.concatenate(sizes).astype(np.int32)), pa.concat_arrays(parities), *none,
                ],
                names,
            )
            k = len(value)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.nulls(k, pa.int64()), pa.nulls(k, batch["doc_id"].type), pa.nulls(k, pa.int64()), pa.nulls(k, pa.int32()),
                    pa.nulls(k, pa.binary()), pa.array(value.view(np.int64)), pa.array(docs.astype(np.int32)),
                ],
                names,
            )

    return rows.mapInArrow(scan, _DOCS.format(id_type=rows.schema["doc_id"].dataType.simpleString()))


def _postings(rows: DataFrame, common, percent: int, width: int, wanted=None) -> DataFrame:
    """The prefix tokens of each distinct set under the order that puts common shingles last."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, done = common.value, set()
        for batch in batches:
            for _, shingles in text_shingles(batch["text"], width):
                sets = distinct(shingles)
                ids, sizes = _set_ids(sets), np.diff(sets.starts)
                fresh = np.array([i != 0 and i not in done and not done.add(i) for i in ids.tolist()], bool)
                text = np.repeat(np.arange(len(sizes)), sizes)
                is_last = np.isin(sets.hashes, last, kind="sort") if len(last) else np.zeros(len(text), bool)
                order = np.lexsort((is_last, text))  # stable, so hashes stay ascending
                token, place = sets.hashes[order], np.arange(len(text)) - sets.starts[text]
                keep = fresh[text] & (place < _prefix_size(sizes, percent)[text])
                if wanted is not None:
                    keep[keep] = maybe_in(wanted.value, token[keep])
                text = text[keep]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(token[keep].view(np.int64)), pa.array(ids[text].view(np.int64)),
                        pa.array(sizes[text].astype(np.int32)), pa.array(place[keep].astype(np.int32)),
                    ],
                    ["token", "set_id", "size", "place"],
                )

    return rows.mapInArrow(post, _POSTINGS)


def _sets(rows: DataFrame, wanted, width: int) -> DataFrame:
    """The whole sets of the rows whose keys are wanted, as bytes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            keep = maybe_in(wanted.value, batch["row_key"].to_numpy())
            for _, shingles in text_shingles(batch["text"].filter(pa.array(keep)), width):
                sets = distinct(shingles)
                ids, data = _set_ids(sets), sets.hashes.tobytes()
                fresh = [k for k, i in enumerate(ids.tolist()) if i and i not in done and not done.add(i)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[fresh].view(np.int64)),
                        pa.array([data[8 * sets.starts[k] : 8 * sets.starts[k + 1]] for k in fresh], pa.binary()),
                    ],
                    ["set_id", "tokens"],
                )

    return rows.mapInArrow(build, "set_id long, tokens binary")


def _verified(pairs: DataFrame, rows: DataFrame, sets: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) that link, as a table on shared storage."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([_least_apart(a, b) for a, b in zip(batch["parity"].to_pylist(), batch["b_parity"].to_pylist(), strict=True)], np.int64)
            total = batch["size"].to_numpy().astype(np.int64) + batch["b_size"].to_numpy()
            keep = apart * (100 + percent) <= total * (100 - percent)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep))

    of_a = sets.select(F.col("set_id").alias("a"), "size", "parity")
    of_b = sets.select(F.col("set_id").alias("b"), F.col("size").alias("b_size"), F.col("parity").alias("b_parity"))
    pairs = pairs.distinct().join(of_a, "a").join(of_b, "b").select("a", "b", "size", "parity", "b_size", "b_parity")
    pairs = pairs.mapInArrow(screen, "a long, b long").checkpoint()
    if pairs.isEmpty():
        return pairs
    ids = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    tokens = _sets(rows.select("row_key", "text"), key_bitmap(sets.join(ids, "set_id", "left_semi"), "row_key"), width)
    tokens = tokens.join(ids, "set_id", "left_semi").checkpoint()
    both = pairs.join(tokens.select(F.col("set_id").alias("a"), F.col("tokens").alias("of_a")), "a")
    both = both.join(tokens.select(F.col("set_id").alias("b"), F.col("tokens").alias("of_b")), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                _linked(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                for x, y in zip(batch["of_a"], batch["of_b"], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "of_a", "of_b").mapInArrow(verify, "a long, b long").distinct().checkpoint()


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Shares a prefix token under every other order, then enough of all tokens."""
    for order in _OTHER_ORDERS:
        firsts = [np.sort(mix(s ^ order))[: _prefix_size(len(s), percent)] for s in (x, y)]
        if not _common(*firsts):
            return False
    both = _common(x, y)
    return 100 * both >= percent * (len(x) + len(y) - both)


def _common(x: np.ndarray, y: np.ndarray) -> int:
    merged = np.sort(np.concatenate([x, y]))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
