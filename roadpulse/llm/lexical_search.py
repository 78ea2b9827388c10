"""Ranked search of whole texts by their terms, through bit-sliced Bloom signatures.

Blocks of documents hold one bitmap of document rows for each signature bit. And-ing the bitmaps of a term's
bits marks every row that holds the term, and few others. A term is entered once for each level of occurrences
that it reaches, so summing an item's weights over the marked rows, level by level, gives an upper bound of
every document's score. The best bounds lead to documents whose exact scores set a threshold for each item; all
documents whose bound reaches it are then scored exactly from their texts, and only those are left out that
provably lie below.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased, compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.bitmaps import key_bitmap, maybe_in
from roadpulse.llm.shingles import mix, text_slices, word_hashes
from roadpulse.session import run_dir

#: Signature bits for each entry, and how many of them an entry sets.
ENTRY_BITS = 12
HASHES = 4
#: A term is entered for each of these numbers of occurrences that it reaches.
LEVELS = np.array([1, 2, 3, 5, 9, 17, 33])
#: Cells (signature bits x documents) of a block.
BLOCK_CELLS = 1 << 22
#: Items are searched for in groups of about so many terms, which are broadcast.
TERMS_AT_ONCE = 20_000

SCALE = 1_000_000_000
_BETWEEN = np.zeros(256, bool)
for _first, _last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    _BETWEEN[_first : _last + 1] = True


class Counts(NamedTuple):
    """Occurrences of the distinct terms of some texts: text row, term and times, by row and term; words in each text."""

    row: np.ndarray
    term: np.ndarray
    times: np.ndarray
    words: np.ndarray


def count_terms(texts: pa.Array) -> Counts:
    """Counts the terms of whole texts; a null text has none."""
    rows, terms, times, words = [], [], [], []
    for first, data, offsets in text_slices(texts):
        term, starts = word_hashes(data, offsets, _BETWEEN)
        length = np.diff(starts)
        row = np.repeat(np.arange(len(length)), length)
        order = np.lexsort((term, row))
        row, term = row[order], term[order]
        fresh = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])]) if len(row) else row
        rows.append(row[fresh] + first)
        terms.append(term[fresh])
        times.append(np.diff(np.r_[fresh, len(row)]))
        words.append(length)
    if not words:
        return Counts(*(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64)))
    return Counts(*(np.concatenate(x) for x in (rows, terms, times, words)))


def signature_bits(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The signature bits of terms at a level, HASHES for each; ``width`` is a power of two."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level)
    return (mix(terms[:, None] + seeds) & np.uint64(width - 1)).astype(np.int64)


def saturated(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term's occurrences add to a score for each unit of its weight, given the document's length factor."""
    return SCALE * times // (1000 * times + 12 * length)


_HELD = pa.list_(pa.struct([("term", pa.int64()), ("docs", pa.int64())]))
_BLOCK = pa.schema(
    [("docs", pa.int64()), ("total", pa.int64()), ("ids", pa.binary()), ("words", pa.binary()), ("width", pa.int64()), ("slices", pa.binary()), ("held", _HELD)]
)
_BLOCK_DDL = "docs long, total long, ids binary, words binary, width long, slices binary, held array<struct<term:long,docs:long>>"


def _blocks(ids: np.ndarray, counts: Counts) -> Iterator[tuple]:
    """Blocks of documents of like length: their number and words, ids, words of each, signature width and a bitmap of rows for each bit."""
    levels = np.searchsorted(LEVELS, counts.times, "right")
    entries = np.bincount(counts.row, weights=levels, minlength=len(ids)).astype(np.int64)
    width_of = np.where(entries > 0, 1 << np.ceil(np.log2(np.maximum(8, ENTRY_BITS * entries))).astype(np.int64), 0)
    for width in np.unique(width_of[width_of > 0]):
        members = np.flatnonzero(width_of == width)
        step = max(8, BLOCK_CELLS // int(width))
        for i in range(0, len(members), step):
            docs = members[i : i + step]
            column = np.full(len(ids), -1)
            column[docs] = np.arange(len(docs))
            mine = column[counts.row] >= 0
            at, term, level = column[counts.row[mine]], counts.term[mine], levels[mine]
            cells = np.zeros((width, len(docs)), bool)
            for k in range(len(LEVELS)):
                reached = level > k
                cells[signature_bits(term[reached], k, width), at[reached][:, None]] = True
            words = counts.words[docs]
            yield len(docs), int(words.sum()), ids[docs].tobytes(), words.tobytes(), int(width), np.packbits(cells, axis=1).tobytes()


class Queries(NamedTuple):
    """Items to search for: ids, the terms of all, and for item i the places of its terms and their weights from starts[i] on."""

    ids: list
    terms: np.ndarray
    starts: np.ndarray
    place: np.ndarray
    weight: np.ndarray

    def of(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[item], self.starts[item + 1])
        return self.place[part], self.weight[part]


class Corpus(NamedTuple):
    """Documents that hold terms, and all their terms."""

    docs: int
    words: int

    def length_factor(self, words: np.ndarray) -> np.ndarray:
        return 75 + 25 * words * self.docs // self.words


def upper_bounds(queries: Queries, corpus: Corpus, words: np.ndarray, width: int, slices: np.ndarray) -> Iterator[np.ndarray]:
    """For each item a bound that no document of the block exceeds with its score."""
    factor = corpus.length_factor(words)
    before = np.zeros(len(words), np.int64)
    marked, gains = [], []
    live = np.arange(len(queries.terms))
    for k in range(len(LEVELS)):
        held = np.bitwise_and.reduce(slices[signature_bits(queries.terms[live], k, width)], axis=1)
        some = held.any(axis=1)
        live, held = live[some], held[some]
        if not len(live):
            break
        most = saturated(LEVELS[k + 1] - 1, factor) if k + 1 < len(LEVELS) else np.full(len(words), SCALE // 1000)
        place = np.full(len(queries.terms), -1)
        place[live] = np.arange(len(live))
        marked.append((place, np.unpackbits(held, axis=1, count=len(words))))
        gains.append(most - before)
        before = most
    for item in range(len(queries.ids)):
        terms, weight = queries.of(item)
        bound = np.zeros(len(words))
        for (place, rows), gain in zip(marked, gains, strict=True):
            found = place[terms]
            if not (found >= 0).any():
                break
            bound += (weight[found >= 0].astype(float) @ rows[found[found >= 0]].astype(float)) * gain
        yield bound


def exact_scores(queries: Queries, corpus: Corpus, counts: Counts, docs: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Scores of pairs of a counted text and an item."""
    places = len(queries.terms)
    at = np.searchsorted(queries.terms, counts.term)
    known = at < places
    known[known] = queries.terms[at[known]] == counts.term[known]
    key, times = counts.row[known] * places + at[known], counts.times[known]  # ascending, as rows and terms are
    size = queries.starts[items + 1] - queries.starts[items]
    pair = np.repeat(np.arange(len(docs)), size)
    entry = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(queries.starts[items], size)
    wanted = docs[pair] * places + queries.place[entry]
    found = np.minimum(np.searchsorted(key, wanted), max(0, len(key) - 1))
    hit = key[found] == wanted if len(key) else np.zeros(len(wanted), bool)
    pair, entry, found = pair[hit], entry[hit], found[hit]
    gain = queries.weight[entry] * saturated(times[found], corpus.length_factor(counts.words[docs[pair]]))
    scores = np.zeros(len(docs), np.int64)
    np.add.at(scores, pair, gain)
    return scores


def search(docs: DataFrame, items: DataFrame, count: int = 20, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``count`` best documents for each item: item_id, rank, doc_id, score.

    With N documents that hold terms, df of them holding a term, n terms in the document and L in all, a term
    that occurs tf times adds w * (10^9 tf div (1000 tf + 12 m)) for each occurrence in the item, where
    w = floor(1000 ln((2N + 2) / (2 df + 1))) and m = 75 + 25 n N div L. Scores above 0 are ranked from 1 on,
    equal ones by document id. Null and empty texts hold no terms. Rows without a document id are left out;
    an item's id may be null. Repeated items count once, and different texts under one item id are searched
    for together. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "search")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    wanted = items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    item_terms = wanted.mapInArrow(_item_terms, f"item_id {wanted.schema['item_id'].dataType.simpleString()}, term long, times long")
    item_terms = kept(item_terms.groupBy("item_id", "term").agg(F.sum("times").alias("times")), "items")
    asked_for = key_bitmap(item_terms, "term")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_terms(batch["text"])
            terms, held = np.unique(counts.term[maybe_in(asked_for.value, counts.term)], return_counts=True)
            first = [{"term": t, "docs": n} for t, n in zip(terms.view(np.int64).tolist(), held.tolist(), strict=True)]
            for block in _blocks(batch["doc_id"].to_numpy(), counts):
                yield pa.RecordBatch.from_pylist([dict(zip(_BLOCK.names, (*block, first), strict=True))], _BLOCK)
                first = []

    blocks = kept(docs.mapInArrow(index, _BLOCK_DDL), "index")
    totals = blocks.agg(F.sum("docs"), F.sum("total")).head()
    out = "item_id {}, rank int, doc_id long, score long".format(wanted.schema["item_id"].dataType.simpleString())
    if not totals[0]:
        return spark.createDataFrame([], out)
    corpus = Corpus(*totals)
    held = blocks.select(F.inline("held")).groupBy("term").agg(F.sum("docs").alias("df"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * corpus.docs + 2) / (2.0 * F.col("df") + 1))).cast("long")
    weighted = kept(item_terms.join(held, "term").select("item_id", "term", (weight * F.col("times")).alias("weight")), "weights")
    groups = weighted.count() // TERMS_AT_ONCE + 1
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = None
    for group in range(groups):
        part = _search_group(docs, blocks, corpus, weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group), count, kept, f"group{group}")
        if part is not None:
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], out)
    ranked = found.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = count_terms(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["item_id"].take(pa.array(counts.row)), pa.array(counts.term.view(np.int64)), pa.array(counts.times)], ["item_id", "term", "times"]
        )


def _queries(weighted: DataFrame) -> Queries:
    """Brings a group of items, bounded by TERMS_AT_ONCE, to the driver."""
    rows = weighted.where("weight > 0").groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")).toArrow()
    terms, weights = rows["terms"].combine_chunks(), rows["weights"].combine_chunks()
    distinct, place = np.unique(terms.flatten().to_numpy().view(np.uint64), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())]).astype(np.int64)
    return Queries(rows["item_id"].to_pylist(), distinct, starts, place, weights.flatten().to_numpy())


def _search_group(docs: DataFrame, blocks: DataFrame, corpus: Corpus, weighted: DataFrame, count: int, kept, name: str) -> DataFrame | None:
    """Exact scores of all documents that can be among the best for a group of items: item_id, doc_id, score."""
    group = _queries(weighted)
    if not group.ids:
        return None
    sc = docs.sparkSession.sparkContext
    queries = sc.broadcast(group)

    def bounded(least: np.ndarray | None):
        """(item, doc_id) pairs whose bound reaches the item's least score, or of each block the highest bounds."""

        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    ids, words = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["words"], np.int64)
                    slices = np.frombuffer(row["slices"], np.uint8).reshape(row["width"], -1)
                    items, rows, bounds = [], [], []
                    for item, bound in enumerate(upper_bounds(queries.value, corpus, words, row["width"], slices)):
                        if least is None:
                            high = np.argpartition(-bound, count - 1)[:count] if len(bound) > count else np.arange(len(bound))
                            high = high[bound[high] > 0]
                        else:
                            high = np.flatnonzero(bound >= least[item])
                        items.append(np.full(len(high), item, np.int32))
                        rows.append(ids[high])
                        bounds.append(bound[high])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (items, rows, bounds)], ["item", "doc_id", "bound"])

        return blocks.select("ids", "words", "width", "slices").mapInArrow(pairs, "item int, doc_id long, bound double")

    def scored(pairs: DataFrame) -> DataFrame:
        asked = pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items"))  # at most the items of a group
        return docs.join(asked, "doc_id").select("doc_id", "text", "items").mapInArrow(score, "item int, doc_id long, score long")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch["items"].flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch["items"].offsets.to_numpy()))
            scores = exact_scores(queries.value, corpus, count_terms(batch["text"]), row, items)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), batch["doc_id"].take(pa.array(row)), pa.array(scores)], ["item", "doc_id", "score"])

    highest = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
    first = bounded(None).withColumn("place", F.row_number().over(highest)).where(F.col("place") <= count)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
    worst = scored(kept(first.select("item", "doc_id"), f"{name}-first")).withColumn("place", place).where(F.col("place") == count)
    least = np.ones(len(group.ids))
    for item, value in worst.select("item", "score").collect():  # at most one row for each item of the group
        least[item] = max(1, value)
    found = scored(kept(bounded(least).select("item", "doc_id"), f"{name}-found"))
    names = docs.sparkSession.createDataFrame(list(enumerate(group.ids)), f"item int, item_id {weighted.schema['item_id'].dataType.simpleString()}")
    return kept(found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score"), f"{name}-scores")
