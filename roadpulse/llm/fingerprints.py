"""Fingerprints of texts by one-permutation MinHash.

Each word shingle is hashed once. The hash picks one of BINS bins, and the smallest hash of a bin stays.
An empty bin takes the value of a filled one, found by a sequence of hashes of its own number (optimal
densification), so any two texts search in the same order. The lowest BITS bits of each bin are packed
into a string. Two random values agree in them with a chance of 2**-BITS, which the estimate removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shingles import SHINGLE_WORDS, Shingles, mix, text_shingles

BINS = 512
BITS = 4
_ATTEMPTS = np.arange(1, 65, dtype=np.uint64)
_PROBES = (mix(np.arange(BINS, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + _ATTEMPTS) % np.uint64(BINS)).astype(np.int64)


def _pack(shingles: Shingles) -> list[str]:
    n = len(shingles.starts) - 1
    text = np.repeat(np.arange(n), np.diff(shingles.starts))
    slot = text * BINS + (shingles.hashes >> np.uint64(55)).astype(np.int64)
    order = np.lexsort((shingles.hashes, slot))
    slot = slot[order]
    first = np.ones(len(slot), bool)
    first[1:] = slot[1:] != slot[:-1]
    value, filled = np.zeros(n * BINS, np.uint64), np.zeros(n * BINS, bool)
    value[slot[first]], filled[slot[first]] = mix(shingles.hashes[order][first]), True
    value, filled = value.reshape(n, BINS), filled.reshape(n, BINS)
    some = filled.any(axis=1)
    out, done = value.copy(), filled.copy()
    for k in range(_PROBES.shape[1]):
        row, column = np.nonzero(~done & some[:, None])
        if not len(row):
            break
        source = _PROBES[column, k]
        hit = filled[row, source]
        out[row[hit], column[hit]] = value[row[hit], source[hit]]
        done[row[hit], column[hit]] = True
    row, column = np.nonzero(~done & some[:, None])  # after so many misses: the next filled bin in circular order
    for r, c in zip(row, column, strict=True):
        out[r, c] = value[r, (c + 1 + np.argmax(np.roll(filled[r], -c - 1))) % BINS]
    low = (out & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    packed = (low[:, 0::2] << 4) | low[:, 1::2]
    return [packed[i].tobytes().hex() if some[i] else "" for i in range(n)]


def fingerprints(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[str]:
    """A hexadecimal digit for each bin; an empty string for a null text or one without words."""
    return [f for _, shingles in text_shingles(texts, width) for f in _pack(shingles)]


def likeness(a: str, b: str) -> float:
    """The estimated Jaccard similarity of two texts' shingles; texts without words are like each other alone."""
    if not a or not b:
        return float(a == b)
    x, y = np.frombuffer(a.encode(), np.uint8), np.frombuffer(b.encode(), np.uint8)
    chance = 2.0**-BITS
    return float(min(1.0, max(0.0, (np.count_nonzero(x == y) / BINS - chance) / (1 - chance))))


def fingerprint(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the column ``fingerprint``; equal texts get equal ones. An existing column of that name is replaced."""

    @F.pandas_udf("string")
    def of(texts):
        return pd.Series(fingerprints(pa.Array.from_pandas(texts, type=pa.string())), texts.index)

    return docs.withColumn("fingerprint", of(F.col(text_col)))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compares each text with an edited copy of itself and with the next document.

    The next document is the one with the next smaller id; null ids come last, equal ids go by a hash of
    the text, and after the last document comes the first. The copy's last third holds the beginning of
    the next document instead. Null texts count as empty. Other columns are not read.

    Documents are dealt out by ranges of their id and each range is read in order. The first document of a
    range also goes to the end of the range before, so no range needs another one's rows.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    n_ranges = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(k / n_ranges) for k in range(1, n_ranges)))
    cuts = rows.agg(F.percentile_approx("doc_id", shares, F.lit(20 * n_ranges))).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        place = len(cuts) - np.searchsorted(cuts, ids.fillna(0).to_numpy().astype(np.int64), "right")
        return pd.Series(np.where(known, place, len(cuts) + 1).astype(np.int32))

    order = F.struct(F.col("doc_id").isNull().alias("none"), (-F.col("doc_id")).alias("down"), "tie")
    dealt = rows.withColumn("range", range_of("doc_id"))
    firsts = sorted(dealt.groupBy("range").agg(F.min(order).alias("f")).select("range", "f.*").collect())
    before = {firsts[k][0]: firsts[k - 1][0] for k in range(len(firsts))}
    guests = docs.sparkSession.createDataFrame(
        [(r, None if none else -down, tie, before[r]) for r, none, down, tie in firsts], "first_range int, first_id long, first_tie long, host int"
    )
    same = (F.col("range") == F.col("first_range")) & F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("tie") == F.col("first_tie"))
    placed = dealt.join(F.broadcast(guests), same, "left")  # one row for each range
    places = F.array_compact(F.array(F.struct(F.col("range").alias("at"), F.lit(False).alias("guest")), F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("at"), F.lit(True).alias("guest")))))
    placed = placed.select("doc_id", "text", "tie", F.explode(places).alias("p")).select("doc_id", "text", "tie", "p.at", "p.guest")
    placed = placed.repartition("at").sortWithinPartitions("at", "guest", F.desc_nulls_last("doc_id"), "tie")
    return placed.select("doc_id", "text", "at", "guest").mapInArrow(
        _compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of range and place; a guest only ends the range before it."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            rows = pa.Table.from_batches([part] if held is None else [held, part]).combine_chunks().to_batches()[0]
            yield from _neighbours(rows)
            held = rows.slice(rows.num_rows - 1)


def _neighbours(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts, at, guest = rows["text"].to_pylist(), rows["at"].to_pylist(), rows["guest"].to_pylist()
    own = [i for i in range(len(texts) - 1) if not guest[i] and at[i] == at[i + 1]]
    if not own:
        return
    prints = fingerprints(rows["text"])
    edited = []
    for i in own:
        cut = len(texts[i]) // 3
        edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
    of_edited = fingerprints(pa.array(edited, pa.large_string()))
    yield pa.RecordBatch.from_arrays(
        [
            rows["doc_id"].take(pa.array(own)),
            pa.array([len(texts[i]) for i in own], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
            pa.array([prints[i] for i in own]),
            pa.array(of_edited),
            pa.array([likeness(prints[i], e) for i, e in zip(own, of_edited, strict=True)]),
            pa.array([likeness(prints[i], prints[i + 1]) for i in own]),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
