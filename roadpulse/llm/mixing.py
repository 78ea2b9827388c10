"""Mixing sources to target weights by balanced sampling with the cube method.

Each source's target says how often its words are taken on average. The whole part of that rate is taken
from every document; the fraction is the chance of one more copy. The cube method turns these chances into
whole decisions without changing each source's totals of documents and words: it moves the chances of a
few documents at a time along a direction that leaves both totals as they are, until one of them is 0 or 1.
The largest documents are decided first, while there are many others that can make up for them. Blocks of documents do so in parallel. The few that stay undecided in each block meet in new, fewer
blocks, and at last the two at most that a source has left are decided by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.shingles import mix
from roadpulse.session import shared_dir

SOURCE_WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 20_000
#: The largest documents of a block, each weighed against all others.
LARGEST = 32
_TINY = 1e-9


def word_count(text: str | Column) -> Column:
    """Runs of characters other than space and the controls 0x09 to 0x0D; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    The sources in code-point order, null last, get the weights in turn and share the total size by them.
    No target exceeds ``most`` times its source's size; what is over goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * float(most))
    # In order of ceiling by weight, those that reach their ceiling come first; the level of the others is
    # the highest of: what is left of the total, by unit of weight left.
    order = Window.orderBy(F.col("ceiling") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("ceiling").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = weighed.withColumn("level", (total - before) / rest)
    highest = F.max("level").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return level.withColumn("target", F.least("ceiling", highest * F.col("weight"))).select("source", "source_size", "target")


def _flight(chances: np.ndarray, sizes: np.ndarray, seed: list[int], land: bool) -> np.ndarray:
    """Moves chances to 0 or 1, keeping their sum and their sum by size; at most two stay between, none if ``land``."""
    rng = np.random.default_rng(seed)
    p, s = _decide_largest(chances, sizes, rng).tolist(), sizes.tolist()
    draws = iter(rng.random(len(p) + 4).tolist())
    active: list[int] = []
    for i in range(len(p)):
        if _TINY < p[i] < 1 - _TINY:
            active.append(i)
        while len(active) == 3:
            a, b, c = active
            u = (s[c] - s[b], s[a] - s[c], s[b] - s[a])
            if not any(u):
                u = (1.0, -1.0, 0.0)
            active = _move(p, active, u, next(draws))
    while land and active:
        active = _move(p, active, (1.0, -1.0)[: len(active)], next(draws, 0.5))
    return np.array(p)


def _decide_largest(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Moves the chances of the largest units to 0 or 1, and all others slightly, so that both sums stay."""
    p = chances.copy()
    for unit in np.argsort(-sizes, kind="stable")[:LARGEST]:
        for draw in rng.random(64):  # others may reach 0 or 1 before it
            free = np.flatnonzero((p > _TINY) & (p < 1 - _TINY))
            if len(free) < 4 or not _TINY < p[unit] < 1 - _TINY:
                break
            fixed = np.stack([np.ones(len(free)), sizes[free] / max(1.0, sizes[free].max())])
            step = (free == unit) - fixed.T @ np.linalg.pinv(fixed @ fixed.T) @ fixed[:, free == unit].ravel()
            moving = np.abs(step) > _TINY
            if not moving.any():
                break
            free, step = free[moving], step[moving]
            up = np.min(np.where(step > 0, 1 - p[free], p[free]) / np.abs(step))
            down = np.min(np.where(step > 0, p[free], 1 - p[free]) / np.abs(step))
            p[free] = np.clip(p[free] + step * (up if draw * (up + down) < down else -down), 0, 1)
    return np.where(p <= _TINY, 0.0, np.where(p >= 1 - _TINY, 1.0, p))


def _move(p: list[float], active: list[int], u: tuple[float, ...], draw: float) -> list[int]:
    """One random step along u or against it, as far as the chances allow; their expected values stay."""
    up = min((1 - p[i]) / d if d > 0 else p[i] / -d for i, d in zip(active, u, strict=True) if d)
    down = min(p[i] / d if d > 0 else (1 - p[i]) / -d for i, d in zip(active, u, strict=True) if d)
    step = up if draw * (up + down) < down else -down
    for i, d in zip(active, u, strict=True):
        p[i] = min(1.0, max(0.0, p[i] + step * d))
        p[i] = 0.0 if p[i] <= _TINY else 1.0 if p[i] >= 1 - _TINY else p[i]
    return [i for i in active if 0 < p[i] < 1]


def _decide(turn: int, land: bool):
    def decide(part: pd.DataFrame) -> pd.DataFrame:
        part = part.iloc[np.lexsort([mix(part["unit"].to_numpy().view(np.uint64)), -part["size"]])]  # small ones stay to the end
        seed = [turn, int(part["stratum"].iloc[0]) & 0xFFFFFFFF, int(part["block"].iloc[0])]
        return part.assign(chance=_flight(part["chance"].to_numpy(), part["size"].to_numpy(), seed, land)).drop(columns="block")

    return decide


def balanced_choice(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """Decides every unit: (unit, stratum, size, chance) with chances from 0 to 1 become (unit, chosen).

    In each stratum, the numbers of chosen units and their sizes add up to the sums of the chances, but for
    the last two decisions. ``unit`` is a unique long. The same units give the same choice.
    """
    shared_dir(units.sparkSession)
    columns = "unit long, stratum long, size double, chance double"
    units = units.select("unit", F.col("stratum").cast("long").alias("stratum"), F.col("size").cast("double").alias("size"), "chance").checkpoint()
    is_open = (F.col("chance") > _TINY) & (F.col("chance") < 1 - _TINY)
    decided = [units.where(~is_open)]
    while True:
        units = units.where(is_open)
        counts = units.groupBy("stratum").agg(F.ceil(F.count("*") / block).alias("blocks"))
        most = counts.agg(F.max("blocks")).first()[0] or 0
        if not most:
            break
        turn = len(decided)
        # Spark may broadcast the counts, which have one row for each stratum, or join by sorting.
        dealt = units.join(counts, "stratum").withColumn("block", F.pmod(F.xxhash64("unit", F.lit(turn)), F.col("blocks"))).drop("blocks")
        units = dealt.select("unit", "stratum", "size", "chance", "block").groupBy("stratum", "block").applyInPandas(_decide(turn, most == 1), columns).checkpoint()
        decided.append(units.where(~is_open))
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return out.select("unit", (F.col("chance") > 0.5).alias("chosen"))


def _plan(rows: DataFrame, weights: tuple[float, ...], most: int, block: int) -> DataFrame:
    """(unit, doc_id, size, source_size, target, equal_rows, copies) from rows (unit, doc_id, source, size).

    Equal rows are one unit; ``copies`` is how often they are taken in all.
    """
    shared_dir(rows.sparkSession)
    units = rows.groupBy("unit").agg(
        F.count("*").alias("equal_rows"), F.first("doc_id").alias("doc_id"), F.first("source").alias("source"), F.first("size").alias("size")
    ).checkpoint()
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("equal_rows")).alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of").checkpoint()
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    planned = (
        units.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("mean", rate * F.col("equal_rows"))
        .withColumn("sure", F.floor(F.col("mean") + _TINY))
        .withColumn("chance", F.greatest(F.lit(0.0), F.col("mean") - F.col("sure")))
    )
    chosen = balanced_choice(planned.select("unit", F.xxhash64("source").alias("stratum"), "size", "chance"), block)
    return planned.join(chosen, "unit").withColumn("copies", F.col("sure") + F.col("chosen").cast("long"))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most: int = MOST_COPIES, block: int = BLOCK) -> DataFrame:
    """Per document: doc_id, size (words), source_size, target (of its source) and taken (words, with repeats).

    A null text has size 0; a null source is a source of its own. Of equal rows, some may be taken once more
    often than others. Other columns are not read.
    """
    rows = docs.select(F.xxhash64("doc_id", "source", "text").alias("unit"), "doc_id", "source", word_count("text").alias("size"))
    each = _plan(rows, weights, most, block).withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), "equal_rows")))
    copies = F.floor(F.col("copies") / F.col("equal_rows")) + (F.col("nth") <= F.col("copies") % F.col("equal_rows")).cast("long")
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most: int = MOST_COPIES, block: int = BLOCK) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all of its columns."""
    key = F.xxhash64("doc_id", "source", "text")
    rows = docs.select(key.alias("unit"), "doc_id", "source", word_count("text").alias("size"))
    plan = _plan(rows, weights, most, block).where("copies > 0").select(F.col("unit").alias("__unit"), F.col("copies").cast("int").alias("__copies"))
    one = docs.withColumn("__unit", key).dropDuplicates(["__unit"])
    return one.join(plan, "__unit").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
