"""Event-time sessions per key and the travel figures derived from them.

A session is a maximal stretch of one key's reports in which consecutive
report times differ by at most ``gap`` seconds. Its two ends are the smallest
and largest report under a total order (by default time, then progress along
the heading, then pos, seg, dir), so repeated or simultaneous reports never
make the result depend on arrival order or partitioning.

Skew: reports move by key and block of time, so even a key shared by many
devices is spread over many tasks. There they are joined to stretches, and
only these move on to be joined across blocks, a few for each session.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import mph

_PROGRESS_BIAS = 2**31


def endpoint_code(progress_col: str = "progress", seg_col: str = "seg", dir_col: str = "dir") -> Column:
    """Packs (progress, seg, dir) into one order-preserving long.

    Within one heading pos is fixed by progress, so this orders reports like
    (progress, pos, seg, dir). A long keeps min/max in the hash aggregate,
    where a struct would force a sort-based aggregate.
    """
    p = F.col(progress_col).cast("long") + F.lit(_PROGRESS_BIAS)
    seg = F.col(seg_col).cast("long") + 128
    d = F.col(dir_col).cast("long") + 128
    return F.shiftleft(p, 16).bitwiseOR(F.shiftleft(seg, 8)).bitwiseOR(d)


def decode_endpoint(code: Column, time: Column) -> Column:
    """The report behind a packed endpoint; reads the boolean column ``east``."""
    progress = F.shiftright(code, 16) - F.lit(_PROGRESS_BIAS)
    return F.struct(
        time.alias("time"),
        progress.alias("progress"),
        F.when(F.col("east"), progress).otherwise(-progress).cast("int").alias("pos"),
        (F.shiftright(code, 8).bitwiseAND(255) - 128).cast("tinyint").alias("seg"),
        (code.bitwiseAND(255) - 128).cast("tinyint").alias("dir"),
    )


def session_endpoints(
    df: DataFrame,
    keys: Sequence[str],
    gap: int = 30,
    totals: Mapping[str, Callable[[str], Column]] | None = None,
    starts: str | None = None,
    block_seconds: int = 900,
) -> DataFrame:
    """Reduces each session of each key to its ``first`` and ``last`` report.

    ``df`` holds ``keys`` (including the boolean ``east``), ``time``,
    ``progress``, ``seg`` and ``dir``. Returns ``keys``, ``first`` and ``last``
    (structs of time, progress, pos, seg, dir: the smallest and largest
    report in that order) and ``totals``: columns of ``df``, each with the
    function that adds up a session's values and partial results, such as
    ``F.sum`` or ``F.max``. A step of exactly ``gap`` seconds continues a
    session, a longer one starts a new one. Where ``df`` lacks reports from
    within sessions, name in ``starts`` its boolean column that is true at the
    time with which a session starts; ``gap`` then has no effect.
    """
    code = endpoint_code()
    totals = totals or {}
    added = [add(c).alias(c) for c, add in totals.items()]

    def joined(parts: DataFrame, by: Sequence[str], time1: str = "time1", time2: str = "time2") -> DataFrame:
        """Joins parts of sessions, from ``time1`` to ``time2`` each, where they follow each other."""
        w = Window.partitionBy(*by).orderBy(time1)
        prev = F.lag(time2).over(w)
        # Reports without a time come first and stay together.
        is_start = F.col("starts") if starts else F.coalesce(F.col(time1).cast("long") - prev.cast("long") > gap, F.col(time1).isNotNull())
        numbered = parts.withColumn("session_start", F.when(is_start, 1).otherwise(0)).withColumn(
            "session_no", F.sum("session_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        return numbered.groupBy(*by, "session_no").agg(
            F.min(time1).alias("time1"),
            F.max(time2).alias("time2"),
            F.min_by("first_code", time1).alias("first_code"),
            F.max_by("last_code", time2).alias("last_code"),
            *added,
        )

    if starts:
        per_time = df.groupBy(*keys, "time").agg(
            F.min(code).alias("first_code"), F.max(code).alias("last_code"), F.max(starts).alias("starts"), *added
        )
        sessions = joined(per_time, keys, "time", "time")
    else:
        block = [*keys, "block"]
        at_once = Window.partitionBy(*block).orderBy("time").rangeBetween(Window.currentRow, Window.currentRow)
        reports = df.select(*keys, "time", F.floor(F.col("time") / block_seconds).alias("block"), code.alias("code"), *totals)
        reports = reports.withColumns({"first_code": F.min("code").over(at_once), "last_code": F.max("code").over(at_once)})
        sessions = joined(joined(reports, block, "time", "time"), keys)
    return sessions.select(
        *keys,
        decode_endpoint(F.col("first_code"), F.col("time1")).alias("first"),
        decode_endpoint(F.col("last_code"), F.col("time2")).alias("last"),
        *totals,
    )


def with_travel(sessions: DataFrame) -> DataFrame:
    """Adds direction-signed ``distance`` (metres) and elapsed ``seconds``.

    Distance is ``pos2 - pos1`` eastbound and ``pos1 - pos2`` westbound, so a
    vehicle moving against its heading gets a negative distance.
    """
    p1 = F.col("pos1").cast("long")
    p2 = F.col("pos2").cast("long")
    return sessions.withColumn(
        "distance", F.when(F.col("east"), p2 - p1).otherwise(p1 - p2)
    ).withColumn("seconds", (F.col("time2").cast("long") - F.col("time1").cast("long")).cast("int"))


def with_average_speed(sessions: DataFrame) -> DataFrame:
    """Adds ``avg_spd``: distance over seconds in mph, null for zero seconds."""
    return sessions.withColumn("avg_spd", mph(F.col("distance"), F.col("seconds")))
