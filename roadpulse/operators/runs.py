"""Fixed-cadence run detection over keyed, time-ordered reports.

Reports of a key are ordered by time with repeated rows kept as separate
reports. Both operators first collapse each key to one row per distinct time
with its number of ``copies`` (partial aggregation before the shuffle), then
look at neighbouring distinct times with ``lead``/``lag``. This is exact:

* Four consecutive reports at ``t, t+c, t+2c, t+3c`` exist exactly when the
  next three distinct times are those, and the two interior times occur once
  (an extra copy inside the window would be one of the four). Copies of ``t``
  itself do not matter: the last copy starts the window.
* A maximal run breaks at any step other than ``c`` and at a repeated time,
  whose first copy ends the run before it and whose last copy starts the next.

Per key the window sees at most one row per second of event time, so a key
shared by many devices cannot grow a window partition without bound.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _per_time(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "time").agg(F.count(F.lit(1)).alias("copies"))


def cadence_runs(df: DataFrame, keys: Sequence[str], n: int = 4, cadence: int = 30) -> DataFrame:
    """One row per window of ``n`` consecutive reports of a key stepping by exactly ``cadence``.

    Returns ``keys``, ``time1`` (first report) and ``time2`` (n-th report). An
    unbroken run of ``k >= n`` reports gives ``k - n + 1`` overlapping rows.
    """
    if n < 2:
        raise ValueError("cadence_runs needs n >= 2")
    if df.isStreaming:
        # lag/lead are not available on streams; the event-time form needs ``ts`` and a watermark.
        from roadpulse.streaming.operators import cadence_runs_stream

        return cadence_runs_stream(df, keys, n, cadence)
    w = Window.partitionBy(*keys).orderBy("time")
    t = F.col("time").cast("long")
    cond = F.lit(True)
    for i in range(1, n):
        cond = cond & (F.lead("time", i).over(w).cast("long") == t + i * cadence)
    for i in range(1, n - 1):
        cond = cond & (F.lead("copies", i).over(w) == 1)
    return (
        _per_time(df, keys)
        .withColumn("time2", F.lead("time", n - 1).over(w))
        .withColumn("full_window", cond)
        .where(F.col("full_window"))
        .select(*keys, F.col("time").alias("time1"), "time2")
    )


def maximal_runs(df: DataFrame, keys: Sequence[str], cadence: int = 30, min_reports: int = 4) -> DataFrame:
    """Maximal runs of a key's reports stepping by exactly ``cadence``.

    Returns ``keys``, ``time1``, ``time2`` and ``reports`` (run length) for runs
    of at least ``min_reports`` reports.
    """
    w = Window.partitionBy(*keys).orderBy("time")
    prev_time = F.lag("time").over(w)
    prev_copies = F.lag("copies").over(w)
    linked = prev_time.isNotNull() & ((F.col("time").cast("long") - prev_time.cast("long")) == cadence)
    # A repeated previous time ends the run before it; its last copy joins this run.
    shared = linked & (prev_copies >= 2)
    marked = (
        _per_time(df, keys)
        .withColumn("prev_time", prev_time)
        .withColumn("joins_prev", shared)
        .withColumn("run_start", F.when(~linked | shared, 1).otherwise(0))
        .withColumn("run_no", F.sum("run_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    runs = marked.groupBy(*keys, "run_no").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("time2"),
        F.count(F.lit(1)).alias("distinct_times"),
        F.min_by("joins_prev", "time").alias("joins_prev"),
        F.min_by("prev_time", "time").alias("prev_time"),
    )
    return runs.select(
        *keys,
        F.when(F.col("joins_prev"), F.col("prev_time")).otherwise(F.col("first_time")).alias("time1"),
        "time2",
        (F.col("distinct_times") + F.when(F.col("joins_prev"), 1).otherwise(0)).cast("int").alias("reports"),
    ).where(F.col("reports") >= min_reports)


def count_window(df: DataFrame, keys: Sequence[str], n: int = 4, order: Sequence[str] = ("time",)) -> DataFrame:
    """Adds, per row, the first and last ``time`` and the row count of the key's last ``n`` rows.

    The frame slides by one row; rows with fewer than ``n`` predecessors get
    a short frame (``frame_rows`` < n). Prefer :func:`cadence_runs` for run
    detection: it works on per-time reduced rows, while this frame sorts every
    row of a key.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - n, 0)
    return (
        df.withColumn("frame_first", F.first("time").over(w))
        .withColumn("frame_last", F.last("time").over(w))
        .withColumn("frame_rows", F.count(F.lit(1)).over(w))
    )
