"""Stateful streaming building blocks: event time, watermark, sessions and cadence runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import EPOCH_OFFSET_SECONDS, event_time


def with_event_time(reports: DataFrame) -> DataFrame:
    """Adds ``ts``, the event-time timestamp of the integer report ``time``."""
    return reports.withColumn("ts", event_time("time"))


def with_watermark(df: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Declares the event-time watermark on ``ts``; declare it before any filter."""
    return df.withWatermark("ts", delay)


def report_seconds(ts: Column) -> Column:
    """Integer report time of an event-time timestamp."""
    return (F.unix_seconds(ts) - F.lit(EPOCH_OFFSET_SECONDS)).cast("int")


def sessionize(df: DataFrame, keys: Sequence[Column | str], gap: int, aggs: Sequence[Column]) -> DataFrame:
    """Event-time sessions per key, each emitted once when the watermark passes its end.

    A report exactly ``gap`` seconds after the previous one continues the
    session; a longer step starts a new one.
    """
    return df.groupBy(*keys, F.session_window("ts", f"{gap} seconds")).agg(*aggs)


def cadence_runs_stream(df: DataFrame, keys: Sequence[str], n: int = 4, cadence: int = 30, with_ts: bool = False) -> DataFrame:
    """Windows of ``n`` consecutive reports per key stepping by exactly ``cadence``, on a stream.

    With exact cadence, a run starting at t lies in exactly one sliding window
    of ``n * cadence`` seconds (slide ``cadence``): the one holding t in its
    first ``cadence`` seconds. Per key and window the sorted list of times
    (repeats kept, so a repeat breaks a run) is searched for run starts.
    Returns ``keys``, ``time1`` and ``time2``; ``with_ts`` adds ``ts``, an event time less than ``cadence``
    seconds after ``time2``, for stateful steps that follow.
    """
    win = F.window("ts", f"{n * cadence} seconds", f"{cadence} seconds")
    lists = df.groupBy(*keys, win.alias("w")).agg(F.sort_array(F.collect_list("time")).alias("a"))
    span = (n - 1) * cadence
    starts = F.expr(
        "filter(transform(sequence(0, size(a) - 1), i -> "
        f"IF(a[i] >= ws AND a[i] < ws + {cadence} AND slice(a, i + 1, {n}) = sequence(a[i], a[i] + {span}, {cadence}),"
        " a[i], NULL)), x -> x IS NOT NULL)"
    )
    if with_ts:
        lists = lists.withColumn("ts", F.window_time("w"))
    found = lists.withColumn("ws", report_seconds(F.col("w.start"))).withColumn("time1", F.explode(starts))
    return found.select(*keys, "time1", (F.col("time1") + span).alias("time2"), *(["ts"] if with_ts else []))
