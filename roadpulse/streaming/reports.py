"""The reports and traffic statistics as streaming queries.

The speed radar reads the raw feed stream (``read_feed``); every other
function takes the on-time stream (``read_on_time``) and returns a streaming
DataFrame for append output in which every row is emitted once, when its
session, window or run can no longer change. Filters are wrapped by
``above_watermark`` so the watermark sees every row, drain marker included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import east, progress
from roadpulse.operators.filters import complete_crossings, over_average_speed, over_speed
from roadpulse.operators.sessions import with_average_speed, with_travel
from roadpulse.schemas import ACCIDENT_COLUMNS, AVERAGE_SPEED_FINE_COLUMNS, REPORT_COLUMNS, SPEED_FINE_COLUMNS, STOP_KEY
from roadpulse.streaming.feed import above_watermark, reports_only
from roadpulse.streaming.operators import cadence_runs_stream, report_seconds, sessionize


def speed_fines_stream(feed: DataFrame, limit: int = 90) -> DataFrame:
    """Speed radar on the stream. Stateless, so no row is ever late."""
    return over_speed(feed, limit).select(*SPEED_FINE_COLUMNS)


def average_speed_fines_stream(
    rows: DataFrame, lo: int = 52, hi: int = 56, limit: float = 60, gap: int = 30
) -> DataFrame:
    """Average-speed control with event-time session windows.

    A session window of ``gap`` seconds merges reports exactly ``gap`` apart
    and splits longer steps. A session is emitted once the watermark passes
    its end, when no on-time row can extend it.
    """
    rows = reports_only(rows).where(above_watermark((F.col("seg") >= lo) & (F.col("seg") <= hi)))
    ends = F.struct("time", progress().alias("progress"), "pos", "seg", "dir")
    sessions = sessionize(
        rows, ["vid", "xway", east("dir").alias("east")], gap, [F.min(ends).alias("first"), F.max(ends).alias("last")]
    )
    flat = sessions.select(
        F.col("first.time").alias("time1"), F.col("last.time").alias("time2"), "vid", "xway",
        F.col("first.dir").alias("dir"), F.col("first.pos").alias("pos1"), F.col("last.pos").alias("pos2"),
        F.col("first.seg").alias("seg1"), F.col("last.seg").alias("seg2"), "east",
    )
    fined = over_average_speed(with_average_speed(with_travel(complete_crossings(flat, lo, hi))), limit)
    return fined.select(*AVERAGE_SPEED_FINE_COLUMNS)


def accident_alerts_stream(rows: DataFrame, n: int = 4, cadence: int = 30) -> DataFrame:
    """Accident reporter with runs that continue across arrivals.

    With exact cadence, a run starting at t lies in exactly one sliding window
    of ``n * cadence`` seconds (slide ``cadence``): the one holding t in its
    first ``cadence`` seconds. Per key and window the sorted list of stopped
    times (repeats kept, so a repeat breaks a run) is searched for starts.
    """
    rows = reports_only(rows).where(above_watermark(F.col("spd") == 0))
    return cadence_runs_stream(rows, STOP_KEY, n, cadence).select(*ACCIDENT_COLUMNS)


def segment_minute_stats_stream(rows: DataFrame) -> DataFrame:
    """Per (xway, heading, seg, minute): reports, exact distinct vehicles, mean speed; emitted when the minute closes."""
    rows = reports_only(rows).where(above_watermark(F.col("time") >= 0))
    # One state row per vehicle and minute, then one per segment and minute: no row holds a list of vehicles.
    per_vehicle = rows.groupBy("xway", east("dir").alias("east"), "seg", "vid", F.window("ts", "60 seconds").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("spd").alias("spd_sum"), F.count("spd").alias("spd_n")
    )
    stats = per_vehicle.groupBy("xway", "east", "seg", F.window("m", "60 seconds").alias("w")).agg(
        F.sum("n").alias("reports"),
        F.count(F.lit(1)).alias("vehicles"),
        F.try_divide(F.sum("spd_sum"), F.sum("spd_n")).alias("mean_spd"),
    )
    minute = (report_seconds(F.col("w.start")) / 60).cast("int")
    return stats.select("xway", "east", "seg", minute.alias("minute"), "reports", "vehicles", "mean_spd")


def congested_segments_stream(rows: DataFrame, threshold: float = 40) -> DataFrame:
    """Segment-minutes whose mean speed is below ``threshold`` mph."""
    return segment_minute_stats_stream(rows).where(F.col("mean_spd") < F.lit(float(threshold)))


def speed_fines_per_5min_stream(rows: DataFrame, limit: int = 90) -> DataFrame:
    """Speed fines and fined vehicles per highway in five-minute event-time windows."""
    rows = reports_only(rows).where(above_watermark((F.col("spd") > limit) & (F.col("time") >= 0)))
    per_vehicle = rows.groupBy("xway", "vid", F.window("ts", "300 seconds").alias("m")).agg(F.count(F.lit(1)).alias("n"))
    counts = per_vehicle.groupBy("xway", F.window("m", "300 seconds").alias("w")).agg(
        F.sum("n").alias("fines"), F.count(F.lit(1)).alias("vehicles")
    )
    return counts.select("xway", report_seconds(F.col("w.start")).alias("window_start"), "fines", "vehicles")


def distinct_vehicles_per_minute_stream_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per highway and minute."""
    rows = reports_only(rows).where(above_watermark(F.col("time") >= 0))
    est = rows.groupBy("xway", F.window("ts", "60 seconds").alias("w")).agg(
        F.approx_count_distinct("vid", rsd).cast("double").alias("vehicles_approx")
    )
    return est.select("xway", (report_seconds(F.col("w.start")) / 60).cast("int").alias("minute"), "vehicles_approx")


def dedupe_reports_stream(rows: DataFrame) -> DataFrame:
    """Each distinct on-time report once, with the first arrival among its copies.

    An aggregate keyed by the whole report and its event time keeps the
    earliest ``arrived_at``; it is emitted once the watermark passes the
    report's time, after which any further copy would be late. State is thus
    bounded by event time, and copies landing in one micro-batch still
    resolve to the earliest arrival.
    """
    firsts = reports_only(rows).groupBy(*REPORT_COLUMNS, "ts").agg(F.min("arrived_at").alias("first_arrived_at"))
    return firsts.select(*REPORT_COLUMNS, "first_arrived_at")
