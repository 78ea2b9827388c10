"""Warnings to vehicles that approach a stopped vehicle: alerts joined with reports, both as streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import east, progress
from roadpulse.schemas import STOP_KEY
from roadpulse.streaming.feed import above_watermark, reports_only
from roadpulse.streaming.operators import cadence_runs_stream

WARNING_COLUMNS = ["time", "vid", "pos", "distance", "xway", "dir", "seg", "stopped_vid", "stopped_pos", "stopped_since"]


def accident_warnings_stream(
    rows: DataFrame, alert_rows: DataFrame, reach: int = 10560, seconds: int = 30, n: int = 4, cadence: int = 30
) -> DataFrame:
    """Warns vehicles up to ``reach`` metres behind a stop in the ``seconds`` after each of its alerts.

    ``rows`` and ``alert_rows`` are the same on-time stream, read twice. A report is warned once for each
    alert, however often it was sent. A longer stop raises an alert every ``cadence`` seconds and so warns again.

    Reports meet alerts in cells of ``reach`` metres and ``seconds`` seconds, so no highway or hour gathers in
    one task. An alert enters the two cells by two cells that its reach can touch, a report its own, so every
    pair meets once. The event-time bounds let both sides' state go once the watermark has passed them.
    """
    reports = reports_only(rows).select(
        "ts", "time", "vid", "pos", "xway", east("dir").alias("east"), progress().alias("at")
    ).dropDuplicates(["ts", "vid", "pos", "xway", "east"])
    reports = reports.withColumn("place", F.floor(F.col("at") / reach)).withColumn("span", F.floor(F.col("time") / seconds))

    stops = reports_only(alert_rows).where(above_watermark(F.col("spd") == 0))
    alerts = cadence_runs_stream(stops, STOP_KEY, n, cadence, with_ts=True).select(
        F.col("ts").alias("alert_ts"), "xway", east("dir").alias("east"), "dir", "seg", F.col("vid").alias("stopped_vid"),
        F.col("pos").alias("stopped_pos"), F.col("time1").alias("stopped_since"), "time2", progress().alias("stop_at"),
    )
    place, span = F.floor(F.col("stop_at") / reach), F.floor(F.col("time2") / seconds)
    alerts = alerts.withColumn("place", F.explode(F.array(place - 1, place))).withColumn("span", F.explode(F.array(span, span + 1)))

    distance = F.col("stop_at") - F.col("at")
    met = reports.join(
        alerts,
        (reports.xway == alerts.xway) & (reports.east == alerts.east) & (reports.place == alerts.place) & (reports.span == alerts.span)
        & F.expr(f"ts >= alert_ts - interval {cadence} seconds AND ts <= alert_ts + interval {seconds} seconds")
        & (F.col("time") >= F.col("time2")) & (F.col("time") < F.col("time2") + seconds)
        & (F.col("vid") != F.col("stopped_vid")) & distance.between(0, reach),
    )
    return met.select(
        "time", "vid", "pos", distance.cast("int").alias("distance"), reports.xway, "dir", "seg", "stopped_vid", "stopped_pos", "stopped_since"
    )


# ``alerts`` and ``position_reports`` are the alerts and the reports that were not late.
ACCIDENT_WARNINGS_SQL = """
SELECT DISTINCT r.time, r.vid, r.pos, CASE WHEN a.dir = 0 THEN a.pos - r.pos ELSE r.pos - a.pos END AS distance,
  a.xway, a.dir, a.seg, a.vid AS stopped_vid, a.pos AS stopped_pos, a.time1 AS stopped_since
FROM alerts a JOIN position_reports r ON r.xway = a.xway AND (r.dir = 0) = (a.dir = 0) AND r.vid <> a.vid
  AND r.time >= a.time2 AND r.time < a.time2 + 30
  AND CASE WHEN a.dir = 0 THEN a.pos - r.pos ELSE r.pos - a.pos END BETWEEN 0 AND 10560
"""
