"""Traffic statistics: vehicles, highways, segment-minutes, trips and movement checks.

All grouping is a partial-then-final hash aggregate. Window functions run on
per-time reduced rows (at most one row per key and second of event time), on
per-segment minute rows or, for trips, on one key's reports within a block of
time, so an id that many devices share does not end up in one task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import east, mph, progress
from roadpulse.operators.sessions import session_endpoints
from roadpulse.schemas import REPORT_COLUMNS
from roadpulse.sources.tables import read_reports


# ------------------------------------------------------- per vehicle / highway
def vehicle_summary(reports: DataFrame) -> DataFrame:
    """Per vehicle: reports, first and last time, distinct highways, top and mean speed."""
    return reports.groupBy("vid").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count_distinct("xway").cast("int").alias("highways"),
        F.max("spd").alias("max_spd"),
        F.avg("spd").alias("mean_spd"),
    )


VEHICLE_SUMMARY_SQL = """
SELECT vid, COUNT(*) AS reports, MIN(time) AS first_time, MAX(time) AS last_time,
       CAST(COUNT(DISTINCT xway) AS INTEGER) AS highways, MAX(spd) AS max_spd, AVG(spd) AS mean_spd
FROM position_reports GROUP BY vid
"""


def vehicle_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_summary(read_reports(spark, tables_dir))


def highway_summary(reports: DataFrame) -> DataFrame:
    """Per highway and raw direction: reports, vehicles, mean speed, stopped reports."""
    return reports.groupBy("xway", "dir").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("vid").alias("vehicles"),
        F.avg("spd").alias("mean_spd"),
        F.count_if(F.col("spd") == 0).alias("stopped_reports"),
    )


HIGHWAY_SUMMARY_SQL = """
SELECT xway, dir, COUNT(*) AS reports, COUNT(DISTINCT vid) AS vehicles, AVG(spd) AS mean_spd,
       COUNT(*) FILTER (WHERE spd = 0) AS stopped_reports
FROM position_reports GROUP BY xway, dir
"""


def highway_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return highway_summary(read_reports(spark, tables_dir))


def speed_histogram(reports: DataFrame, width: int = 10) -> DataFrame:
    """Reports per highway in ``width`` mph speed buckets."""
    bucket = (F.floor(F.col("spd") / width) * width).cast("int")
    return reports.where(F.col("spd").isNotNull()).groupBy("xway", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("reports")
    )


SPEED_HISTOGRAM_SQL = """
SELECT xway, CAST(10 * FLOOR(spd / 10) AS INTEGER) AS bucket, COUNT(*) AS reports
FROM position_reports WHERE spd IS NOT NULL GROUP BY 1, 2
"""


def speed_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_histogram(read_reports(spark, tables_dir))


def latest_vehicle_positions(reports: DataFrame) -> DataFrame:
    """Each vehicle's latest report: greatest time, then pos, seg, dir, xway, spd, lane (nulls lowest)."""
    order = ["time", "pos", "seg", "dir", "xway", "spd", "lane"]
    latest = reports.groupBy("vid").agg(F.max(F.struct(*order)).alias("r"))
    return latest.select(*[F.col("vid") if c == "vid" else F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS])


LATEST_VEHICLE_POSITIONS_SQL = """
SELECT time, vid, spd, xway, lane, dir, seg, pos FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vid ORDER BY time DESC NULLS LAST, pos DESC NULLS LAST,
         seg DESC NULLS LAST, dir DESC NULLS LAST, xway DESC NULLS LAST, spd DESC NULLS LAST,
         lane DESC NULLS LAST) AS rn
  FROM position_reports) WHERE rn = 1
"""


def latest_vehicle_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_vehicle_positions(read_reports(spark, tables_dir))


# ------------------------------------------------------- segment minutes
def segment_minute_stats(reports: DataFrame) -> DataFrame:
    """Per (xway, heading, seg, minute): reports, distinct vehicles, mean speed. Negative times are skipped."""
    return (
        reports.where(F.col("time") >= 0)
        .groupBy("xway", east("dir").alias("east"), "seg", F.floor(F.col("time") / 60).cast("int").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("vid").alias("vehicles"),
            F.avg("spd").alias("mean_spd"),
        )
    )


SEGMENT_MINUTE_STATS_SQL = """
SELECT xway, dir = 0 AS east, seg, CAST(FLOOR(time / 60) AS INTEGER) AS minute, COUNT(*) AS reports,
       COUNT(DISTINCT vid) AS vehicles, AVG(spd) AS mean_spd
FROM position_reports WHERE time >= 0 GROUP BY 1, 2, 3, 4
"""


def segment_minute_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_minute_stats(read_reports(spark, tables_dir))


def segment_speed_sliding(reports: DataFrame, minutes: int = 5) -> DataFrame:
    """Sliding ``minutes``-minute report count and mean speed per segment, one row per active minute.

    Minute partials (count, speed sum, speed count) are combined with a range
    frame over the minute number, so the mean is over all reports in the
    span, not a mean of minute means.
    """
    partial = (
        reports.where(F.col("time") >= 0)
        .groupBy("xway", east("dir").alias("east"), "seg", F.floor(F.col("time") / 60).cast("int").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("spd").cast("long")).alias("spd_sum"),
            F.count("spd").alias("spd_n"),
        )
    )
    w = Window.partitionBy("xway", "east", "seg").orderBy("minute").rangeBetween(-(minutes - 1), 0)
    return partial.select(
        "xway", "east", "seg", "minute",
        F.sum("n").over(w).alias("reports_5min"),
        (F.sum("spd_sum").over(w) / F.sum("spd_n").over(w)).alias("lav"),
    )


SEGMENT_SPEED_SLIDING_SQL = """
WITH m AS (
  SELECT xway, dir = 0 AS east, seg, CAST(FLOOR(time / 60) AS INTEGER) AS minute
  FROM position_reports WHERE time >= 0 GROUP BY 1, 2, 3, 4
)
SELECT m.xway, m.east, m.seg, m.minute, COUNT(*) AS reports_5min, AVG(r.spd) AS lav
FROM m JOIN position_reports r
  ON r.xway = m.xway AND (r.dir = 0) = m.east AND r.seg = m.seg AND r.time >= 0
 AND FLOOR(r.time / 60) BETWEEN m.minute - 4 AND m.minute
GROUP BY 1, 2, 3, 4
"""


def segment_speed_sliding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_speed_sliding(read_reports(spark, tables_dir))


# ------------------------------------------------------- trips
def vehicle_trips(reports: DataFrame, gap: int = 30) -> DataFrame:
    """Cuts each vehicle's reports on one highway and heading into trips at steps over ``gap`` seconds."""
    staged = reports.select(
        "vid", "xway", "time", "pos", "seg", "dir", east("dir").alias("east"), progress().alias("progress"),
        F.lit(1).cast("long").alias("reports"), F.col("spd").alias("max_spd"),
    )
    ends = session_endpoints(staged, ["vid", "xway", "east"], gap=gap, totals={"reports": F.sum, "max_spd": F.max})
    p1 = F.col("first.pos").cast("long")
    p2 = F.col("last.pos").cast("long")
    return ends.select(
        "vid", "xway",
        F.col("first.dir").alias("dir"),
        F.col("first.time").alias("time1"),
        F.col("last.time").alias("time2"),
        F.col("first.pos").alias("pos1"),
        F.col("last.pos").alias("pos2"),
        F.col("first.seg").alias("seg1"),
        F.col("last.seg").alias("seg2"),
        "reports",
        F.when(F.col("east"), p2 - p1).otherwise(p1 - p2).cast("int").alias("distance"),
        "max_spd",
    )


_TRIPS_CTE = """
r AS (
  SELECT *, (dir = 0) AS east, CASE WHEN dir = 0 THEN pos ELSE -pos END AS progress FROM position_reports
), flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 30 THEN 1 ELSE 0 END AS starts
  FROM r WINDOW w AS (PARTITION BY vid, xway, east ORDER BY time)
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY vid, xway, east ORDER BY time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
  FROM flagged
), ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY vid, xway, east, trip_no ORDER BY time, progress, pos, seg, dir) AS rn_first,
    ROW_NUMBER() OVER (PARTITION BY vid, xway, east, trip_no
                       ORDER BY time DESC, progress DESC, pos DESC, seg DESC, dir DESC) AS rn_last,
    COUNT(*) OVER (PARTITION BY vid, xway, east, trip_no) AS reports,
    MAX(spd) OVER (PARTITION BY vid, xway, east, trip_no) AS max_spd
  FROM numbered
), trips AS (
  SELECT f.vid, f.xway, f.dir, f.time AS time1, l.time AS time2, f.pos AS pos1, l.pos AS pos2,
         f.seg AS seg1, l.seg AS seg2, f.reports,
         CAST(CASE WHEN f.east THEN l.pos - f.pos ELSE f.pos - l.pos END AS INTEGER) AS distance, f.max_spd, f.east
  FROM ranked f JOIN ranked l
    ON f.vid = l.vid AND f.xway = l.xway AND f.east = l.east AND f.trip_no = l.trip_no
  WHERE f.rn_first = 1 AND l.rn_last = 1
)
"""

VEHICLE_TRIPS_SQL = (
    "WITH" + _TRIPS_CTE
    + "SELECT vid, xway, dir, time1, time2, pos1, pos2, seg1, seg2, reports, distance, max_spd FROM trips"
)


def vehicle_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_trips(read_reports(spark, tables_dir))


def trip_od_matrix(trips: DataFrame) -> DataFrame:
    """Trips and mean duration by entry and exit segment per highway and heading."""
    return (
        trips.where(F.col("time2") > F.col("time1"))
        .groupBy("xway", east("dir").alias("east"), "seg1", "seg2")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(F.col("time2").cast("long") - F.col("time1").cast("long")).alias("mean_seconds"),
        )
    )


TRIP_OD_MATRIX_SQL = (
    "WITH" + _TRIPS_CTE
    + "SELECT xway, dir = 0 AS east, seg1, seg2, COUNT(*) AS trips, AVG(time2 - time1) AS mean_seconds"
    " FROM trips WHERE time2 > time1 GROUP BY 1, 2, 3, 4"
)


def trip_od_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_od_matrix(vehicle_trips(read_reports(spark, tables_dir)))


# ------------------------------------------------------- consecutive-report checks
def _nullable_byte(c: str) -> Column:
    """A nullable byte as 0 (null) or value + 129, so nulls stay distinct and lowest."""
    return F.coalesce(F.col(c).cast("long") + 129, F.lit(0))


def unambiguous_reports(reports: DataFrame) -> DataFrame:
    """Per (vid, xway, time), the report when the vehicle sent exactly one distinct report then.

    Copies of one report count once; a shared id reporting two different
    reports at one time drops that time. All rows of a group are one report
    exactly when each of two packed longs, (pos, seg, dir) and (spd, lane)
    with nulls kept distinct, is constant across the group; min and max of
    longs keep this a hash aggregate.
    """
    place = (F.col("pos").cast("long") + 2**31) * 65536 + (F.col("seg").cast("long") + 128) * 256 + (
        F.col("dir").cast("long") + 128
    )
    speed_lane = _nullable_byte("spd") * 512 + _nullable_byte("lane")
    grouped = reports.groupBy("vid", "xway", "time").agg(
        F.min(place).alias("p_lo"), F.max(place).alias("p_hi"),
        F.min(speed_lane).alias("s_lo"), F.max(speed_lane).alias("s_hi"),
    )
    one = grouped.where((F.col("p_lo") == F.col("p_hi")) & (F.col("s_lo") == F.col("s_hi")))

    def byte(code: Column) -> Column:
        return F.when(code > 0, code - 129).cast("tinyint")

    p = F.col("p_lo")
    return one.select(
        "vid", "xway", "time",
        byte(F.floor(F.col("s_lo") / 512)).alias("spd"),
        byte(F.pmod(F.col("s_lo"), F.lit(512))).alias("lane"),
        (F.pmod(p, F.lit(256)) - 128).cast("tinyint").alias("dir"),
        (F.pmod(F.floor(p / 256), F.lit(256)) - 128).cast("tinyint").alias("seg"),
        (F.floor(p / 65536) - 2**31).cast("int").alias("pos"),
    )


def _consecutive(reports: DataFrame) -> DataFrame:
    w = Window.partitionBy("vid", "xway").orderBy("time")
    return unambiguous_reports(reports).select(
        "vid", "xway",
        F.lag("time").over(w).alias("time1"),
        F.col("time").alias("time2"),
        F.lag("pos").over(w).alias("pos1"),
        F.col("pos").alias("pos2"),
        F.lag("dir").over(w).alias("dir1"),
        F.col("dir").alias("dir2"),
    ).where(F.col("time1").isNotNull())


def wrong_way_moves(reports: DataFrame, cadence: int = 30) -> DataFrame:
    """Consecutive reports ``cadence`` apart with one heading where the vehicle moves backwards."""
    pairs = _consecutive(reports)
    backwards = F.when(F.col("dir1") == 0, F.col("pos2") < F.col("pos1")).otherwise(F.col("pos2") > F.col("pos1"))
    return pairs.where(
        ((F.col("time2").cast("long") - F.col("time1").cast("long")) == cadence)
        & (F.col("dir1") == F.col("dir2"))
        & backwards
    ).select("vid", "xway", F.col("dir1").alias("dir"), "time1", "time2", "pos1", "pos2")


_UNAMBIGUOUS_CTE = """
d AS (SELECT DISTINCT vid, xway, time, spd, lane, dir, seg, pos FROM position_reports),
u AS (SELECT * FROM d WHERE (vid, xway, time) IN (
        SELECT vid, xway, time FROM d GROUP BY vid, xway, time HAVING COUNT(*) = 1)),
p AS (
  SELECT vid, xway, lag(time) OVER w AS time1, time AS time2, lag(pos) OVER w AS pos1, pos AS pos2,
         lag(dir) OVER w AS dir1, dir AS dir2
  FROM u WINDOW w AS (PARTITION BY vid, xway ORDER BY time)
)
"""

WRONG_WAY_MOVES_SQL = (
    "WITH" + _UNAMBIGUOUS_CTE
    + "SELECT vid, xway, dir1 AS dir, time1, time2, pos1, pos2 FROM p"
    " WHERE time1 IS NOT NULL AND time2 - time1 = 30 AND dir1 = dir2"
    " AND ((dir1 = 0 AND pos2 < pos1) OR (dir1 <> 0 AND pos2 > pos1))"
)


def wrong_way_moves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wrong_way_moves(read_reports(spark, tables_dir))


def implausible_jumps(reports: DataFrame, limit: float = 100) -> DataFrame:
    """Consecutive reports whose position change implies more than ``limit`` mph."""
    pairs = _consecutive(reports)
    metres = F.abs(F.col("pos2").cast("long") - F.col("pos1").cast("long"))
    seconds = F.col("time2").cast("long") - F.col("time1").cast("long")
    return pairs.select(
        "vid", "xway", "time1", "time2", "pos1", "pos2", mph(metres, seconds).alias("implied_mph")
    ).where(F.col("implied_mph") > F.lit(float(limit)))


IMPLAUSIBLE_JUMPS_SQL = (
    "WITH" + _UNAMBIGUOUS_CTE
    + "SELECT vid, xway, time1, time2, pos1, pos2,"
    " CAST(ABS(pos2 - pos1) AS DOUBLE) * 2.23694e0 / CAST(time2 - time1 AS DOUBLE) AS implied_mph FROM p"
    " WHERE time1 IS NOT NULL AND CAST(ABS(pos2 - pos1) AS DOUBLE) * 2.23694e0 / CAST(time2 - time1 AS DOUBLE) > 100"
)


def implausible_jumps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return implausible_jumps(read_reports(spark, tables_dir))
