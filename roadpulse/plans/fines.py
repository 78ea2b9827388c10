"""Speed radar and average-speed control, and the reports built on their fines.

* Speed radar: one fine per report strictly faster than the limit.
* Average-speed control: per vehicle, highway and heading, reports inside a
  zone of segments are cut into sessions at steps over ``gap`` seconds; a
  session that starts in the entry segment and ends in the exit segment is a
  crossing, and a crossing whose average speed (signed distance over time,
  not the mean of reported speeds) exceeds the limit is fined.

Physical shape: the radar is scan -> filter -> project with the filter pushed
into Parquet and no shuffle. The zone control pushes the segment range into
the scan, joins reports to stretches within blocks of time, and moves only
these on to join them across blocks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import east, mph, progress
from roadpulse.operators.filters import (
    as_report,
    complete_crossings,
    entry_segment,
    exit_segment,
    in_zone,
    over_average_speed,
    over_speed,
)
from roadpulse.operators.sessions import session_endpoints, with_average_speed, with_travel
from roadpulse.operators.setops import union_all
from roadpulse.schemas import AVERAGE_SPEED_FINE_COLUMNS, SESSION_COLUMNS, SPEED_FINE_COLUMNS
from roadpulse.session import dealt_out
from roadpulse.sources.tables import read_reports

SESSION_KEYS = ["vid", "xway", "east"]


# ---------------------------------------------------------------- speed radar
def speed_fines(reports: DataFrame, limit: int = 90, by: Sequence[str] = ()) -> DataFrame:
    """One fine per report with ``spd > limit``; repeats give repeated fines."""
    return as_report(over_speed(reports, limit), list(by) + SPEED_FINE_COLUMNS)


SPEED_FINES_SQL = """
SELECT time, vid, xway, seg, dir, spd FROM position_reports WHERE spd > 90
"""


def speed_fines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_fines(read_reports(spark, tables_dir))


# ------------------------------------------------------- zone sessions
def _zone_sessions(zone_reports: DataFrame, extra_keys: list[str] = (), gap: int = 30) -> DataFrame:
    keys = list(extra_keys) + SESSION_KEYS
    staged = zone_reports.select(
        *extra_keys, "vid", "xway", "time", "pos", "seg", "dir",
        east("dir").alias("east"), progress().alias("progress"),
    )
    ends = session_endpoints(staged, keys, gap=gap)
    return ends.select(
        *extra_keys,
        F.col("first.time").alias("time1"),
        F.col("last.time").alias("time2"),
        "vid",
        "xway",
        F.col("first.dir").alias("dir"),
        F.col("first.pos").alias("pos1"),
        F.col("last.pos").alias("pos2"),
        F.col("first.seg").alias("seg1"),
        F.col("last.seg").alias("seg2"),
        "east",
    )


def crossing_sessions(reports: DataFrame, lo: int = 52, hi: int = 56, gap: int = 30) -> DataFrame:
    """Every zone session's first and last report, before any entry, exit or speed test."""
    return _zone_sessions(in_zone(reports, lo, hi), gap=gap).select(*SESSION_COLUMNS)


def zone_crossings(
    reports: DataFrame, lo: int = 52, hi: int = 56, gap: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Complete crossings of the zone with signed distance, duration and average speed.

    ``by`` adds grouping columns (for example an input file) that sessions never span.
    """
    sessions = _zone_sessions(in_zone(reports, lo, hi), extra_keys=list(by), gap=gap)
    crossings = with_average_speed(with_travel(complete_crossings(sessions, lo, hi)))
    return crossings.select(*by, "time1", "time2", "vid", "xway", "dir", "distance", "seconds", "avg_spd")


def average_speed_fines(
    reports: DataFrame, lo: int = 52, hi: int = 56, limit: float = 60, gap: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Average-speed control: complete crossings of ``lo..hi`` faster than ``limit`` mph."""
    fined = over_average_speed(zone_crossings(reports, lo, hi, gap, by), limit)
    return as_report(fined, list(by) + AVERAGE_SPEED_FINE_COLUMNS)


# Sessions written as gaps-and-islands, independent of any session-window operator.
_ZONE_SESSIONS_CTE = """
zone AS (
  SELECT time, vid, xway, dir, seg, pos, (dir = 0) AS east,
         CASE WHEN dir = 0 THEN pos ELSE -pos END AS progress
  FROM position_reports WHERE seg BETWEEN 52 AND 56
), flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 30 THEN 1 ELSE 0 END AS starts
  FROM zone WINDOW w AS (PARTITION BY vid, xway, east ORDER BY time)
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY vid, xway, east ORDER BY time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged
), ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY vid, xway, east, session_no ORDER BY time, progress, pos, seg, dir) AS rn_first,
    ROW_NUMBER() OVER (PARTITION BY vid, xway, east, session_no
                       ORDER BY time DESC, progress DESC, pos DESC, seg DESC, dir DESC) AS rn_last
  FROM numbered
), sessions AS (
  SELECT f.time AS time1, l.time AS time2, f.vid, f.xway, f.dir, f.pos AS pos1, l.pos AS pos2,
         f.seg AS seg1, l.seg AS seg2, f.east
  FROM ranked f JOIN ranked l
    ON f.vid = l.vid AND f.xway = l.xway AND f.east = l.east AND f.session_no = l.session_no
  WHERE f.rn_first = 1 AND l.rn_last = 1
), crossings AS (
  SELECT time1, time2, vid, xway, dir,
         CAST(CASE WHEN east THEN pos2 - pos1 ELSE pos1 - pos2 END AS INTEGER) AS distance,
         CAST(time2 - time1 AS INTEGER) AS seconds, east
  FROM sessions
  WHERE seg1 = CASE WHEN east THEN 52 ELSE 56 END AND seg2 = CASE WHEN east THEN 56 ELSE 52 END
    AND time1 >= 0 AND time2 > time1
)
"""

CROSSING_SESSIONS_SQL = (
    "WITH" + _ZONE_SESSIONS_CTE + "SELECT time1, time2, vid, xway, dir, pos1, pos2, seg1, seg2 FROM sessions"
)

ZONE_CROSSINGS_SQL = (
    "WITH" + _ZONE_SESSIONS_CTE
    + "SELECT time1, time2, vid, xway, dir, distance, seconds,"
    " CAST(distance AS DOUBLE) * 2.23694e0 / CAST(seconds AS DOUBLE) AS avg_spd FROM crossings"
)

AVERAGE_SPEED_FINES_SQL = (
    "WITH" + _ZONE_SESSIONS_CTE
    + ", fined AS (SELECT time1, time2, vid, xway, dir,"
    " CAST(distance AS DOUBLE) * 2.23694e0 / CAST(seconds AS DOUBLE) AS avg_spd FROM crossings)"
    " SELECT * FROM fined WHERE avg_spd > 60"
)


def crossing_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crossing_sessions(read_reports(spark, tables_dir))


def zone_crossings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_crossings(read_reports(spark, tables_dir))


def average_speed_fines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_speed_fines(read_reports(spark, tables_dir))


# ------------------------------------------------------- every five-segment zone
def _zone_ends(reports: DataFrame, width: int, segments: int, gap: int) -> DataFrame:
    """For every zone of ``width`` segments, the reports at the first and last time of each of its sessions.

    Reports move once, by vehicle, highway and heading, and are copied to a zone only where a session of it
    starts or ends. That shows in the segments that the vehicle reports from within ``gap`` seconds before and
    after, held as bits. Adds ``zone_lo`` and ``starts``.
    """
    bits = 64
    words = range(-(-segments // bits))
    signed = lambda n: n - 2**bits if n >= 2 ** (bits - 1) else n
    zone_bits = [((1 << width) - 1) << lo for lo in range(segments - width + 1)]
    seg = F.col("seg").cast("int")
    moved = reports.where((F.col("seg") >= 0) & (F.col("seg") < segments)).select(
        "vid", "xway", "time", "pos", "seg", "dir", east("dir").alias("east")
    )
    moved = dealt_out(moved, *SESSION_KEYS, of=reports)
    # Of the reports at one time from one segment, only the two outermost can be a session's first or last.
    cells = moved.groupBy(*SESSION_KEYS, "time", "seg", "dir").agg(F.min(progress()).alias("least"), F.max(progress()).alias("most"))
    order = Window.partitionBy(*SESSION_KEYS).orderBy(F.col("time").cast("long"))
    seen = lambda w, start, end: F.coalesce(
        F.bit_or(F.when(F.floor(seg / bits) == w, F.call_function("shiftleft", F.lit(1).cast("long"), seg % bits)).otherwise(F.lit(0).cast("long"))).over(order.rangeBetween(start, end)),
        F.lit(0).cast("long"),
    )
    around = cells.select(
        "*", *[seen(w, -gap, -1).alias(f"before{w}") for w in words], *[seen(w, 1, gap).alias(f"after{w}") for w in words]
    )
    zones = around.withColumn("zone_lo", F.explode(F.sequence(F.greatest(seg - (width - 1), F.lit(0)), F.least(seg, F.lit(segments - width)))))
    in_word = lambda w: F.get(F.lit([signed((z >> (bits * w)) % 2**bits) for z in zone_bits]).cast("array<bigint>"), F.col("zone_lo"))
    absent = lambda side: reduce(lambda a, b: a & b, [F.col(f"{side}{w}").bitwiseAND(in_word(w)) == 0 for w in words])
    ends = zones.withColumn("starts", absent("before")).where(F.col("starts") | absent("after"))
    return ends.select("zone_lo", *SESSION_KEYS, "time", "seg", "dir", "starts", F.explode(F.array("least", "most")).alias("progress"))


def average_speed_fines_all_zones(
    reports: DataFrame, width: int = 5, segments: int = 100, limit: float = 60, gap: int = 30
) -> DataFrame:
    """Average-speed control on every stretch of ``width`` consecutive segments.

    The zone's lower segment joins the session key, so all zones are sessionised in one pass, from the ends of
    their sessions alone.
    """
    ends = session_endpoints(_zone_ends(reports, width, segments, gap), ["zone_lo"] + SESSION_KEYS, gap=gap, starts="starts")
    e = F.col("east")
    lo = F.col("zone_lo")
    hi = F.col("zone_lo") + (width - 1)
    sessions = ends.select(
        "zone_lo", "vid", "xway", "east",
        F.col("first.time").alias("time1"), F.col("last.time").alias("time2"), F.col("first.dir").alias("dir"),
        F.col("first.pos").alias("pos1"), F.col("last.pos").alias("pos2"),
        F.col("first.seg").alias("seg1"), F.col("last.seg").alias("seg2"),
    )
    crossings = sessions.where(
        (F.col("seg1") == F.when(e, lo).otherwise(hi))
        & (F.col("seg2") == F.when(e, hi).otherwise(lo))
        & (F.col("time1") >= 0)
        & (F.col("time2") > F.col("time1"))
    )
    fined = over_average_speed(with_average_speed(with_travel(crossings)), limit)
    return fined.select(F.col("zone_lo").cast("tinyint").alias("zone_lo"), *AVERAGE_SPEED_FINE_COLUMNS)


AVERAGE_SPEED_FINES_ALL_ZONES_SQL = """
WITH zones AS (SELECT CAST(z AS INTEGER) AS zone_lo FROM range(0, 96) t(z)),
zone AS (
  SELECT z.zone_lo, r.time, r.vid, r.xway, r.dir, r.seg, r.pos, (r.dir = 0) AS east,
         CASE WHEN r.dir = 0 THEN r.pos ELSE -r.pos END AS progress
  FROM position_reports r JOIN zones z ON r.seg BETWEEN z.zone_lo AND z.zone_lo + 4
), flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 30 THEN 1 ELSE 0 END AS starts
  FROM zone WINDOW w AS (PARTITION BY zone_lo, vid, xway, east ORDER BY time)
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY zone_lo, vid, xway, east ORDER BY time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged
), ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY zone_lo, vid, xway, east, session_no
                       ORDER BY time, progress, pos, seg, dir) AS rn_first,
    ROW_NUMBER() OVER (PARTITION BY zone_lo, vid, xway, east, session_no
                       ORDER BY time DESC, progress DESC, pos DESC, seg DESC, dir DESC) AS rn_last
  FROM numbered
), sessions AS (
  SELECT f.zone_lo, f.time AS time1, l.time AS time2, f.vid, f.xway, f.dir, f.pos AS pos1, l.pos AS pos2,
         f.seg AS seg1, l.seg AS seg2, f.east
  FROM ranked f JOIN ranked l
    ON f.zone_lo = l.zone_lo AND f.vid = l.vid AND f.xway = l.xway AND f.east = l.east
   AND f.session_no = l.session_no
  WHERE f.rn_first = 1 AND l.rn_last = 1
), crossings AS (
  SELECT zone_lo, time1, time2, vid, xway, dir,
         CAST(CASE WHEN east THEN pos2 - pos1 ELSE pos1 - pos2 END AS DOUBLE) * 2.23694e0
           / CAST(time2 - time1 AS DOUBLE) AS avg_spd
  FROM sessions
  WHERE seg1 = CASE WHEN east THEN zone_lo ELSE zone_lo + 4 END
    AND seg2 = CASE WHEN east THEN zone_lo + 4 ELSE zone_lo END
    AND time1 >= 0 AND time2 > time1
)
SELECT CAST(zone_lo AS TINYINT) AS zone_lo, time1, time2, vid, xway, dir, avg_spd FROM crossings WHERE avg_spd > 60
"""


def average_speed_fines_all_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_speed_fines_all_zones(read_reports(spark, tables_dir))


# ------------------------------------------------------- longest span rule
def average_speed_fines_longest_span(
    reports: DataFrame, lo: int = 52, hi: int = 56, limit: float = 60, gap: int = 30
) -> DataFrame:
    """Average-speed control using, per session, the entry and exit reports farthest apart.

    Exact without pairing reports: per (key, time) keep the best entry report
    (smallest progress, then smallest dir) and the farthest exit progress;
    after sessionising, a running minimum over strictly earlier times gives
    every exit time its best earlier entry, and the best candidate per session
    wins (longest distance, then shortest duration, earliest entry, smaller dir).
    """
    e = east("dir")
    prog = progress()
    staged = in_zone(reports, lo, hi).select(
        "vid", "xway", "time", "seg", "dir", e.alias("east"), prog.alias("progress")
    )
    is_entry = (F.col("seg") == entry_segment(F.col("east"), lo, hi)) & (F.col("time") >= 0)
    is_exit = F.col("seg") == exit_segment(F.col("east"), lo, hi)
    per_time = staged.groupBy(*SESSION_KEYS, "time").agg(
        F.min(F.when(is_entry, F.struct("progress", "dir"))).alias("entry"),
        F.max(F.when(is_exit, F.col("progress"))).alias("exit_progress"),
    )
    w = Window.partitionBy(*SESSION_KEYS).orderBy("time")
    prev = F.lag("time").over(w)
    starts = F.when(prev.isNull() | ((F.col("time").cast("long") - prev.cast("long")) > gap), 1).otherwise(0)
    numbered = per_time.withColumn("session_start", starts).withColumn(
        "session_no", F.sum("session_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    ws = Window.partitionBy(*SESSION_KEYS, "session_no").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    # Best earlier entry: smallest progress, then latest time (shorter duration), then smaller dir.
    best_entry = F.min(
        F.when(F.col("entry").isNotNull(), F.struct(F.col("entry.progress").alias("p"), (-F.col("time").cast("long")).alias("neg_time"), F.col("entry.dir").alias("dir")))
    ).over(ws)
    cands = numbered.withColumn("a", best_entry).where(F.col("exit_progress").isNotNull() & F.col("a").isNotNull())
    scored = cands.select(
        *SESSION_KEYS,
        "session_no",
        F.struct(
            (F.col("exit_progress").cast("long") - F.col("a.p").cast("long")).alias("distance"),
            (-(F.col("time").cast("long") + F.col("a.neg_time"))).alias("neg_seconds"),
            F.col("a.neg_time").alias("neg_time1"),
            (-F.col("a.dir").cast("int")).alias("neg_dir"),
            F.col("time").alias("time2"),
        ).alias("c"),
    )
    best = scored.groupBy(*SESSION_KEYS, "session_no").agg(F.max("c").alias("c"))
    out = best.select(
        (-F.col("c.neg_time1")).cast("int").alias("time1"),
        F.col("c.time2").alias("time2"),
        "vid",
        "xway",
        (-F.col("c.neg_dir")).cast("tinyint").alias("dir"),
        mph(F.col("c.distance"), -F.col("c.neg_seconds")).alias("avg_spd"),
    )
    return out.where(F.col("avg_spd") > F.lit(float(limit)))


AVERAGE_SPEED_FINES_LONGEST_SPAN_SQL = """
WITH zone AS (
  SELECT time, vid, xway, dir, seg, pos, (dir = 0) AS east,
         CASE WHEN dir = 0 THEN pos ELSE -pos END AS progress
  FROM position_reports WHERE seg BETWEEN 52 AND 56
), flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 30 THEN 1 ELSE 0 END AS starts
  FROM zone WINDOW w AS (PARTITION BY vid, xway, east ORDER BY time)
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY vid, xway, east ORDER BY time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged
), pairs AS (
  SELECT a.vid, a.xway, a.east, a.session_no, a.time AS time1, b.time AS time2, a.dir,
         b.progress - a.progress AS distance, b.time - a.time AS seconds
  FROM numbered a JOIN numbered b
    ON a.vid = b.vid AND a.xway = b.xway AND a.east = b.east AND a.session_no = b.session_no
  WHERE a.seg = CASE WHEN a.east THEN 52 ELSE 56 END AND b.seg = CASE WHEN a.east THEN 56 ELSE 52 END
    AND a.time >= 0 AND b.time > a.time
), best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vid, xway, east, session_no
                               ORDER BY distance DESC, seconds, time1, dir) AS rn
  FROM pairs
)
SELECT time1, time2, vid, xway, dir, CAST(distance AS DOUBLE) * 2.23694e0 / CAST(seconds AS DOUBLE) AS avg_spd
FROM best WHERE rn = 1 AND CAST(distance AS DOUBLE) * 2.23694e0 / CAST(seconds AS DOUBLE) > 60
"""


def average_speed_fines_longest_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_speed_fines_longest_span(read_reports(spark, tables_dir))


# ------------------------------------------------------- reports over the fines
def fine_notices(speed: DataFrame, average: DataFrame) -> DataFrame:
    """All fines in one list, tagged ``speed`` or ``average``; repeats kept."""
    cols = ["kind", "vid", "xway", "dir", "seg", "time1", "time2", "speed"]
    s = speed.select(
        F.lit("speed").alias("kind"), "vid", "xway", "dir", "seg",
        F.col("time").alias("time1"), F.col("time").alias("time2"), F.col("spd").cast("double").alias("speed"),
    )
    a = average.select(
        F.lit("average").alias("kind"), "vid", "xway", "dir", F.lit(None).cast("tinyint").alias("seg"),
        "time1", "time2", F.col("avg_spd").alias("speed"),
    )
    return union_all([s.select(*cols), a.select(*cols)])


FINE_NOTICES_SQL = (
    "WITH" + _ZONE_SESSIONS_CTE
    + ", fined AS (SELECT time1, time2, vid, xway, dir,"
    " CAST(distance AS DOUBLE) * 2.23694e0 / CAST(seconds AS DOUBLE) AS avg_spd FROM crossings)"
    " SELECT 'speed' AS kind, vid, xway, dir, seg, time AS time1, time AS time2, CAST(spd AS DOUBLE) AS speed"
    " FROM position_reports WHERE spd > 90"
    " UNION ALL SELECT 'average', vid, xway, dir, CAST(NULL AS TINYINT), time1, time2, avg_spd FROM fined"
    " WHERE avg_spd > 60"
)


def fine_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_reports(spark, tables_dir)
    return fine_notices(speed_fines(reports), average_speed_fines(reports))


def speed_fines_by_segment(fines: DataFrame) -> DataFrame:
    """Speeding hotspots: fines, distinct vehicles and top speed per (xway, raw dir, seg)."""
    return fines.groupBy("xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("fines"),
        F.count_distinct("vid").alias("vehicles"),
        F.max("spd").alias("max_spd"),
    )


SPEED_FINES_BY_SEGMENT_SQL = """
SELECT xway, dir, seg, COUNT(*) AS fines, COUNT(DISTINCT vid) AS vehicles, MAX(spd) AS max_spd
FROM position_reports WHERE spd > 90 GROUP BY xway, dir, seg
"""


def speed_fines_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_fines_by_segment(speed_fines(read_reports(spark, tables_dir)))


def speed_fines_per_vehicle(fines: DataFrame) -> DataFrame:
    """Per fined vehicle: fine count, first and last fine time, top speed."""
    return fines.groupBy("vid").agg(
        F.count(F.lit(1)).alias("fines"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("spd").alias("max_spd"),
    )


SPEED_FINES_PER_VEHICLE_SQL = """
SELECT vid, COUNT(*) AS fines, MIN(time) AS first_time, MAX(time) AS last_time, MAX(spd) AS max_spd
FROM position_reports WHERE spd > 90 GROUP BY vid
"""


def speed_fines_per_vehicle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_fines_per_vehicle(speed_fines(read_reports(spark, tables_dir)))


def top_speeders(fines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` vehicles with most fines, ties by smaller vid, ranked 1..k.

    Counting is a partial-then-final aggregate; the top-k is a
    ``TakeOrderedAndProject`` that keeps only k rows per partition.
    """
    counts = fines.groupBy("vid").agg(F.count(F.lit(1)).alias("fines"))
    top = counts.orderBy(F.col("fines").desc(), F.col("vid").asc()).limit(k)
    w = Window.orderBy(F.col("fines").desc(), F.col("vid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "vid", "fines")


TOP_SPEEDERS_SQL = """
WITH c AS (SELECT vid, COUNT(*) AS fines FROM position_reports WHERE spd > 90 GROUP BY vid)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fines DESC, vid) AS INTEGER) AS rank, vid, fines
FROM c ORDER BY fines DESC, vid LIMIT 100
"""


def top_speeders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_speeders(speed_fines(read_reports(spark, tables_dir)))


def repeat_offenders(speed: DataFrame, average: DataFrame) -> DataFrame:
    """Vehicles fined by both the radar and the zone control, with both counts."""
    s = speed.groupBy("vid").agg(F.count(F.lit(1)).alias("speed_fines"))
    a = average.groupBy("vid").agg(F.count(F.lit(1)).alias("average_speed_fines"))
    return s.join(a, "vid", "inner").select("vid", "speed_fines", "average_speed_fines")


REPEAT_OFFENDERS_SQL = (
    "WITH" + _ZONE_SESSIONS_CTE
    + ", fined AS (SELECT vid FROM crossings"
    " WHERE CAST(distance AS DOUBLE) * 2.23694e0 / CAST(seconds AS DOUBLE) > 60),"
    " s AS (SELECT vid, COUNT(*) AS speed_fines FROM position_reports WHERE spd > 90 GROUP BY vid),"
    " a AS (SELECT vid, COUNT(*) AS average_speed_fines FROM fined GROUP BY vid)"
    " SELECT s.vid, speed_fines, average_speed_fines FROM s JOIN a ON s.vid = a.vid"
)


def repeat_offenders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_reports(spark, tables_dir)
    return repeat_offenders(speed_fines(reports), average_speed_fines(reports))


def zone_crossing_speed_stats(crossings: DataFrame, limit: float = 60) -> DataFrame:
    """Per highway and heading: crossings, fines, mean and top average speed."""
    return (
        crossings.withColumn("east", east("dir"))
        .groupBy("xway", "east")
        .agg(
            F.count(F.lit(1)).alias("crossings"),
            F.count_if(F.col("avg_spd") > F.lit(float(limit))).alias("fines"),
            F.avg("avg_spd").alias("mean_avg_spd"),
            F.max("avg_spd").alias("max_avg_spd"),
        )
    )


ZONE_CROSSING_SPEED_STATS_SQL = (
    "WITH" + _ZONE_SESSIONS_CTE
    + ", z AS (SELECT xway, east, CAST(distance AS DOUBLE) * 2.23694e0 / CAST(seconds AS DOUBLE) AS avg_spd"
    " FROM crossings)"
    " SELECT xway, east, COUNT(*) AS crossings, COUNT(*) FILTER (WHERE avg_spd > 60) AS fines,"
    " AVG(avg_spd) AS mean_avg_spd, MAX(avg_spd) AS max_avg_spd FROM z GROUP BY xway, east"
)


def zone_crossing_speed_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_crossing_speed_stats(zone_crossings(read_reports(spark, tables_dir)))


