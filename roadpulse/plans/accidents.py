"""Accident reporter and the analyses built on stopped-vehicle alerts.

An alert is four consecutive stopped reports (speed 0) of one vehicle at one
place (highway, raw direction, segment, position) exactly ``cadence`` seconds
apart. Moving reports are removed first, and repeated rows are separate
reports, so a repeat inside a run breaks it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from roadpulse.functions.columns import east
from roadpulse.operators.filters import as_report, stopped
from roadpulse.operators.runs import cadence_runs, maximal_runs
from roadpulse.schemas import ACCIDENT_COLUMNS, STOP_KEY
from roadpulse.session import shared_dir
from roadpulse.sources.tables import read_reports


def accident_alerts(reports: DataFrame, n: int = 4, cadence: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """One alert per window of ``n`` stopped reports at one place stepping by ``cadence``.

    ``by`` adds grouping columns (for example an input file) that runs never span.
    """
    keys = list(by) + STOP_KEY
    runs = cadence_runs(stopped(reports).select(*keys, "time"), keys, n, cadence)
    return as_report(runs, list(by) + ACCIDENT_COLUMNS)


_STOP_SEQ_CTE = """
stops AS (SELECT vid, xway, dir, seg, pos, time FROM position_reports WHERE spd = 0),
seq AS (
  SELECT *, lead(time, 1) OVER w AS n1, lead(time, 2) OVER w AS n2, lead(time, 3) OVER w AS n3
  FROM stops WINDOW w AS (PARTITION BY vid, xway, dir, seg, pos ORDER BY time)
),
alerts AS (
  SELECT time AS time1, n3 AS time2, vid, xway, seg, dir, pos FROM seq
  WHERE n1 = time + 30 AND n2 = time + 60 AND n3 = time + 90
)
"""

ACCIDENT_ALERTS_SQL = "WITH" + _STOP_SEQ_CTE + "SELECT * FROM alerts"


def accident_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accident_alerts(read_reports(spark, tables_dir))


def stop_runs(reports: DataFrame, cadence: int = 30, min_reports: int = 4) -> DataFrame:
    """Maximal runs of stopped reports at one place, ``cadence`` apart, of at least ``min_reports``."""
    runs = maximal_runs(stopped(reports).select(*STOP_KEY, "time"), STOP_KEY, cadence, min_reports)
    return runs.select(*STOP_KEY, "time1", "time2", "reports")


STOP_RUNS_SQL = """
WITH stops AS (SELECT vid, xway, dir, seg, pos, time FROM position_reports WHERE spd = 0),
flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w <> 30 THEN 1 ELSE 0 END AS starts
  FROM stops WINDOW w AS (PARTITION BY vid, xway, dir, seg, pos ORDER BY time)
),
numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM flagged
)
SELECT vid, xway, dir, seg, pos, MIN(time) AS time1, MAX(time) AS time2, CAST(COUNT(*) AS INTEGER) AS reports
FROM numbered GROUP BY vid, xway, dir, seg, pos, run_no HAVING COUNT(*) >= 4
"""


def stop_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_runs(read_reports(spark, tables_dir))


def accident_segments(alerts: DataFrame) -> DataFrame:
    """Accident hotspots: alerts, distinct vehicles and time span per (xway, dir, seg)."""
    return alerts.groupBy("xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("vid").alias("vehicles"),
        F.min("time1").alias("first_time"),
        F.max("time2").alias("last_time"),
    )


ACCIDENT_SEGMENTS_SQL = (
    "WITH" + _STOP_SEQ_CTE
    + "SELECT xway, dir, seg, COUNT(*) AS alerts, COUNT(DISTINCT vid) AS vehicles,"
    " MIN(time1) AS first_time, MAX(time2) AS last_time FROM alerts GROUP BY xway, dir, seg"
)


def accident_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accident_segments(accident_alerts(read_reports(spark, tables_dir)))


def position_stop_alerts(reports: DataFrame, n: int = 4, block_seconds: int = 900) -> DataFrame:
    """Stop alerts by position alone: ``n`` consecutive reports with equal seg and pos.

    Per (vid, xway, dir) reports are ordered by time, then pos and seg; speed
    and time steps are not tested, and reports without a place are left out.

    Reports move once, by vehicle and block of time, so an id that many
    devices share is spread over many tasks. Alerts within a block are found
    there. An alert that leads into later blocks starts where a vehicle stands
    at the end of its block, so only those reports and the first ``n - 1`` of
    each block move again to meet.
    """
    keys, order = ["vid", "xway", "dir"], ["time", "pos", "seg"]

    def stands(w: WindowSpec) -> Column:
        """Whether the next ``n - 1`` reports come from the same place; null if all that there are do, but they are fewer."""
        same = [F.lead(c, i).over(w) == F.col(c) for i in range(1, n) for c in ("pos", "seg")]
        return reduce(lambda a, b: a & b, same, F.lit(True))

    in_block = Window.partitionBy(*keys, "block").orderBy(*order)
    placed = reports.where(F.col("pos").isNotNull() & F.col("seg").isNotNull()).select(
        *keys, *order, F.floor(F.col("time") / block_seconds).alias("block")
    )
    found = placed.select(
        *keys, *order,
        stands(in_block).alias("alert"),
        F.lead("time", n - 1).over(in_block).alias("time2"),
        F.lag("pos", n - 1).over(in_block).isNull().alias("is_early"),
    ).where(F.col("alert") | F.col("alert").isNull() | F.col("is_early"))

    # Alerts that no other block needs are dealt out by time, however many a shared id has.
    settled = F.when(F.col("alert") & ~F.col("is_early"), F.col("time"))
    onward = Window.partitionBy(*keys, settled).orderBy(*order)
    is_open = F.col("alert").isNull()
    return found.select(
        F.col("time").alias("time1"),
        F.when(is_open, F.lead("time", n - 1).over(onward)).otherwise(F.col("time2")).alias("time2"),
        "vid", "xway", "seg", "dir", "pos",
        F.when(is_open, stands(onward)).otherwise(F.col("alert")).alias("alert"),
    ).where("alert").drop("alert")


POSITION_STOP_ALERTS_SQL = """
WITH seq AS (
  SELECT time, vid, xway, dir, seg, pos,
         lag(seg, 1) OVER w AS s1, lag(seg, 2) OVER w AS s2, lag(seg, 3) OVER w AS s3,
         lag(pos, 1) OVER w AS p1, lag(pos, 2) OVER w AS p2, lag(pos, 3) OVER w AS p3,
         lag(time, 3) OVER w AS t3
  FROM position_reports
  WINDOW w AS (PARTITION BY vid, xway, dir
               ORDER BY time NULLS FIRST, pos NULLS FIRST, seg NULLS FIRST, spd NULLS FIRST, lane NULLS FIRST)
)
SELECT t3 AS time1, time AS time2, vid, xway, seg, dir, pos FROM seq
WHERE s1 = seg AND s2 = seg AND s3 = seg AND p1 = pos AND p2 = pos AND p3 = pos
"""


def position_stop_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return position_stop_alerts(read_reports(spark, tables_dir))


def _merged_stop_intervals(alerts: DataFrame) -> DataFrame:
    """Per (vid, xway, dir, seg), the union of alert intervals as disjoint intervals."""
    keys = ["vid", "xway", "dir", "seg"]
    per_start = alerts.groupBy(*keys, "time1").agg(F.max("time2").alias("time2"))
    w = Window.partitionBy(*keys).orderBy("time1")
    reach = F.max("time2").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = per_start.withColumn("island_start", F.when(reach.isNull() | (F.col("time1") > reach), 1).otherwise(0))
    islands = islands.withColumn(
        "island", F.sum("island_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return islands.groupBy(*keys, "island").agg(F.min("time1").alias("start"), F.max("time2").alias("end"))


def segment_stop_pairs(alerts: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Pairs of vehicles whose alerts overlap in time in one (xway, dir, seg).

    Each vehicle's alerts in a segment are first merged into disjoint
    intervals (the overlap of two unions is the union of pairwise overlaps),
    then intervals meet in a band join on time buckets, so only overlapping
    pairs are produced.
    """
    iv = _merged_stop_intervals(alerts)
    bucketed = iv.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(F.col("start") / bucket_seconds), F.floor(F.col("end") / bucket_seconds))),
    )
    a = bucketed.select(*[F.col(c).alias(f"a_{c}") for c in ["vid", "xway", "dir", "seg", "start", "end", "bucket"]])
    b = bucketed.select(*[F.col(c).alias(f"b_{c}") for c in ["vid", "xway", "dir", "seg", "start", "end", "bucket"]])
    cond = (
        (F.col("a_xway") == F.col("b_xway"))
        & (F.col("a_dir") == F.col("b_dir"))
        & (F.col("a_seg") == F.col("b_seg"))
        & (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col("a_vid") < F.col("b_vid"))
        & (F.col("a_start") <= F.col("b_end"))
        & (F.col("b_start") <= F.col("a_end"))
    )
    pairs = a.join(b, cond, "inner")
    return pairs.groupBy(
        F.col("a_xway").alias("xway"), F.col("a_dir").alias("dir"), F.col("a_seg").alias("seg"),
        F.col("a_vid").alias("vid_a"), F.col("b_vid").alias("vid_b"),
    ).agg(
        F.min(F.greatest("a_start", "b_start")).alias("first_overlap"),
        F.max(F.least("a_end", "b_end")).alias("last_overlap"),
    )


SEGMENT_STOP_PAIRS_SQL = (
    "WITH" + _STOP_SEQ_CTE
    + "SELECT a.xway, a.dir, a.seg, a.vid AS vid_a, b.vid AS vid_b,"
    " MIN(GREATEST(a.time1, b.time1)) AS first_overlap, MAX(LEAST(a.time2, b.time2)) AS last_overlap"
    " FROM alerts a JOIN alerts b ON a.xway = b.xway AND a.dir = b.dir AND a.seg = b.seg AND a.vid < b.vid"
    " AND a.time1 <= b.time2 AND b.time1 <= a.time2 GROUP BY a.xway, a.dir, a.seg, a.vid, b.vid"
)


def segment_stop_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_stop_pairs(accident_alerts(read_reports(spark, tables_dir)))


#: Up to so many segment-minutes behind stops, some tens of MB, go to all tasks; more are joined by a shuffle.
FEW_PLACES = 1_000_000


def accident_upstream_slowdown(alerts: DataFrame, reports: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per alert: count and mean speed of other vehicles' reports just upstream during the stop.

    Upstream is the alert's segment and the two before it in the travel
    direction, on the same highway and heading. Only reports from a segment and
    minute behind some stop are read on, unless stops are everywhere. They are summed per place and second
    first, so the joined rows grow with the alerts and not with the traffic;
    the vehicle's own reports are then taken off again.
    """
    shared_dir(alerts.sparkSession)
    alerts = alerts.checkpoint()
    seg = F.col("seg").cast("int")
    expanded = alerts.withColumn("east", east("dir")).withColumn(
        "up_seg", F.explode(F.when(F.col("east"), F.sequence(seg - 2, seg)).otherwise(F.sequence(seg, seg + 2)))
    ).withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(F.col("time1") / bucket_seconds), F.floor(F.col("time2") / bucket_seconds))),
    )
    place = ["xway", "r_east", "r_seg", "r_time"]
    moving = reports.where(F.col("spd").isNotNull()).select(
        "vid", "spd", "xway", east("dir").alias("r_east"), F.col("seg").cast("int").alias("r_seg"), F.col("time").alias("r_time")
    ).withColumn("bucket", F.floor(F.col("r_time") / bucket_seconds))

    def behind_stops(keys: list[str]) -> DataFrame:
        """The reports that can count. Where stops are too many to tell by, the join with them sorts the others out."""
        cells = expanded.select(*keys, "xway", F.col("east").alias("r_east"), F.col("up_seg").alias("r_seg"), "bucket").distinct()
        if cells.count() > FEW_PLACES:
            return moving
        return moving.join(F.broadcast(cells), cells.columns, "left_semi")

    sums = F.sum("spd").alias("spd_sum"), F.count("spd").alias("reports")
    traffic = behind_stops([]).groupBy(*place).agg(*sums)
    own = behind_stops(["vid"]).groupBy("vid", *place).agg(*sums)

    def during(sums: DataFrame, keys: list[str], sign: int) -> DataFrame:
        """Each alert's sums over its segments and interval; there are few distinct times in one."""
        timed = sums.withColumn("bucket", F.floor(F.col("r_time") / bucket_seconds)).withColumnRenamed("r_seg", "up_seg").withColumnRenamed("r_east", "east")
        joined = expanded.join(timed, [*keys, "east", "up_seg", "bucket"]).where("r_time between time1 and time2")
        return joined.select(*ACCIDENT_COLUMNS, (F.col("spd_sum") * sign).alias("spd_sum"), (F.col("reports") * sign).alias("reports"))

    both = during(traffic, ["xway"], 1).unionByName(during(own, ["vid", "xway"], -1))
    matched = both.groupBy(*ACCIDENT_COLUMNS).agg(F.sum("reports").alias("reports"), F.sum("spd_sum").alias("spd_sum"))
    out = alerts.join(matched, ACCIDENT_COLUMNS, "left")
    return out.select(
        *ACCIDENT_COLUMNS,
        F.coalesce(F.col("reports"), F.lit(0)).alias("reports"),
        F.try_divide("spd_sum", "reports").alias("mean_spd"),
    )


ACCIDENT_UPSTREAM_SLOWDOWN_SQL = (
    "WITH" + _STOP_SEQ_CTE
    + "SELECT a.time1, a.time2, a.vid, a.xway, a.seg, a.dir, a.pos, COUNT(r.spd) AS reports, AVG(r.spd) AS mean_spd"
    " FROM alerts a LEFT JOIN position_reports r ON r.xway = a.xway AND (r.dir = 0) = (a.dir = 0)"
    " AND r.vid <> a.vid AND r.spd IS NOT NULL AND r.time BETWEEN a.time1 AND a.time2"
    " AND ((a.dir = 0 AND r.seg BETWEEN a.seg - 2 AND a.seg) OR (a.dir <> 0 AND r.seg BETWEEN a.seg AND a.seg + 2))"
    " GROUP BY a.time1, a.time2, a.vid, a.xway, a.seg, a.dir, a.pos"
)


def accident_upstream_slowdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_reports(spark, tables_dir)
    return accident_upstream_slowdown(accident_alerts(reports), reports)
