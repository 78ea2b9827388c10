"""Incidents and jams: connected groups of alerts and of slow segment-minutes.

Both relations link members on the same highway and heading whose segments
differ by at most one and whose time spans touch. Members in one segment
whose spans chain together form an interval (an island), found exactly with
a running maximum over the members sorted by start; two islands in adjacent
segments are linked when their intervals touch. Connected components then
run over islands, not members, which keeps the graph and the number of
propagation rounds small.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import east
from roadpulse.operators.graph import connected_components
from roadpulse.plans.accidents import accident_alerts
from roadpulse.plans.traffic import segment_minute_stats
from roadpulse.session import shared_dir
from roadpulse.sources.tables import read_reports

GROUP = ["xway", "east"]


def _islands(members: DataFrame, start: str, end: str, slack: int) -> DataFrame:
    """Assigns each member its island: maximal chains in one (xway, east, seg) whose spans touch within ``slack``."""
    keys = GROUP + ["seg"]
    # Members that start together are in one island, so the window sorts one row for each start.
    starts = members.groupBy(*keys, start).agg(F.max(end).alias("last_end"))
    w = Window.partitionBy(*keys).orderBy(start)
    reach = F.max("last_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = starts.withColumn("new_island", F.when(reach.isNull() | (F.col(start) > reach + slack), 1).otherwise(0))
    numbered = flagged.withColumn(
        "island_no", F.sum("new_island").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return members.join(numbered.select(*keys, start, F.struct(*keys, "island_no").alias("island")), [*keys, start])


def _island_components(members: DataFrame, start: str, end: str, slack: int) -> DataFrame:
    """Members with ``component``: the connected group their island belongs to."""
    shared_dir(members.sparkSession)
    # Read many times below, and far smaller than the reports behind it.
    tagged = _islands(members, start, end, slack).checkpoint()
    islands = tagged.groupBy("island", *GROUP, "seg").agg(F.min(start).alias("lo"), F.max(end).alias("hi"))
    a = islands.select(*[F.col(c).alias(f"a_{c}") for c in islands.columns])
    b = islands.select(*[F.col(c).alias(f"b_{c}") for c in islands.columns])
    links = a.join(
        b,
        (F.col("a_xway") == F.col("b_xway"))
        & (F.col("a_east") == F.col("b_east"))
        & (F.col("b_seg").cast("int") == F.col("a_seg").cast("int") + 1)
        & (F.col("a_lo") <= F.col("b_hi") + slack)
        & (F.col("b_lo") <= F.col("a_hi") + slack),
    ).select(F.col("a_island").alias("src"), F.col("b_island").alias("dst"))
    comps = connected_components(islands.select(F.col("island").alias("id")), links)
    return tagged.join(comps.withColumnRenamed("id", "island"), "island")


def incident_clusters(alerts: DataFrame) -> DataFrame:
    """Groups alerts that touch in space (adjacent segments) and time (overlapping spans) into incidents."""
    members = alerts.withColumn("east", east("dir"))
    grouped = _island_components(members, "time1", "time2", 0)
    return grouped.groupBy("component").agg(
        F.first("xway").alias("xway"),
        F.first("east").alias("east"),
        F.min("time1").alias("first_time"),
        F.max("time2").alias("last_time"),
        F.min("seg").alias("min_seg"),
        F.max("seg").alias("max_seg"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("vid").alias("vehicles"),
    ).drop("component")


def incident_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_clusters(accident_alerts(read_reports(spark, tables_dir)))


def jam_extents(stats: DataFrame, threshold: float = 40) -> DataFrame:
    """Connected regions of slow segment-minutes (mean speed below ``threshold``), diagonals included."""
    slow = stats.where(F.col("mean_spd") < F.lit(float(threshold))).select("xway", "east", "seg", "minute")
    grouped = _island_components(slow.withColumn("minute_end", F.col("minute")), "minute", "minute_end", 1)
    return grouped.groupBy("component").agg(
        F.first("xway").alias("xway"),
        F.first("east").alias("east"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.min("seg").alias("min_seg"),
        F.max("seg").alias("max_seg"),
        F.count(F.lit(1)).alias("cells"),
    ).drop("component")


def jam_extents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jam_extents(segment_minute_stats(read_reports(spark, tables_dir)))


# Brute force: link every pair of members, close the links transitively, label by the smallest member.
INCIDENT_CLUSTERS_SQL = """
WITH RECURSIVE stops AS (SELECT vid, xway, dir, seg, pos, time FROM position_reports WHERE spd = 0),
seq AS (
  SELECT *, lead(time, 1) OVER w AS n1, lead(time, 2) OVER w AS n2, lead(time, 3) OVER w AS n3
  FROM stops WINDOW w AS (PARTITION BY vid, xway, dir, seg, pos ORDER BY time)
),
alerts AS (SELECT time AS time1, n3 AS time2, vid, xway, seg, dir, pos FROM seq
           WHERE n1 = time + 30 AND n2 = time + 60 AND n3 = time + 90),
nodes AS (SELECT ROW_NUMBER() OVER (ORDER BY vid, xway, dir, seg, pos, time1) AS id, * FROM alerts),
edges AS (SELECT a.id AS src, b.id AS dst FROM nodes a JOIN nodes b
          ON a.xway = b.xway AND (a.dir = 0) = (b.dir = 0) AND ABS(a.seg - b.seg) <= 1
         AND a.time1 <= b.time2 AND b.time1 <= a.time2),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS id, MIN(dst) AS c FROM reach GROUP BY src)
SELECT ANY_VALUE(n.xway) AS xway, ANY_VALUE(n.dir = 0) AS east, MIN(n.time1) AS first_time, MAX(n.time2) AS last_time,
       MIN(n.seg) AS min_seg, MAX(n.seg) AS max_seg, COUNT(*) AS alerts, COUNT(DISTINCT n.vid) AS vehicles
FROM nodes n JOIN comp c ON n.id = c.id GROUP BY c.c
"""

JAM_EXTENTS_SQL = """
WITH RECURSIVE cells AS (
  SELECT xway, dir = 0 AS east, seg, CAST(FLOOR(time / 60) AS INTEGER) AS minute
  FROM position_reports WHERE time >= 0 GROUP BY 1, 2, 3, 4 HAVING AVG(spd) < 40
),
nodes AS (SELECT ROW_NUMBER() OVER (ORDER BY xway, east, seg, minute) AS id, * FROM cells),
edges AS (SELECT a.id AS src, b.id AS dst FROM nodes a JOIN nodes b
          ON a.xway = b.xway AND a.east = b.east AND ABS(a.seg - b.seg) <= 1 AND ABS(a.minute - b.minute) <= 1),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS id, MIN(dst) AS c FROM reach GROUP BY src)
SELECT ANY_VALUE(n.xway) AS xway, ANY_VALUE(n.east) AS east, MIN(n.minute) AS first_minute,
       MAX(n.minute) AS last_minute, MIN(n.seg) AS min_seg, MAX(n.seg) AS max_seg, COUNT(*) AS cells
FROM nodes n JOIN comp c ON n.id = c.id GROUP BY c.c
"""
