"""Congestion charges: what a slow segment costs, notified to each vehicle that enters it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import east
from roadpulse.session import dealt_out
from roadpulse.sources.tables import read_reports

SEGMENT = ["xway", "east", "seg"]


def segment_charges(reports: DataFrame, minutes: int = 5, free_speed: float = 40) -> DataFrame:
    """Per segment and minute with a charge: vehicles, mean speed (lav) and charge from the ``minutes`` before it.

    Reports are summed per vehicle and minute. A vehicle counts once in each minute that follows one of its own,
    so a minute with reports adds it only where the vehicle's minute before does not reach.
    """
    rows = reports.where(F.col("time") >= 0).select("xway", east("dir").alias("east"), "seg", "vid", "time", "spd")
    per_vehicle = dealt_out(rows, "vid", *SEGMENT, of=reports).groupBy(*SEGMENT, "vid", F.floor(F.col("time") / 60).cast("int").alias("m")).agg(
        F.sum("spd").alias("spd_sum"), F.count("spd").alias("spd_n")
    )
    before = F.lag("m").over(Window.partitionBy("vid", *SEGMENT).orderBy("m"))
    ahead = F.explode(F.sequence(F.col("m") + 1, F.col("m") + minutes)).alias("minute")
    is_new = F.col("vid").isNotNull() & (F.col("before").isNull() | (F.col("minute") > F.col("before") + minutes))
    recent = per_vehicle.withColumn("before", before).select("*", ahead).groupBy(*SEGMENT, "minute").agg(
        F.count_if(is_new).alias("vehicles"), F.try_divide(F.sum("spd_sum"), F.sum("spd_n")).alias("lav")
    )
    return recent.where(F.col("lav") < free_speed).withColumn("charge", F.col("vehicles") * (F.lit(float(free_speed)) - F.col("lav")))


def segment_toll_notices(reports: DataFrame, gap: int = 30) -> DataFrame:
    """One notice per entry into a charged segment: no report of the vehicle there in the ``gap`` seconds before."""
    times = reports.where(F.col("time") >= 0).select("time", "vid", "xway", east("dir").alias("east"), "seg")
    times = dealt_out(times, "vid", *SEGMENT, of=reports).distinct()
    last = F.lag("time").over(Window.partitionBy("vid", *SEGMENT).orderBy("time"))
    entries = times.withColumn("last", last).where(F.col("last").isNull() | (F.col("time") - F.col("last") > gap))
    entries = entries.withColumn("minute", F.floor(F.col("time") / 60).cast("int"))
    noticed = entries.join(segment_charges(reports), [*SEGMENT, "minute"])
    return noticed.select("time", "vid", *SEGMENT, "vehicles", "lav", "charge")


def segment_toll_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_toll_notices(read_reports(spark, tables_dir))


SEGMENT_TOLL_NOTICES_SQL = """
WITH r AS (SELECT *, dir = 0 AS east, time // 60 AS minute FROM position_reports WHERE time >= 0),
e AS (
  SELECT DISTINCT time, vid, xway, east, seg, minute FROM r
  WHERE NOT EXISTS (SELECT 1 FROM r p WHERE p.vid = r.vid AND p.xway = r.xway AND p.east = r.east AND p.seg = r.seg
                    AND p.time BETWEEN r.time - 30 AND r.time - 1)
), wanted AS (SELECT DISTINCT xway, east, seg, minute FROM e),
c AS (
  SELECT w.xway, w.east, w.seg, w.minute, COUNT(DISTINCT r.vid) AS vehicles, AVG(r.spd) AS lav
  FROM wanted w JOIN r ON r.xway = w.xway AND r.east = w.east AND r.seg = w.seg
   AND r.minute BETWEEN w.minute - 5 AND w.minute - 1
  GROUP BY ALL
)
SELECT e.time, e.vid, e.xway, e.east, e.seg, c.vehicles, c.lav, c.vehicles * (40 - c.lav) AS charge
FROM e JOIN c ON e.xway = c.xway AND e.east = c.east AND e.seg = c.seg AND e.minute = c.minute WHERE c.lav < 40
"""
