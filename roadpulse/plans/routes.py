"""Navigation: driving times between the segments of a highway, from the traffic's speed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import METRES_PER_SECOND_TO_MPH, east
from roadpulse.sources.tables import read_reports

SEGMENT_METRES = 5280


def route_travel_times(reports: DataFrame, slot_seconds: int = 900) -> DataFrame:
    """Seconds from any segment to any later one in the travel direction, per highway, heading and time slot.

    A route exists if all of its segments have a mean speed above zero. Reports are first reduced to one row
    per segment and slot, so all that follows depends on the road's length, not on the traffic.
    """
    rows = reports.where((F.col("time") >= 0) & F.col("spd").isNotNull())
    road = ["xway", "east", "slot"]
    slot = (F.floor(F.col("time") / slot_seconds) * slot_seconds).cast("int")
    speeds = rows.groupBy("xway", east("dir").alias("east"), slot.alias("slot"), "seg").agg(F.avg("spd").alias("speed"))
    passing = speeds.where(F.col("speed") > 0).withColumn(
        "seconds", F.lit(SEGMENT_METRES * METRES_PER_SECOND_TO_MPH) / F.col("speed")
    )
    # Neighbouring segments share a stretch; running sums then give the time between any two of its segments.
    along = Window.partitionBy(*road).orderBy("seg")
    passing = passing.select(
        *road, "seg", "seconds", (F.col("seg") - F.row_number().over(along)).alias("stretch"), F.sum("seconds").over(along).alias("until")
    )
    low = passing.select(*road, "stretch", F.col("seg").alias("low"), (F.col("until") - F.col("seconds")).alias("before"))
    high = passing.select(*road, "stretch", F.col("seg").alias("high"), "until")
    routes = low.join(high, [*road, "stretch"]).where(F.col("low") <= F.col("high"))
    return routes.select(
        *road,
        F.when(F.col("east"), F.col("low")).otherwise(F.col("high")).alias("seg1"),
        F.when(F.col("east"), F.col("high")).otherwise(F.col("low")).alias("seg2"),
        (F.col("until") - F.col("before")).alias("seconds"),
    )


def route_travel_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_travel_times(read_reports(spark, tables_dir))


ROUTE_TRAVEL_TIMES_SQL = """
WITH s AS (
  SELECT xway, dir = 0 AS east, CAST(900 * (time // 900) AS INTEGER) AS slot, seg, AVG(spd) AS speed
  FROM position_reports WHERE time >= 0 AND spd IS NOT NULL GROUP BY ALL HAVING AVG(spd) > 0
)
SELECT a.xway, a.east, a.slot, a.seg AS seg1, b.seg AS seg2, SUM(5280 * 2.23694e0 / m.speed) AS seconds
FROM s a JOIN s b ON a.xway = b.xway AND a.east = b.east AND a.slot = b.slot
     AND CASE WHEN a.east THEN a.seg <= b.seg ELSE a.seg >= b.seg END
JOIN s m ON m.xway = a.xway AND m.east = a.east AND m.slot = a.slot
     AND m.seg BETWEEN least(a.seg, b.seg) AND greatest(a.seg, b.seg)
GROUP BY a.xway, a.east, a.slot, a.seg, b.seg HAVING COUNT(*) = abs(a.seg - b.seg) + 1
"""
