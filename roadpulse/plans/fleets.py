"""Reports to fleet owners, by the fleet that a vehicle belonged to at the time."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import east
from roadpulse.plans.accidents import ACCIDENT_ALERTS_SQL, accident_alerts
from roadpulse.plans.fines import AVERAGE_SPEED_FINES_SQL, average_speed_fines, speed_fines
from roadpulse.plans.jobs import report_inputs
from roadpulse.plans.traffic import SEGMENT_MINUTE_STATS_SQL, VEHICLE_TRIPS_SQL, segment_minute_stats, vehicle_trips
from roadpulse.session import run_dir
from roadpulse.sources.tables import read_reports, read_table

MEASURES = ["reports", "distance", "speed_fines", "average_speed_fines", "accident_alerts"]


def memberships(registry: DataFrame) -> DataFrame:
    """Per vehicle and entry: fleet_id from ``since`` until before ``until``; of entries at one time, the greatest fleet."""
    entries = registry.groupBy("vid", F.col("valid_from").alias("since")).agg(F.max("fleet_id").alias("fleet_id"))
    return entries.withColumn("until", F.lead("since").over(Window.partitionBy("vid").orderBy("since")))


def with_fleet(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds the ``fleet_id`` that each row's ``vid`` belonged to at its ``time``; null where it had none."""
    f, m = facts.alias("f"), memberships(registry).alias("m")
    at_the_time = (F.col("f.time") >= F.col("m.since")) & (F.col("m.until").isNull() | (F.col("f.time") < F.col("m.until")))
    return f.join(m, (F.col("f.vid") == F.col("m.vid")) & at_the_time, "left").select("fleet_id", "f.*")


def fleet_report(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Per fleet: vehicles, reports, distance driven, fines and accident alerts; vehicles without a fleet share a null one.

    All measures are summed per vehicle and time first, so each of these meets its membership once. The few
    reports that fines and alerts can rest on are picked out in one read and kept for all three.
    """
    spark = reports.sparkSession
    folder = run_dir(spark, "fleets")
    report_inputs(reports).write.parquet(folder)
    notable = spark.read.parquet(folder)

    def measure(df: DataFrame, name: str, time: str, value=F.lit(1)) -> DataFrame:
        return df.select("vid", F.col(time).alias("time"), *[(value if m == name else F.lit(0)).cast("long").alias(m) for m in MEASURES])

    facts = (
        measure(reports, "reports", "time")
        .unionByName(measure(vehicle_trips(reports), "distance", "time1", F.col("distance")))
        .unionByName(measure(speed_fines(notable), "speed_fines", "time"))
        .unionByName(measure(average_speed_fines(notable), "average_speed_fines", "time1"))
        .unionByName(measure(accident_alerts(notable), "accident_alerts", "time1"))
        .groupBy("vid", "time")
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )
    per_vehicle = with_fleet(facts, registry).groupBy("fleet_id", "vid").agg(*[F.sum(c).alias(c) for c in MEASURES])
    return per_vehicle.groupBy("fleet_id").agg(F.count(F.lit(1)).alias("vehicles"), *[F.sum(c).alias(c) for c in MEASURES])


def fleet_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_report(read_reports(spark, tables_dir), read_table(spark, tables_dir, "vehicle_registry"))


FLEET_REPORT_SQL = (
    "WITH facts AS ("
    "SELECT vid, time, 1 AS r, 0 AS d, 0 AS s, 0 AS a, 0 AS c FROM position_reports"
    " UNION ALL SELECT vid, time1, 0, distance, 0, 0, 0 FROM (" + VEHICLE_TRIPS_SQL + ")"
    " UNION ALL SELECT vid, time, 0, 0, 1, 0, 0 FROM position_reports WHERE spd > 90"
    " UNION ALL SELECT vid, time1, 0, 0, 0, 1, 0 FROM (" + AVERAGE_SPEED_FINES_SQL + ")"
    " UNION ALL SELECT vid, time1, 0, 0, 0, 0, 1 FROM (" + ACCIDENT_ALERTS_SQL + ")"
    """), e AS (SELECT vid, valid_from, MAX(fleet_id) AS fleet_id FROM vehicle_registry GROUP BY ALL)
SELECT e.fleet_id, COUNT(DISTINCT CASE WHEN r = 1 THEN f.vid END) AS vehicles, SUM(r) AS reports, SUM(d) AS distance,
       SUM(s) AS speed_fines, SUM(a) AS average_speed_fines, SUM(c) AS accident_alerts
FROM facts f ASOF LEFT JOIN e ON f.vid = e.vid AND f.time >= e.valid_from
GROUP BY e.fleet_id HAVING SUM(r) > 0
"""
)


class Engine(NamedTuple):
    """Litres an hour at a speed in mph: idle + rolling * speed + drag * speed^3. The defaults suit a mid-size car."""

    idle: float = 1.0
    rolling: float = 0.03
    drag: float = 0.000014

    def hourly(self, speed: Column | float) -> Column | float:
        return self.idle + self.rolling * speed + self.drag * speed * speed * speed


LITRES = ["litres", "speeding_litres", "stop_litres", "jam_litres"]


def fleet_fuel_report(
    reports: DataFrame, registry: DataFrame, engine: Engine = Engine(), limit: float = 70, slow: float = 40, seconds: int = 30
) -> DataFrame:
    """Estimated fuel per fleet and vehicle, and how much of it speeding, stops and jams cause.

    Each report stands for ``seconds`` of driving at its speed; repeated reports count once, those without a
    speed not at all. Stops burn all that a standing vehicle does. Speeding burns what a distance driven above
    ``limit`` takes beyond the same distance at the limit. A jam is a segment's minute with a mean speed below
    ``slow``; it burns what a distance driven there takes beyond the same distance at ``slow``. Rows with a null
    ``vid`` hold the fleet's totals; vehicles without a fleet share a null ``fleet_id``.
    """
    cell = ["xway", "east", "seg", "minute"]
    driven = reports.where("spd IS NOT NULL AND time >= 0").select(
        "vid", "time", "xway", east("dir").alias("east"), "seg", "pos", F.floor(F.col("time") / 60).cast("int").alias("minute"), "spd"
    ).distinct()
    jams = segment_minute_stats(reports).where(F.col("mean_spd") < slow).select(*cell, F.lit(True).alias("jam"))
    speed, share = F.col("spd").cast("double"), seconds / 3600
    beyond = lambda pace: F.greatest(engine.hourly(speed) - speed * (engine.hourly(pace) / pace), F.lit(0.0)) * share
    none = F.lit(0.0)
    burnt = driven.join(jams, cell, "left").select(
        "vid", "time",
        (engine.hourly(speed) * share).alias("litres"),
        F.when(speed > limit, beyond(limit)).otherwise(none).alias("speeding_litres"),
        F.when(speed == 0, engine.idle * share).otherwise(none).alias("stop_litres"),
        F.when(F.col("jam") & (speed > 0) & (speed < slow), beyond(slow)).otherwise(none).alias("jam_litres"),
    )
    per_time = burnt.groupBy("vid", "time").agg(*[F.sum(c).alias(c) for c in LITRES])
    per_vehicle = with_fleet(per_time, registry).groupBy("fleet_id", "vid").agg(*[F.sum(c).alias(c) for c in LITRES])
    fleets = per_vehicle.groupBy("fleet_id").agg(*[F.sum(c).alias(c) for c in LITRES])
    return per_vehicle.unionByName(fleets.withColumn("vid", F.lit(None).cast("int")))


def fleet_fuel_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_fuel_report(read_reports(spark, tables_dir), read_table(spark, tables_dir, "vehicle_registry"))


FLEET_FUEL_REPORT_SQL = (
    "WITH jams AS (SELECT xway, east, seg, minute FROM (" + SEGMENT_MINUTE_STATS_SQL + """) WHERE mean_spd < 40),
driven AS (
  SELECT DISTINCT vid, time, xway, dir = 0 AS east, seg, pos, time // 60 AS minute, CAST(spd AS DOUBLE) AS v
  FROM position_reports WHERE spd IS NOT NULL AND time >= 0
), burnt AS (
  SELECT vid, time, v, (1 + 0.03e0 * v + 0.000014e0 * v * v * v) / 120 AS litres,
         EXISTS (SELECT 1 FROM jams j WHERE j.xway = d.xway AND j.east = d.east AND j.seg = d.seg AND j.minute = d.minute) AS jam
  FROM driven d
), caused AS (
  SELECT vid, time, litres,
    CASE WHEN v > 70 THEN GREATEST(litres - v / 70 * (1 + 0.03e0 * 70 + 0.000014e0 * 343000) / 120, 0) ELSE 0 END AS speeding_litres,
    CASE WHEN v = 0 THEN litres ELSE 0 END AS stop_litres,
    CASE WHEN jam AND v > 0 AND v < 40 THEN GREATEST(litres - v / 40 * (1 + 0.03e0 * 40 + 0.000014e0 * 64000) / 120, 0) ELSE 0 END AS jam_litres
  FROM burnt
), e AS (SELECT vid, valid_from, MAX(fleet_id) AS fleet_id FROM vehicle_registry GROUP BY ALL)
SELECT fleet_id, c.vid, SUM(litres) AS litres, SUM(speeding_litres) AS speeding_litres, SUM(stop_litres) AS stop_litres,
       SUM(jam_litres) AS jam_litres
FROM caused c ASOF LEFT JOIN e ON c.vid = e.vid AND c.time >= e.valid_from
GROUP BY GROUPING SETS ((fleet_id, c.vid), (fleet_id))
"""
)
