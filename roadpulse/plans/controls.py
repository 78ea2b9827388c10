"""Where to build average-speed controls so that together they catch the most vehicles."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.columns import east
from roadpulse.plans.fines import average_speed_fines_all_zones
from roadpulse.session import shared_dir
from roadpulse.sources.tables import read_reports


def place_speed_controls(fines: DataFrame, most: int = 10) -> DataFrame:
    """Chooses up to ``most`` sites one by one, each catching the most vehicles that no chosen site catches yet.

    ``fines`` has a row for each fine with its site: xway, dir and zone_lo. Ties go to the smaller xway, then
    east, then the smaller zone_lo. Vehicles that the same sites catch are counted together once. Each choice
    is then one aggregation over these counts, and only the chosen site comes to the driver.
    """
    shared_dir(fines.sparkSession)
    site = F.struct("xway", (~east("dir")).alias("west"), "zone_lo")
    caught = fines.groupBy("vid").agg(F.sort_array(F.collect_set(site)).alias("sites"))
    caught = caught.groupBy("sites").agg(F.count(F.lit(1)).alias("vehicles")).checkpoint()
    chosen = []
    for _ in range(most):
        is_site = lambda s, c: (s["xway"] == c.xway) & (s["west"] == c.west) & (s["zone_lo"] == c.zone_lo)
        covered = F.exists("sites", lambda s: reduce(lambda found, c: found | is_site(s, c), chosen, F.lit(False)))
        fresh = F.when(covered, 0).otherwise(F.col("vehicles"))
        counts = caught.select(F.explode("sites").alias("site"), fresh.alias("fresh"), "vehicles").groupBy("site").agg(
            F.sum("fresh").alias("new_vehicles"), F.sum("vehicles").alias("vehicles")
        )
        best = counts.where("new_vehicles > 0").orderBy(F.desc("new_vehicles"), "site").select("site.*", "new_vehicles", "vehicles").first()
        if best is None:
            break
        chosen.append(best)
    rows = [(k, c.xway, not c.west, c.zone_lo, c.new_vehicles, c.vehicles) for k, c in enumerate(chosen, 1)]
    return fines.sparkSession.createDataFrame(rows, "rank int, xway int, east boolean, zone_lo tinyint, new_vehicles bigint, vehicles bigint")


def place_speed_controls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return place_speed_controls(average_speed_fines_all_zones(read_reports(spark, tables_dir)))
