"""Vehicles whose driving departs from the traffic around them.

Per vehicle three features are compared with everyone else:

* speed deviation: mean of (reported speed - mean speed of the other vehicles in
  its segment and minute), so a vehicle is judged against the traffic it drove in;
* stopped share: fraction of its reports with speed 0;
* heading changes: consecutive unambiguous reports (30 s apart) whose
  heading differs, per report; dirty direction codes all mean westbound.

Each feature becomes a z-score against all vehicles (means and standard
deviations come from one aggregate row, not a join), and a vehicle is abnormal when
its largest absolute z-score exceeds ``z_limit``. The segment-minute means
join on an equi-key; their count is bounded by segments times minutes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import east
from roadpulse.plans.traffic import unambiguous_reports
from roadpulse.session import shared_dir
from roadpulse.sources.tables import read_reports

CELL = ["xway", "east", "seg", "minute"]
FEATURES = ["speed_deviation", "stopped_share", "heading_changes"]


def driving_features(reports: DataFrame) -> DataFrame:
    """Per vehicle: reports and the three driving features."""
    timed = reports.where(F.col("time") >= 0).withColumn("east", east("dir")).withColumn(
        "minute", F.floor(F.col("time") / 60).cast("int")
    )
    own = timed.where(F.col("spd").isNotNull()).groupBy("vid", *CELL).agg(F.sum("spd").alias("own_spd"), F.count("spd").alias("own_n"))
    cells = own.groupBy(*CELL).agg(F.sum("own_spd").alias("cell_spd"), F.sum("own_n").alias("cell_n"))
    # A vehicle alone in its segment and minute has no traffic to differ from.
    others = (F.col("cell_spd") - F.col("own_spd")) / (F.col("cell_n") - F.col("own_n"))
    apart = own.join(cells, CELL).where("cell_n > own_n").withColumn("apart", F.col("own_spd") - F.col("own_n") * others)
    deviation = apart.groupBy("vid").agg((F.sum("apart") / F.sum("own_n")).alias("speed_deviation"))
    counts = timed.groupBy("vid").agg(
        F.count(F.lit(1)).alias("reports"),
        (F.count_if(F.col("spd") == 0) / F.count(F.lit(1))).alias("stopped_share"),
    )
    w = Window.partitionBy("vid", "xway").orderBy("time")
    steps = unambiguous_reports(reports).select(
        "vid",
        ((F.col("time").cast("long") - F.lag("time").over(w).cast("long")) == 30).alias("adjacent"),
        (east("dir") != F.lag(east("dir")).over(w)).alias("turned"),
    )
    turns = steps.groupBy("vid").agg(F.count_if(F.col("adjacent") & F.col("turned")).alias("turns"))
    features = counts.join(deviation, "vid", "left").join(turns, "vid", "left")
    return features.select(
        "vid",
        "reports",
        F.coalesce("speed_deviation", F.lit(0.0)).alias("speed_deviation"),
        "stopped_share",
        (F.coalesce("turns", F.lit(0)) / F.col("reports")).alias("heading_changes"),
    )


def abnormal_driving_vehicles(reports: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """All vehicles with their features, z-scores, ``score`` (largest |z|) and ``abnormal`` flag."""
    shared_dir(reports.sparkSession)
    features = driving_features(reports).checkpoint()  # a row for each vehicle, computed once
    # One aggregate row holds every feature's mean and spread; it is a bounded
    # single row, read once, so the per-vehicle rows are never joined to it.
    moments = features.agg(
        *[F.avg(n).alias(f"{n}_mean") for n in FEATURES], *[F.stddev_pop(n).alias(f"{n}_std") for n in FEATURES]
    ).first()
    zs = []
    for name in FEATURES:
        mean, std = moments[f"{name}_mean"], moments[f"{name}_std"]
        z = (F.col(name) - F.lit(mean)) / F.lit(std) if std else F.lit(0.0)
        zs.append(z.alias(f"{name}_z"))
    scored = features.select("*", *zs)
    score = F.greatest(*[F.abs(F.col(f"{n}_z")) for n in FEATURES])
    return scored.withColumn("score", score).withColumn("abnormal", F.col("score") > F.lit(z_limit))


def abnormal_driving_vehicles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abnormal_driving_vehicles(read_reports(spark, tables_dir))
