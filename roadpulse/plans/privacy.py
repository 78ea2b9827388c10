"""Data protection: keep only reports that are evidence, and publish trips that single out no vehicle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import east
from roadpulse.plans.accidents import ACCIDENT_ALERTS_SQL, accident_alerts
from roadpulse.plans.fines import AVERAGE_SPEED_FINES_SQL, average_speed_fines
from roadpulse.plans.jobs import report_inputs
from roadpulse.plans.traffic import VEHICLE_TRIPS_SQL, vehicle_trips
from roadpulse.schemas import REPORT_COLUMNS, STOP_KEY
from roadpulse.session import run_dir
from roadpulse.sources.files import replace_table
from roadpulse.sources.tables import read_reports

_SPAN = 300


def evidence_reports(reports: DataFrame) -> DataFrame:
    """The reports that a fine or an accident alert rests on, repeats kept, with a flag for each kind of evidence.

    A fined session covers all reports of its zone between its ends. Sessions are laid out in spans of time, so
    that a report of an id which many devices share meets only the few sessions of its own span.
    """
    span = lambda time: F.floor(time / _SPAN)
    fined = average_speed_fines(reports).select("vid", "xway", east("dir").alias("east"), "time1", "time2")
    fined = fined.withColumn("span", F.explode(F.sequence(span(F.col("time1")), span(F.col("time2")))))
    alerted = accident_alerts(reports).select(*STOP_KEY, F.explode(F.sequence("time1", "time2", F.lit(30))).alias("time")).distinct()

    r, f, a = report_inputs(reports.select(*REPORT_COLUMNS)).alias("r"), fined.alias("f"), alerted.alias("a")
    same_session = (
        (F.col("r.vid") == F.col("f.vid")) & (F.col("r.xway") == F.col("f.xway")) & (east("r.dir") == F.col("f.east"))
        & (span(F.col("r.time")) == F.col("f.span")) & F.col("r.time").between(F.col("f.time1"), F.col("f.time2"))
        & F.col("r.seg").between(52, 56)
    )
    same_stop = F.col("r.spd") == 0
    for c in (*STOP_KEY, "time"):
        same_stop &= F.col(f"r.{c}") == F.col(f"a.{c}")
    flagged = r.join(f, same_session, "left").join(a, same_stop, "left").select(
        "r.*",
        F.coalesce(F.col("r.spd") > 90, F.lit(False)).alias("speed_evidence"),
        F.col("f.vid").isNotNull().alias("average_evidence"),
        F.col("a.vid").isNotNull().alias("accident_evidence"),
    )
    return flagged.where("speed_evidence OR average_evidence OR accident_evidence")


def keep_evidence_reports(spark: SparkSession, path: str) -> DataFrame:
    """Deletes from the stored table at ``path`` every report that is no evidence; returns what is left, with its flags."""
    replace_table(evidence_reports(spark.read.parquet(path)), path)
    return spark.read.parquet(path)


def keep_evidence_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    copy = f"{run_dir(spark, 'evidence')}/reports"
    read_reports(spark, tables_dir).write.parquet(copy)
    return keep_evidence_reports(spark, copy)


KEEP_EVIDENCE_REPORTS_SQL = (
    "WITH fined AS (" + AVERAGE_SPEED_FINES_SQL + "), alerts AS (" + ACCIDENT_ALERTS_SQL + """), judged AS (
  SELECT r.*, COALESCE(spd > 90, FALSE) AS speed_evidence,
    seg BETWEEN 52 AND 56 AND EXISTS (
      SELECT 1 FROM fined f WHERE f.vid = r.vid AND f.xway = r.xway AND (f.dir = 0) = (r.dir = 0) AND r.time BETWEEN f.time1 AND f.time2
    ) AS average_evidence,
    COALESCE(spd = 0, FALSE) AND EXISTS (
      SELECT 1 FROM alerts a WHERE a.vid = r.vid AND a.xway = r.xway AND a.dir = r.dir AND a.seg = r.seg AND a.pos = r.pos
      AND r.time - a.time1 IN (0, 30, 60, 90)
    ) AS accident_evidence
  FROM position_reports r
) SELECT * FROM judged WHERE speed_evidence OR average_evidence OR accident_evidence
"""
)

#: From fine to coarse: segments and seconds that a published cell spans. Each divides the next.
ROUNDS = ((1, 900), (10, 900), (50, 3600))


def anonymous_trips(trips: DataFrame, least: int = 5) -> DataFrame:
    """Trips counted by entry, exit and time, in the finest of ROUNDS whose cell holds ``least`` vehicles.

    A round looks only at trips that no finer one published; trips left after the last are withheld. Trips of a
    vehicle in one finest cell are summed first, so an id that many devices share is one row there.
    """

    def cell(number: int) -> dict:
        segments, seconds = ROUNDS[number]
        down = lambda c, step: (F.floor(F.col(c) / step) * step).cast("int")
        return {"from_seg": down("seg1", segments), "to_seg": down("seg2", segments), "slot": down("time1", seconds)}

    first = cell(0)
    rows = trips.groupBy(
        "vid", "xway", east("dir").alias("east"), first["from_seg"].alias("seg1"), first["to_seg"].alias("seg2"), first["slot"].alias("time1")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("time2").cast("long") - F.col("time1")).alias("seconds"))
    rows = rows.withColumn("round", F.lit(None).cast("int"))
    for number in range(len(ROUNDS)):
        together = Window.partitionBy(F.col("round").isNull(), "xway", "east", *cell(number).values())
        # The greatest dense rank of a cell is its number of distinct vehicles.
        ranked = rows.withColumn("rank", F.dense_rank().over(together.orderBy("vid")))
        enough = F.max("rank").over(together) >= least
        rows = ranked.withColumn("round", F.coalesce("round", F.when(enough, number + 1))).drop("rank")
    at_round = lambda c: F.coalesce(*(F.when(F.col("round") == k + 1, cell(k)[c]) for k in range(len(ROUNDS)))).alias(c)
    per_vehicle = rows.where("round IS NOT NULL").groupBy("round", "xway", "east", *map(at_round, first), "vid").agg(
        F.sum("n").alias("n"), F.sum("seconds").alias("seconds")
    )
    return per_vehicle.groupBy("round", "xway", "east", *first).agg(
        F.sum("n").alias("trips"), F.count(F.lit(1)).alias("vehicles"), (F.sum("seconds") / F.sum("n")).alias("mean_seconds")
    )


def publish_anonymous_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anonymous_trips(vehicle_trips(read_reports(spark, tables_dir)))


def _round_sql(number: int) -> str:
    segments, seconds = ROUNDS[number - 1]
    left = "t0" if number == 1 else f"t{number - 1}"
    down = lambda c, step: f"CAST(FLOOR({c} / {step}) * {step} AS INTEGER)"
    return f"""
c{number} AS (SELECT *, {down('seg1', segments)} AS from_seg, {down('seg2', segments)} AS to_seg, {down('time1', seconds)} AS slot FROM {left}),
p{number} AS (
  SELECT {number} AS round, xway, east, from_seg, to_seg, slot, COUNT(*) AS trips, COUNT(DISTINCT vid) AS vehicles,
         AVG(time2 - time1) AS mean_seconds
  FROM c{number} GROUP BY ALL HAVING COUNT(DISTINCT vid) >= 5
), t{number} AS (
  SELECT vid, xway, east, seg1, seg2, time1, time2 FROM c{number} ANTI JOIN p{number} USING (xway, east, from_seg, to_seg, slot)
)"""


PUBLISH_ANONYMOUS_TRIPS_SQL = (
    "WITH t0 AS (SELECT vid, xway, dir = 0 AS east, seg1, seg2, time1, time2 FROM (" + VEHICLE_TRIPS_SQL + ")),"
    + ",".join(_round_sql(k) for k in (1, 2, 3))
    + " FROM p1 UNION ALL FROM p2 UNION ALL FROM p3"
)
