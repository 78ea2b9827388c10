"""Single vehicles told apart among those that report under one shared id."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import progress
from roadpulse.operators.filters import with_heading
from roadpulse.operators.graph import connected_components
from roadpulse.session import dealt_out, run_dir
from roadpulse.sources.tables import read_reports


PLACE = ["vid", "xway", "east"]


def placed_reports(reports: DataFrame, cadence: int = 30) -> DataFrame:
    """Reports dealt out by vid, highway and ``block`` of time, so that none has to move again to meet its neighbours.

    A block is 30 times ``cadence`` long. Reports within ``cadence`` seconds of another block are copied there,
    with ``own`` false, so a vid that many devices share is spread over many tasks. ``at`` is the place along
    the heading, ``rest`` all that tells reports from one place apart.
    """
    time, length = F.col("time").cast("long"), 30 * cadence
    near = F.array_distinct(F.array(*[F.floor((time + shift) / length) for shift in (0, -cadence, cadence)]))
    # Speed, lane, direction and segment in one number; a missing one is 128.
    rest = sum((F.coalesce(F.col(c).cast("long"), F.lit(128)) + 128) * 512**i for i, c in enumerate(("spd", "lane", "dir", "seg")))
    moved = reports.select("vid", "xway", "time", "pos", "dir", rest.alias("rest"), F.explode(near).alias("block"))
    moved = dealt_out(moved, "vid", "xway", "block", of=reports)
    return with_heading(moved).select(*PLACE, "block", time.alias("time"), progress().alias("at"), "rest", (F.floor(time / length) == F.col("block")).alias("own"))


def with_neighbours(spots: DataFrame, cadence: int = 30, reach: int = 1341) -> DataFrame:
    """Adds to each spot where the report comes from (``came_from``) and goes to (``goes_to``), if that is certain.

    A report can follow another one of its vid ``cadence`` seconds earlier on the same highway and heading if it
    lies 0 to ``reach`` metres further on (1341 metres in 30 s are 100 mph). Two are linked if neither has
    another candidate. A spot is a place and time with its number ``n`` of distinct reports, from placed_reports.

    Times and places lie on one line, each second 2**34 metres after the one before, so the candidates of a
    report are a range of that line.
    """
    second = 2**34
    line = (F.col("time") - F.col("block") * 30 * cadence) * second + F.col("at") + 2**31
    order = Window.partitionBy(*PLACE, "block").orderBy("line")
    ahead, behind = order.rangeBetween(cadence * second, cadence * second + reach), order.rangeBetween(-cadence * second - reach, -cadence * second)
    counted = spots.withColumn("line", line).select(
        "*", F.sum("n").over(ahead).alias("n_ahead"), F.min("at").over(ahead).alias("next_at"),
        F.sum("n").over(behind).alias("n_behind"), F.min("at").over(behind).alias("last_at"),
    )
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*PLACE, "time", "at")])
    sure = lambda mine, theirs, at: F.when(known & (F.col(mine) == 1) & (F.col(theirs) == 1), F.col(at))
    both = counted.select("*", F.max("n_behind").over(ahead).alias("rivals"), F.max("n_ahead").over(behind).alias("choices"))
    return both.where(F.coalesce("own", F.lit(True))).select(
        *spots.columns, sure("n_ahead", "rivals", "next_at").alias("goes_to"), sure("n_behind", "choices", "last_at").alias("came_from")
    )


def _stretches(cadence: int):
    """A function that joins the linked reports of one block to stretches: first and last report and their number."""

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["time", "at"], ignore_index=True)
        here = pd.MultiIndex.from_arrays([rows["time"], rows["at"]])
        to = here.get_indexer(pd.MultiIndex.from_arrays([rows["time"] + cadence, rows["goes_to"]]))
        to[rows["goes_to"].isna()] = -1
        inner = to >= 0
        last, steps = np.where(inner, to, np.arange(len(rows))), inner.astype("int64")
        # Each pass doubles the steps looked ahead.
        while (last[last] != last).any():
            steps, last = steps + steps[last], last[last]
        first = np.ones(len(rows), bool)
        first[to[inner]] = False
        end = rows.iloc[last[first]].reset_index(drop=True)
        out = rows.loc[first, ["xway", "east", "time", "at", "came_from"]].reset_index(drop=True)
        return out.assign(time2=end["time"], at2=end["at"], goes_to=end["goes_to"], reports=steps[first] + 1)

    return joined


def shared_id_tracks(reports: DataFrame, vid: int = 0, cadence: int = 30, reach: int = 1341) -> DataFrame:
    """Chains the distinct reports of a shared id into tracks, where it is certain which one follows which.

    Returns a row for each maximal chain of linked reports: xway, east, time1, time2, pos1, pos2, reports. A
    report without a link is a track alone. Reports are joined to stretches within each block of time first,
    and only the stretches that lead into another block are then joined across blocks.
    """
    spark = reports.sparkSession
    folder = run_dir(spark, "tracks")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    distinct = placed_reports(reports.where(F.col("vid") == vid), cadence).distinct()
    spots = distinct.groupBy(*PLACE, "block", "time", "at", "own").agg(F.count("*").alias("n"))
    spots = kept(with_neighbours(spots, cadence, reach), "spots")
    is_alone = F.col("goes_to").isNull() & F.col("came_from").isNull()
    one = F.lit(1).cast("long")
    alone = spots.where(is_alone).withColumn("copy", F.explode(F.sequence(one, "n"))).select(
        "xway", "east", "time", "at", F.col("time").alias("time2"), F.col("at").alias("at2"), one.alias("reports")
    )
    stretches = kept(spots.where(~is_alone).groupBy("xway", "east", "block").applyInPandas(
        _stretches(cadence),
        "xway int, east boolean, time long, at long, came_from long, time2 long, at2 long, goes_to long, reports long",
    ), "stretches")
    whole = F.col("came_from").isNull() & F.col("goes_to").isNull()
    parts = stretches.where(~whole).withColumn("id", F.struct("time", "xway", "east", "at"))
    onward = parts.where(F.col("goes_to").isNotNull()).select(
        F.col("id").alias("src"), F.struct((F.col("time2") + cadence).alias("time"), "xway", "east", F.col("goes_to").alias("at")).alias("dst")
    )
    chains = parts.join(connected_components(parts.select("id"), onward), "id").groupBy("component").agg(
        F.max("time2").alias("time2"), F.max_by("at2", "time2").alias("at2"), F.sum("reports").alias("reports")
    )
    columns = ["xway", "east", "time", "at", "time2", "at2", "reports"]
    tracks = chains.select("component.*", "time2", "at2", "reports").select(columns).union(stretches.where(whole).select(columns)).union(alone)
    pos = lambda at: F.when(F.col("east"), F.col(at)).otherwise(-F.col(at)).cast("int")
    return tracks.select(
        "xway", "east", F.col("time").cast("int").alias("time1"), F.col("time2").cast("int").alias("time2"),
        pos("at").alias("pos1"), pos("at2").alias("pos2"), "reports",
    )


SHARED_ID_TRACKS_SQL = """
WITH RECURSIVE d AS (
  SELECT row_number() OVER () AS id, xway, dir = 0 AS east, time, pos, CASE WHEN dir = 0 THEN pos ELSE -pos END AS at
  FROM (SELECT DISTINCT time, vid, spd, xway, lane, dir, seg, pos FROM position_reports WHERE vid = 0)
),
able AS (
  SELECT r.id AS r, s.id AS s FROM d r JOIN d s
    ON s.xway = r.xway AND s.east = r.east AND s.time = r.time + 30 AND s.at - r.at BETWEEN 0 AND 1341
),
links AS (
  SELECT r, s FROM able WHERE r IN (SELECT r FROM able GROUP BY r HAVING COUNT(*) = 1)
                          AND s IN (SELECT s FROM able GROUP BY s HAVING COUNT(*) = 1)
),
chain AS (
  SELECT id AS first, id AS last, 1 AS reports FROM d WHERE id NOT IN (SELECT s FROM links)
  UNION ALL
  SELECT first, s, reports + 1 FROM chain JOIN links ON r = last
)
SELECT a.xway, a.east, a.time AS time1, b.time AS time2, a.pos AS pos1, b.pos AS pos2, CAST(c.reports AS BIGINT) AS reports
FROM chain c JOIN d a ON a.id = c.first JOIN d b ON b.id = c.last WHERE c.last NOT IN (SELECT r FROM links)
"""


def shared_id_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_id_tracks(read_reports(spark, tables_dir))


def segment_traffic_load(reports: DataFrame, segment: int = 5280, slot: int = 900, cadence: int = 30, reach: int = 1341) -> DataFrame:
    """Metres and seconds driven on every segment in every slot of time, eastbound and westbound side by side.

    A move leads from a report to the one that certainly follows it, at constant speed. It is cut at the borders
    of segments, and each piece counts for its own with its share of the time; a vehicle that stands counts where
    it is. The slot is that of the move's start. Returns xway, segment, slot and for both headings metres and seconds.
    """
    # Different reports from one place are rivals, however many they are.
    spots = placed_reports(reports, cadence).groupBy(*PLACE, "block", "time", "at", "own").agg(
        F.when(F.min("rest") == F.max("rest"), 1).otherwise(2).alias("n")
    )
    links = with_neighbours(spots, cadence, reach).where(F.col("goes_to").isNotNull())
    back = F.when(F.col("east"), 1).otherwise(-1)
    moves = links.select(
        "xway", "east", (F.floor(F.col("time") / slot) * slot).cast("int").alias("slot"),
        F.least(F.col("at") * back, F.col("goes_to") * back).alias("lo"), F.greatest(F.col("at") * back, F.col("goes_to") * back).alias("hi"),
    )
    number = lambda pos: F.floor(pos / segment)
    last = F.when(F.col("hi") > F.col("lo"), number(F.col("hi") - 1)).otherwise(number(F.col("lo")))
    pieces = moves.withColumn("segment", F.explode(F.sequence(number(F.col("lo")), last)))
    metres = F.least("hi", (F.col("segment") + 1) * segment) - F.greatest("lo", F.col("segment") * segment)
    pieces = pieces.withColumn("metres", metres).withColumn(
        "seconds", F.when(F.col("hi") > F.col("lo"), F.lit(float(cadence)) * F.col("metres") / (F.col("hi") - F.col("lo"))).otherwise(F.lit(float(cadence)))
    )
    total = lambda value, east, zero: F.sum(F.when(F.col("east") == east, F.col(value)).otherwise(zero)).alias(f"{'east' if east else 'west'}_{value}")
    return pieces.groupBy("xway", F.col("segment").cast("int").alias("segment"), "slot").agg(
        *[total(value, east, zero) for east in (True, False) for value, zero in (("metres", F.lit(0)), ("seconds", F.lit(0.0)))]
    )


SEGMENT_TRAFFIC_LOAD_SQL = """
WITH d AS (
  SELECT row_number() OVER () AS id, vid, xway, dir = 0 AS east, time, pos, CASE WHEN dir = 0 THEN pos ELSE -pos END AS at
  FROM (SELECT DISTINCT time, vid, spd, xway, lane, dir, seg, pos FROM position_reports)
),
able AS (
  SELECT r.id AS r, s.id AS s, r.xway, r.east, r.time, least(r.pos, s.pos) AS lo, greatest(r.pos, s.pos) AS hi FROM d r JOIN d s
    ON s.vid = r.vid AND s.xway = r.xway AND s.east = r.east AND s.time = r.time + 30 AND s.at - r.at BETWEEN 0 AND 1341
),
moves AS (
  SELECT * FROM able WHERE r IN (SELECT r FROM able GROUP BY r HAVING COUNT(*) = 1)
                       AND s IN (SELECT s FROM able GROUP BY s HAVING COUNT(*) = 1)
),
pieces AS (
  SELECT xway, east, CAST(900 * floor(time / 900) AS INTEGER) AS slot, lo, hi, n AS segment,
         least(hi, 5280 * (n + 1)) - greatest(lo, 5280 * n) AS metres
  FROM (SELECT *, unnest(range(CAST(floor(lo / 5280) AS BIGINT), CAST(floor(hi / 5280) AS BIGINT) + 1)) AS n FROM moves)
)
SELECT xway, CAST(segment AS INTEGER) AS segment, slot,
  CAST(COALESCE(SUM(metres) FILTER (WHERE east), 0) AS BIGINT) AS east_metres,
  COALESCE(SUM(CASE WHEN hi > lo THEN 30 * metres / (hi - lo) ELSE 30 END) FILTER (WHERE east), 0) AS east_seconds,
  CAST(COALESCE(SUM(metres) FILTER (WHERE NOT east), 0) AS BIGINT) AS west_metres,
  COALESCE(SUM(CASE WHEN hi > lo THEN 30 * metres / (hi - lo) ELSE 30 END) FILTER (WHERE NOT east), 0) AS west_seconds
FROM pieces WHERE metres > 0 OR hi = lo GROUP BY xway, segment, slot
"""


def segment_traffic_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_traffic_load(read_reports(spark, tables_dir))
