"""The lateness rule evaluated over a recorded feed table, per arrival.

Used to report on a feed after the fact and to check the streams: the rows
it calls late are exactly those the streaming tagger drops.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.sources.tables import read_feed


def arrival_watermarks(feed: DataFrame, lateness_seconds: int = 1) -> DataFrame:
    """Per arrival: rows, largest time, and watermark = (largest time of earlier arrivals) - D.

    The window runs over one row per arrival (one per landing, not per
    report), so its single ordered partition stays small.
    """
    per_arrival = feed.groupBy("arrived_at").agg(F.count(F.lit(1)).alias("rows"), F.max("time").alias("max_time"))
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    return per_arrival.withColumn("watermark", (F.max("max_time").over(earlier) - lateness_seconds).cast("int"))


def late_feed_rows(feed: DataFrame, lateness_seconds: int = 1) -> DataFrame:
    """Feed rows whose time is below their arrival's watermark, repeats kept."""
    marks = arrival_watermarks(feed, lateness_seconds).select("arrived_at", "watermark")
    joined = feed.join(marks, "arrived_at")
    return joined.where(F.col("time") < F.col("watermark")).select(*feed.columns)


def feed_lateness_stats(feed: DataFrame, lateness_seconds: int = 1) -> DataFrame:
    """Per arrival: size, largest time, watermark (null for the first) and late rows."""
    marks = arrival_watermarks(feed, lateness_seconds)
    late = (
        feed.join(marks.select("arrived_at", "watermark"), "arrived_at")
        .groupBy("arrived_at")
        .agg(F.count_if(F.col("time") < F.col("watermark")).alias("late_rows"))
    )
    return marks.join(late, "arrived_at").select("arrived_at", "rows", "max_time", "watermark", "late_rows")


_ARRIVALS_CTE = """
a AS (SELECT arrived_at, COUNT(*) AS rows, MAX(time) AS max_time FROM report_feed GROUP BY arrived_at),
w AS (SELECT *, CAST(MAX(max_time) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1
                     AS INTEGER) AS watermark FROM a)
"""

FEED_LATENESS_STATS_SQL = (
    "WITH" + _ARRIVALS_CTE
    + "SELECT w.arrived_at, w.rows, w.max_time, w.watermark,"
    " COUNT(*) FILTER (WHERE f.time < w.watermark) AS late_rows"
    " FROM w JOIN report_feed f ON f.arrived_at = w.arrived_at GROUP BY ALL"
)

LATE_REPORTS_SQL = (
    "WITH" + _ARRIVALS_CTE
    + "SELECT f.arrived_at, f.time, f.vid, f.spd, f.xway, f.lane, f.dir, f.seg, f.pos"
    " FROM report_feed f JOIN w ON f.arrived_at = w.arrived_at WHERE f.time < w.watermark"
)

# The feed without late rows, under the name of the typed table, for reusing batch SQL.
ON_TIME_FEED_AS_REPORTS_CTE = (
    "WITH" + _ARRIVALS_CTE
    + ", position_reports AS (SELECT f.time, f.vid, f.spd, f.xway, f.lane, f.dir, f.seg, f.pos"
    " FROM report_feed f JOIN w ON f.arrived_at = w.arrived_at"
    " WHERE w.watermark IS NULL OR f.time >= w.watermark)"
)


def on_feed(sql: str, cte: str = ON_TIME_FEED_AS_REPORTS_CTE) -> str:
    """Rewrites a query over ``position_reports`` to run over the on-time feed rows."""
    body = sql.strip()
    if body.upper().startswith("WITH"):
        return cte + ", " + body[4:]
    return cte + " " + body


def feed_lateness_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_lateness_stats(read_feed(spark, tables_dir))
