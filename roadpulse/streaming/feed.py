"""The landed feed as a stream: the lateness gate, on-time rows, and draining a finished feed.

Spark's built-in late-row filter compares a row's window (not its own time)
with the previous micro-batch's watermark, which is not the per-arrival rule.
So a gate stream applies the rule exactly and splits the feed:

* each micro-batch holds one or more whole arrivals (files), in landing order;
* per arrival it computes rows and largest time (a tiny aggregate), and the
  arrival's watermark W - D, W being the largest time of the batch's earlier
  arrivals and of all earlier batches; a file that lands after the rest of its
  arrival was handled thus counts as arriving later, and its late rows are
  counted rather than lost downstream;
* rows join their arrival's watermark and are written to ``ontime/``, ``late/`` and the per-arrival ``marks/``, one folder
  per epoch. An epoch whose marks exist is complete and is skipped on replay,
  so every row is written once.

The report streams read ``ontime/`` with a watermark delay of D + 1 seconds.
Rows of earlier batches come from earlier arrivals, so no on-time row is ever
older than the downstream late-row threshold, and a window emitted once the
watermark passes it can receive no further on-time row.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.schemas import FEED_SCHEMA, REPORT_COLUMNS
from roadpulse.sources.files import file_exists
from roadpulse.streaming.operators import with_event_time, with_watermark
from roadpulse.streaming.runner import run_batches

# Report time and arrival of the drain marker. The largest INT lifts the watermark to every real report;
# the marker is known by its null xway, which no report has, and removed before any report is computed.
DRAIN_TIME = 2147483647
DRAIN_ARRIVAL = 4102444800

MARKS_DDL = "arrived_at timestamp, rows bigint, max_time int, watermark int, late_rows bigint"


def read_feed(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream: arrived_at plus the eight report columns."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def watermark_delay(lateness_seconds: int) -> str:
    """Spark watermark delay for lateness D: whole-second times make ``time < W - D`` equal ``ts <= W - D - 1``."""
    return f"{int(lateness_seconds) + 1} seconds"


def tag_arrivals(batch: DataFrame, before: int | None, lateness_seconds: int = 1) -> tuple[DataFrame, DataFrame]:
    """Tags each row of ``batch`` with ``late`` by the per-arrival rule; returns (tagged, marks).

    ``before`` is the largest time of all rows handled by earlier batches;
    ``marks`` gets one row per arrival of this batch.
    """
    current = batch.groupBy("arrived_at").agg(F.count(F.lit(1)).alias("rows"), F.max("time").alias("max_time"))
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    highest = F.greatest(F.max("max_time").over(earlier), F.lit(before).cast("int"))
    marks = current.withColumn("watermark", (highest.cast("long") - lateness_seconds).cast("int"))
    tagged = batch.join(marks.select("arrived_at", "watermark"), "arrived_at").withColumn(
        "late", F.coalesce(F.col("time") < F.col("watermark"), F.lit(False))
    )
    return tagged, marks


def gate_feed(
    spark: SparkSession,
    landing_dir: str,
    gate_dir: str,
    lateness_seconds: int = 1,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Splits all landed feed files into on-time rows, late rows and per-arrival marks, then stops.

    The gate's progress lies in ``gate_dir`` beside its output, so that neither is ever used without the other.
    """
    gate = gate_dir.rstrip("/")

    def handle(batch: DataFrame, epoch: int) -> None:
        if file_exists(spark, f"{gate}/marks/epoch={epoch}/_SUCCESS"):
            return
        before = None
        if file_exists(spark, f"{gate}/marks"):
            marks = spark.read.schema(MARKS_DDL + ", epoch int").parquet(f"{gate}/marks")
            before = marks.where(F.col("epoch") < epoch).agg(F.max("max_time")).first()[0]
        tagged, marks = tag_arrivals(batch, before, lateness_seconds)
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            cols = ["arrived_at", *REPORT_COLUMNS]
            tagged.where(~F.col("late")).select(*cols).write.mode("overwrite").parquet(f"{gate}/ontime/epoch={epoch}")
            tagged.where(F.col("late")).select(*cols).write.mode("overwrite").parquet(f"{gate}/late/epoch={epoch}")
            late_counts = tagged.groupBy("arrived_at").agg(F.count_if(F.col("late")).alias("late_rows"))
            marks.join(late_counts, "arrived_at").write.mode("overwrite").parquet(f"{gate}/marks/epoch={epoch}")
        finally:
            tagged.unpersist()

    return run_batches(read_feed(spark, landing_dir, files_per_trigger), handle, f"{gate}/progress")


def read_on_time(spark: SparkSession, gate_dir: str, lateness_seconds: int = 1) -> DataFrame:
    """The gate's on-time rows as a stream with event time ``ts`` and its watermark."""
    rows = spark.readStream.schema(FEED_SCHEMA).parquet(f"{gate_dir.rstrip('/')}/ontime/epoch=*")
    return with_watermark(with_event_time(rows), watermark_delay(lateness_seconds))


def read_late(spark: SparkSession, gate_dir: str) -> DataFrame:
    """The gate's side output: late feed rows, unchanged."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{gate_dir.rstrip('/')}/late/epoch=*")


def read_marks(spark: SparkSession, gate_dir: str) -> DataFrame:
    """Per arrival: rows, largest time, watermark (null for the first arrival) and late rows."""
    marks = spark.read.schema(MARKS_DDL).parquet(f"{gate_dir.rstrip('/')}/marks/epoch=*")
    marks = marks.where(F.col("arrived_at") != F.timestamp_seconds(F.lit(DRAIN_ARRIVAL)))
    # Files of one arrival that landed between two runs left a mark in each.
    return marks.groupBy("arrived_at").agg(
        F.sum("rows").alias("rows"), F.max("max_time").alias("max_time"), F.min("watermark").alias("watermark"),
        F.sum("late_rows").alias("late_rows"),
    )


def above_watermark(cond: Column) -> Column:
    """Wraps a filter so Catalyst keeps it above the event-time watermark.

    A predicate that does not mention the event-time column is pushed below
    the watermark, which would then only see the filtered rows (drain markers
    included). Adding ``OR ts IS NULL``, never true for a report, pins it.
    """
    return cond | F.col("ts").isNull()


def reports_only(rows: DataFrame) -> DataFrame:
    """On-time rows without the drain marker."""
    return rows.where(above_watermark(F.col("xway").isNotNull()))


def drain(spark: SparkSession, landing_dir: str) -> None:
    """Lands a marker row after a finished feed so that every open window closes.

    The marker carries no speed and no highway, so it produces no
    output. Only drain a feed that has ended: later rows would be late.
    """
    row = [(None, DRAIN_TIME, 0, None, None, None, 0, -1, 0)]
    marker = spark.createDataFrame(row, FEED_SCHEMA).withColumn("arrived_at", F.timestamp_seconds(F.lit(DRAIN_ARRIVAL)))
    marker.coalesce(1).write.mode("append").parquet(landing_dir)
