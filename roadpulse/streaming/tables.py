"""Keyed tables kept current from streams, safe to replay.

Handling a micro-batch again after a failure leaves the tables as they were.
"""

import zlib

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.schemas import ACCIDENT_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA
from roadpulse.sources.files import file_exists
from roadpulse.streaming.runner import run_batches

ALERT_KEY = ["vid", "xway", "dir", "seg", "pos", "time1"]
_ALERTS_DDL = "time1 int, time2 int, vid int, xway int, seg tinyint, dir tinyint, pos int, epoch string, hour int"
POSITION_ORDER = ["time", "pos", "seg", "dir", "xway", "spd", "lane"]
_VERSIONED = T.StructType([*REPORT_SCHEMA.fields, T.StructField("version", T.LongType())])


def _alerts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(_ALERTS_DDL).parquet(table_dir.rstrip("/"))
    except AnalysisException:  # nothing was written yet
        return None


def alerts_of_hours(spark: SparkSession, table_dir: str, hours: list[int]) -> DataFrame | None:
    """The table's alerts that start in some hours; other hours' files are not read."""
    table = _alerts(spark, table_dir)
    return None if table is None else table.where(F.col("hour").isin(hours))


def merge_alerts(spark: SparkSession, alerts: DataFrame, table_dir: str, checkpoint: str):
    """Inserts the stream's new alerts into a table keyed by (vid, xway, dir, seg, pos, time1).

    An alert already present is left unchanged, so a key is stored once however
    often it is offered, also when the feed is replayed from a new checkpoint
    with other batch boundaries. A batch that runs again replaces its own folder.
    The table is partitioned by the hour of time1, and a batch reads only its own
    hours of it, so the work for a batch does not grow with the table's age.
    """
    table = table_dir.rstrip("/")
    run = f"run{zlib.crc32(checkpoint.encode()):08x}"

    def handle(batch: DataFrame, epoch: int) -> None:
        hour = F.floor(F.col("time1") / 3600).cast("int")
        fresh = batch.select(*ACCIDENT_COLUMNS).dropDuplicates(ALERT_KEY).withColumn("hour", hour).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            hours = [r.hour for r in fresh.select("hour").distinct().collect()]  # a few for each batch
            existing = alerts_of_hours(spark, table, hours)
            added = fresh
            if existing is not None:
                added = fresh.join(existing.where(F.col("epoch") != f"{run}-{epoch}").select("hour", *ALERT_KEY), ["hour", *ALERT_KEY], "left_anti")
            added.write.mode("overwrite").partitionBy("hour").parquet(f"{table}/epoch={run}-{epoch}")
        finally:
            fresh.unpersist()

    return run_batches(alerts, handle, checkpoint)


def read_alert_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(_ALERTS_DDL).parquet(table_dir.rstrip("/")).select(*ACCIDENT_COLUMNS)


def latest_report_per_vehicle(reports: DataFrame) -> DataFrame:
    """Per vid, the latest report by (time, pos, seg, dir, xway, spd, lane), nulls lowest."""
    latest = reports.groupBy("vid").agg(F.max(F.struct(*POSITION_ORDER)).alias("r"))
    return latest.select(*[F.col("vid") if c == "vid" else F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS])


def _current_copy(spark: SparkSession, table_dir: str) -> tuple[int, int, DataFrame | None]:
    """The number (0 or 1), version and rows of the table's newest complete copy."""
    found = (1, 0, None)
    for copy in (0, 1):
        path = f"{table_dir.rstrip('/')}/copy{copy}"
        if file_exists(spark, f"{path}/_SUCCESS"):
            rows = spark.read.schema(_VERSIONED).parquet(path)
            version = rows.agg(F.max("version")).first()[0] or 0
            if found[2] is None or version > found[1]:
                found = (copy, version, rows.select(*REPORT_COLUMNS))
    return found


def upsert_latest_positions(spark: SparkSession, feed: DataFrame, table_dir: str, checkpoint: str):
    """Keeps each vehicle's latest report from the feed; late rows count but never replace a later report.

    The table holds one row per vehicle in two copies. A batch is merged with the newer copy and replaces the
    older one, so a stop in the middle leaves a complete copy, and merging a batch again changes nothing.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        copy, version, rows = _current_copy(spark, table_dir)
        merged = batch.select(*REPORT_COLUMNS) if rows is None else batch.select(*REPORT_COLUMNS).unionByName(rows)
        merged = latest_report_per_vehicle(merged).withColumn("version", F.lit(version + 1).cast("long"))
        merged.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/copy{1 - copy}")

    return run_batches(feed, handle, checkpoint)


def read_latest_positions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: one row per vehicle, its latest report."""
    rows = _current_copy(spark, table_dir)[2]
    return spark.createDataFrame([], REPORT_SCHEMA) if rows is None else rows
