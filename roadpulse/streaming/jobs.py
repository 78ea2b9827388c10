"""The whole job on the live feed: three appended reports with their own restart state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.streaming import reports as sr
from roadpulse.streaming.feed import gate_feed, read_feed, read_marks, read_on_time
from roadpulse.streaming.runner import STATE_DDL, run_available, state_sizes


def run_reports_stream(spark: SparkSession, landing_dir: str, work_dir: str, lateness_seconds: int = 1, fmt: str = "parquet") -> DataFrame:
    """Runs the gate and the three report streams over everything landed so far.

    Outputs go to ``work_dir/speedfines``, ``avgspeedfines`` and ``accidents``
    (appended, as Parquet or headerless ``csv``), each with its own checkpoint, so a later call resumes
    where this one stopped and every row is written once. After a drain every
    session and run is closed. Returns (report, rows) for the outputs.
    The size of the streams' state after each batch goes to ``work_dir/state``.
    """
    base = work_dir.rstrip("/")
    gate_feed(spark, landing_dir, f"{base}/gate", lateness_seconds)
    streams = {
        "speedfines": sr.speed_fines_stream(read_feed(spark, landing_dir)),
        "avgspeedfines": sr.average_speed_fines_stream(read_on_time(spark, f"{base}/gate", lateness_seconds)),
        "accidents": sr.accident_alerts_stream(read_on_time(spark, f"{base}/gate", lateness_seconds)),
    }
    counts, sizes = [], []
    for name, stream in streams.items():
        query = run_available(stream, f"{base}/{name}", f"{base}/checkpoints/{name}", fmt)
        sizes += [(name, *size) for size in state_sizes(query)]
        written = spark.read.text if fmt == "csv" else spark.read.parquet
        counts.append((name, written(f"{base}/{name}").count()))
    spark.createDataFrame(sizes, f"report string, {STATE_DDL}").coalesce(1).write.mode("append").parquet(f"{base}/state")
    return spark.createDataFrame(counts, "report string, rows bigint")


def read_state_sizes(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows and bytes that each stateful step of the report streams held after each batch, to size state stores."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/state")


def late_rows_dropped(spark: SparkSession, work_dir: str) -> int:
    """Late feed rows the gate has dropped so far."""
    return int(read_marks(spark, f"{work_dir.rstrip('/')}/gate").agg(F.sum("late_rows")).first()[0] or 0)
