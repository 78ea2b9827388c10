"""The whole live job from text to text: raw report files are read as they land, and three CSV reports grow."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.plans.jobs import REPORT_NAMES, read_report
from roadpulse.schemas import REPORT_COLUMNS
from roadpulse.sources.files import file_exists, write_csv_file
from roadpulse.sources.ingest import parse_report_lines
from roadpulse.sources.text import decoded_path
from roadpulse.streaming.feed import drain
from roadpulse.streaming.jobs import run_reports_stream
from roadpulse.streaming.runner import run_batches


def ingest_feed(spark: SparkSession, text_glob: str, feed_dir: str, quarantine_dir: str, checkpoint: str, arrived_at: Column):
    """Parses newly landed text files into typed feed rows and a quarantine.

    Lines are judged one by one, so a rejected line leaves its file's other lines alone. It is kept with its
    file, its reason and the first bad field. Files are split over tasks, whatever their size. A batch that
    runs again after a stop replaces its own folders.
    """
    files = spark.readStream.format("text").option("lineSep", "\n").load(text_glob)
    lines = files.select(decoded_path(F.col("_metadata.file_path")).alias("drop_file"), arrived_at.alias("arrived_at"), F.col("value").alias("line"))

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = parse_report_lines(batch)
        rejected = parsed.where(F.col("reason").isNotNull()).select("arrived_at", "drop_file", "line", "reason", "field")
        rejected.write.mode("overwrite").parquet(f"{quarantine_dir}/epoch={epoch}")
        accepted = parsed.where(F.col("reason").isNull()).select("arrived_at", *REPORT_COLUMNS)
        accepted.write.mode("overwrite").parquet(f"{feed_dir}/epoch={epoch}")

    return run_batches(lines, handle, checkpoint)


def run_reports_text_stream(
    spark: SparkSession, text_glob: str, work_dir: str, arrived_at: Column | None = None, ended: bool = False, lateness_seconds: int = 1
) -> DataFrame:
    """Reads all report files that landed since the last call, and appends to the three CSV reports.

    ``arrived_at`` says when a file arrived, by default its time of change; files of one arrival count as landed
    together. Speed fines take every accepted report. Reports whose time is more than ``lateness_seconds`` below
    the largest time of earlier arrivals are late; the other two reports drop and count them. Every stage keeps
    its progress in ``work_dir``, so a call after a stop neither loses nor repeats rows.

    With ``ended`` the input is over: open sessions and runs close, and each report is also written as one file,
    ``speedfines.csv``, ``avgspeedfines.csv`` and ``accidents.csv``. Returns (report, rows).
    """
    base = work_dir.rstrip("/")
    arrival = F.col("_metadata.file_modification_time") if arrived_at is None else arrived_at
    ingest_feed(spark, text_glob, f"{base}/feed", f"{base}/quarantine", f"{base}/checkpoints/ingest", arrival)
    if ended and not file_exists(spark, f"{base}/feed/epoch=end/_SUCCESS"):
        drain(spark, f"{base}/feed/epoch=end")
    counts = run_reports_stream(spark, f"{base}/feed/epoch=*", base, lateness_seconds, fmt="csv")
    if ended:
        for name in REPORT_NAMES:
            write_csv_file(read_report(spark, name, f"{base}/{name}"), f"{base}/{name}.csv")
    return counts


def read_text_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rejected lines: arrived_at, drop_file, line, reason and first bad field."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/quarantine/epoch=*")
