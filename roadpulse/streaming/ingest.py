"""Continuous ingest of landed raw report files, with a quarantine and restart."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.ingest import accepted_lines, parse_report_lines, quarantine
from roadpulse.sources.text import read_lines
from roadpulse.streaming.runner import run_batches


def ingest_stream(spark: SparkSession, landing_glob: str, landing_base: str, out_dir: str, checkpoint: str):
    """Parses every newly landed file line by line into typed reports and a quarantine.

    The file source records processed files in the checkpoint, so after a
    restart no file is read twice and none is skipped. Each epoch's accepted
    and rejected lines are written to their own folders with overwrite, so a
    replayed epoch is not duplicated.
    """
    out = out_dir.rstrip("/")
    lines = read_lines(spark, landing_glob, streaming=True, base=landing_base)

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = parse_report_lines(batch)
        accepted_lines(parsed).write.mode("overwrite").parquet(f"{out}/reports/epoch={epoch}")
        quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")

    return run_batches(lines, handle, checkpoint)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/reports/epoch=*")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine/epoch=*")
