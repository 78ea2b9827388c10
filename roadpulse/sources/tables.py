"""Reading the Parquet tables of a tables directory.

Each table is one Parquet dataset named ``<table>.parquet`` under the
directory. Reads are lazy, so filters and projections applied later are pushed
into the scan.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed position reports: time, vid, spd, xway, lane, dir, seg, pos."""
    return read_table(spark, tables_dir, "position_reports")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded live feed: arrived_at plus the eight report columns."""
    return read_table(spark, tables_dir, "report_feed")


def read_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed CSV lines: drop_file, line_no, line."""
    return read_table(spark, tables_dir, "report_lines")
