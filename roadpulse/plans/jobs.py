"""Whole jobs: the three reports written as CSV, per-file runs, report output and partitioned storage.

Jobs that write run their Spark actions when called and return a small
DataFrame describing what they wrote (or the written data read back).
"""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.operators.setops import union_all
from roadpulse.plans.accidents import ACCIDENT_ALERTS_SQL, accident_alerts
from roadpulse.plans.fines import AVERAGE_SPEED_FINES_SQL, average_speed_fines, speed_fines
from roadpulse.schemas import (
    ACCIDENT_COLUMNS,
    AVERAGE_SPEED_FINE_COLUMNS,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    SPEED_FINE_COLUMNS,
)
from roadpulse.session import run_dir
from roadpulse.sources.ingest import PARSED_REPORT_LINES_SQL, accepted_lines, parse_report_lines
from roadpulse.sources.files import write_csv_file, write_empty_file
from roadpulse.sources.sinks import write_report
from roadpulse.sources.tables import read_report_lines, read_reports
from roadpulse.sources.text import read_unnumbered_lines

REPORT_NAMES = ("speedfines", "avgspeedfines", "accidents")


def three_reports(reports: DataFrame, by: list[str] = ()) -> dict[str, DataFrame]:
    """The speed radar, average-speed control and accident reporter over one input."""
    return {
        "speedfines": speed_fines(reports, by=by),
        "avgspeedfines": average_speed_fines(reports, by=by),
        "accidents": accident_alerts(reports, by=by),
    }


def report_inputs(reports: DataFrame) -> DataFrame:
    """The only rows the three reports can use: speeding, in the zone, or stopped.

    Every report filters to one of these first, so the union is exact input
    for all three and is a small fraction of the table.
    """
    return reports.where(
        (F.col("spd") > 90) | ((F.col("seg") >= 52) & (F.col("seg") <= 56)) | (F.col("spd") == 0)
    )


def run_reports(spark: SparkSession, reports: DataFrame, out_dir: str, named_files: bool = False) -> DataFrame:
    """Computes the three reports from one read of ``reports`` and writes each as headerless CSV.

    One scan keeps only the rows any report can use (:func:`report_inputs`)
    and persists them (memory, then disk), so the three writes share that
    scan without caching the whole table; lost blocks are recomputed from the
    scan. Each output replaces what was at ``out_dir/<report>``, a folder of
    part files, or with ``named_files`` the one file ``out_dir/<report>.csv``.
    Returns (report, rows) with the rows counted from the written files.
    """
    shared = report_inputs(reports.select(*REPORT_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = []
        for name, df in three_reports(shared).items():
            path = f"{out_dir.rstrip('/')}/{name}" + (".csv" if named_files else "")
            if named_files:
                write_csv_file(df, path)
            else:
                write_report(df, path)
            counts.append((name, spark.read.text(path).count()))
    finally:
        shared.unpersist()
    return spark.createDataFrame(counts, "report string, rows bigint")


def run_reports_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_reports(spark, read_reports(spark, tables_dir), run_dir(spark, "reports"))


def run_reports_text(spark: SparkSession, text_dir: str, out_dir: str) -> DataFrame:
    """The whole job from text to text: all report files under a folder in, three named CSV files out.

    Lines are parsed strictly. A file with any rejected line is left out whole and its path listed in
    ``out_dir/rejected_files``. Sessions and runs may span the other files. Writes ``speedfines.csv``,
    ``avgspeedfines.csv`` and ``accidents.csv``, empty where a report has no rows, and returns (report, rows).
    """
    parsed = parse_report_lines(read_unnumbered_lines(spark, text_dir))
    rejected = f"{out_dir.rstrip('/')}/rejected_files"
    parsed.where(F.col("reason").isNotNull()).select("drop_file").distinct().write.mode("overwrite").text(rejected)
    failed = spark.read.text(rejected).withColumnRenamed("value", "drop_file")
    accepted = parsed.where(F.col("reason").isNull()).join(failed, "drop_file", "left_anti")
    return run_reports(spark, accepted, out_dir, named_files=True)


_TYPES = {"seg": "tinyint", "dir": "tinyint", "spd": "tinyint", "avg_spd": "double"}
# Per report: its columns, and where the common layout's columns come from if not from one of the same name.
_LAYOUTS = {
    "speedfines": (SPEED_FINE_COLUMNS, {"time1": "time", "time2": "time", "speed": "spd"}),
    "avgspeedfines": (AVERAGE_SPEED_FINE_COLUMNS, {"speed": "avg_spd"}),
    "accidents": (ACCIDENT_COLUMNS, {}),
}
_COMMON = {"time1": "int", "time2": "int", "vid": "int", "xway": "int", "seg": "tinyint", "dir": "tinyint", "pos": "int", "speed": "double"}


def in_common_layout(name: str, rows: DataFrame, before: Sequence[str | Column] = ()) -> DataFrame:
    """Rows of one of the three reports as report, time1, time2, vid, xway, seg, dir, pos, speed, after the columns ``before``."""
    columns, names = _LAYOUTS[name]
    values = [
        (F.col(names.get(c, c)) if names.get(c, c) in columns else F.lit(None)).cast(kind).alias(c) for c, kind in _COMMON.items()
    ]
    return rows.select(*before, F.lit(name).alias("report"), *values)


def read_report(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One of the three reports, as it was written without a header."""
    return spark.read.schema(", ".join(f"{c} {_TYPES.get(c, 'int')}" for c in _LAYOUTS[name][0])).csv(path)


def read_report_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three named report files in one layout: report, time1, time2, vid, xway, seg, dir, pos, speed."""
    return union_all([in_common_layout(name, read_report(spark, name, f"{out_dir.rstrip('/')}/{name}.csv")) for name in REPORT_NAMES])


def run_reports_per_file(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Runs the whole job once per landed file, as if each file were the only input.

    A file with any rejected line fails its run and writes nothing. For the
    other files the three reports are computed with the file as an extra key
    (sessions and runs never span files) and written as
    ``out_dir/<report>.csv/drop_file=<file>/``, one CSV file per report and
    run, replacing earlier output; a report without rows is an empty file.
    Returns per file its status and the three row counts (null for a failed run).
    """
    parsed = parse_report_lines(lines)
    # Two reads of the raw lines: one for every file's verdict (one row per file, kept),
    # one for the accepted rows the reports can use (a small share of the lines, kept).
    status = parsed.groupBy("drop_file").agg(F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    status = status.persist(StorageLevel.MEMORY_AND_DISK)
    failed = status.where(F.col("rejected") > 0).select("drop_file")
    reports = report_inputs(accepted_lines(parsed)).join(failed, "drop_file", "left_anti")
    reports = reports.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counted = status.select("drop_file", F.when(F.col("rejected") == 0, "ok").otherwise("failed").alias("status"))
        for name, df in three_reports(reports, by=["drop_file"]).items():
            path = f"{out_dir.rstrip('/')}/{name}.csv"
            # One task per run and report gives one file per run; partitioning by file
            # keeps every run's output in its own folder.
            df.repartition("drop_file").write.mode("overwrite").partitionBy("drop_file").option("header", "false").csv(
                path
            )
            schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(df.columns) - 1)]).add(
                "drop_file", T.StringType()
            )
            written = spark.read.schema(schema).csv(path).groupBy("drop_file").agg(F.count(F.lit(1)).alias(name))
            counted = counted.join(written, "drop_file", "left")
        result = counted.select(
            "drop_file",
            "status",
            *[
                F.when(F.col("status") == "ok", F.coalesce(F.col(n), F.lit(0))).cast("bigint").alias(alias)
                for n, alias in zip(REPORT_NAMES, ("speed_fines", "average_speed_fines", "accidents"))
            ],
        )
        summary_path = f"{out_dir.rstrip('/')}/runs"
        result.write.mode("overwrite").parquet(summary_path)
        runs = spark.read.parquet(summary_path)
        partition_folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        for name, count in zip(REPORT_NAMES, ("speed_fines", "average_speed_fines", "accidents")):
            # Spark's writers make no folder for a partition without rows.
            for run in runs.where(F.col(count) == 0).select("drop_file").toLocalIterator():
                folder = partition_folder("drop_file", run.drop_file)
                write_empty_file(spark, f"{out_dir.rstrip('/')}/{name}.csv/{folder}/part-00000.csv")
        return runs
    finally:
        reports.unpersist()
        status.unpersist()


def run_reports_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_reports_per_file(spark, read_report_lines(spark, tables_dir), run_dir(spark, "runs"))


def write_speed_fines_csv(spark: SparkSession, reports: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Writes the speed fines as headerless CSV at ``path`` and returns the written lines."""
    write_report(speed_fines(reports), path, single_file=single_file)
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_report_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_speed_fines_csv(spark, read_reports(spark, tables_dir), f"{run_dir(spark, 'csv')}/speedfines")


def store_reports_partitioned(spark: SparkSession, reports: DataFrame, path: str) -> DataFrame:
    """Stores every report in a Parquet table partitioned by highway and event hour.

    hour = floor(time / 3600), so negative times land in hour -1. A rerun
    overwrites the table instead of appending. Range partitioning on
    (xway, hour, time) before the write splits a busy highway-hour over
    several tasks and keeps each task writing to few partition folders.
    Returns the table read back.
    """
    staged = reports.select(*REPORT_COLUMNS, F.floor(F.col("time") / 3600).cast("int").alias("hour"))
    staged.repartitionByRange("xway", "hour", "time").write.mode("overwrite").partitionBy("xway", "hour").parquet(path)
    schema = T.StructType(list(REPORT_SCHEMA.fields) + [T.StructField("hour", T.IntegerType())])
    return spark.read.schema(schema).parquet(path).select(*REPORT_COLUMNS, "hour")


def store_reports_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports_partitioned(spark, read_reports(spark, tables_dir), f"{run_dir(spark, 'store')}/reports")


def fines_by_highway(reports: DataFrame) -> DataFrame:
    """Per highway present in the reports: speed fines, average-speed fines and accident alerts."""
    xways = reports.select("xway").distinct()
    parts = {
        "speed_fines": speed_fines(reports),
        "average_speed_fines": average_speed_fines(reports),
        "accident_alerts": accident_alerts(reports),
    }
    out = xways
    for name, df in parts.items():
        out = out.join(df.groupBy("xway").agg(F.count(F.lit(1)).alias(name)), "xway", "left")
    return out.select("xway", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in parts])


def fines_by_highway_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fines_by_highway(read_reports(spark, tables_dir))


FINES_BY_HIGHWAY_SQL = (
    "WITH x AS (SELECT DISTINCT xway FROM position_reports),"
    " s AS (SELECT xway, COUNT(*) AS n FROM position_reports WHERE spd > 90 GROUP BY xway),"
    " a AS (SELECT xway, COUNT(*) AS n FROM (" + AVERAGE_SPEED_FINES_SQL + ") GROUP BY xway),"
    " c AS (SELECT xway, COUNT(*) AS n FROM (" + ACCIDENT_ALERTS_SQL + ") GROUP BY xway)"
    " SELECT x.xway, COALESCE(s.n, 0) AS speed_fines, COALESCE(a.n, 0) AS average_speed_fines,"
    " COALESCE(c.n, 0) AS accident_alerts FROM x LEFT JOIN s ON x.xway = s.xway LEFT JOIN a ON x.xway = a.xway"
    " LEFT JOIN c ON x.xway = c.xway"
)


RUN_REPORTS_FILES_SQL = (
    "WITH p AS (" + PARSED_REPORT_LINES_SQL + "),"
    """
files AS (SELECT drop_file, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM p GROUP BY drop_file),
r AS (SELECT p.drop_file, time, vid, spd, xway, lane, dir, seg, pos
      FROM p JOIN files ON p.drop_file = files.drop_file WHERE files.rejected = 0),
sf AS (SELECT drop_file, COUNT(*) AS n FROM r WHERE spd > 90 GROUP BY drop_file),
zone AS (
  SELECT drop_file, time, vid, xway, dir, seg, pos, (dir = 0) AS east,
         CASE WHEN dir = 0 THEN pos ELSE -pos END AS progress
  FROM r WHERE seg BETWEEN 52 AND 56
), flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 30 THEN 1 ELSE 0 END AS starts
  FROM zone WINDOW w AS (PARTITION BY drop_file, vid, xway, east ORDER BY time)
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY drop_file, vid, xway, east ORDER BY time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged
), ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY drop_file, vid, xway, east, session_no
                       ORDER BY time, progress, pos, seg, dir) AS rn_first,
    ROW_NUMBER() OVER (PARTITION BY drop_file, vid, xway, east, session_no
                       ORDER BY time DESC, progress DESC, pos DESC, seg DESC, dir DESC) AS rn_last
  FROM numbered
), sessions AS (
  SELECT f.drop_file, f.time AS time1, l.time AS time2, f.pos AS pos1, l.pos AS pos2, f.seg AS seg1, l.seg AS seg2,
         f.east
  FROM ranked f JOIN ranked l
    ON f.drop_file = l.drop_file AND f.vid = l.vid AND f.xway = l.xway AND f.east = l.east
   AND f.session_no = l.session_no
  WHERE f.rn_first = 1 AND l.rn_last = 1
), af AS (
  SELECT drop_file, COUNT(*) AS n FROM sessions
  WHERE seg1 = CASE WHEN east THEN 52 ELSE 56 END AND seg2 = CASE WHEN east THEN 56 ELSE 52 END
    AND time1 >= 0 AND time2 > time1
    AND CAST(CASE WHEN east THEN pos2 - pos1 ELSE pos1 - pos2 END AS DOUBLE) * 2.23694e0
        / CAST(time2 - time1 AS DOUBLE) > 60
  GROUP BY drop_file
), stops AS (SELECT drop_file, vid, xway, dir, seg, pos, time FROM r WHERE spd = 0),
seq AS (
  SELECT *, lead(time, 1) OVER w AS n1, lead(time, 2) OVER w AS n2, lead(time, 3) OVER w AS n3
  FROM stops WINDOW w AS (PARTITION BY drop_file, vid, xway, dir, seg, pos ORDER BY time)
), ac AS (
  SELECT drop_file, COUNT(*) AS n FROM seq WHERE n1 = time + 30 AND n2 = time + 60 AND n3 = time + 90
  GROUP BY drop_file
)
SELECT files.drop_file, CASE WHEN rejected = 0 THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN rejected = 0 THEN COALESCE(sf.n, 0) END AS speed_fines,
       CASE WHEN rejected = 0 THEN COALESCE(af.n, 0) END AS average_speed_fines,
       CASE WHEN rejected = 0 THEN COALESCE(ac.n, 0) END AS accidents
FROM files LEFT JOIN sf ON files.drop_file = sf.drop_file LEFT JOIN af ON files.drop_file = af.drop_file
LEFT JOIN ac ON files.drop_file = ac.drop_file
"""
)
