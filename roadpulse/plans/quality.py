"""Report validation, duplicate detection and deduplication.

Validation tags every row with the array of documented-range checks it
fails, in one projection; failing rows and clean rows are then two filters
of the same tagged frame, so they are kept apart without a second scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import REPORT_COLUMNS
from roadpulse.session import dealt_out
from roadpulse.sources.tables import read_reports

SEGMENT_METRES = 5280
ROAD_METRES = 528000


def range_checks() -> list[tuple[str, Column]]:
    """Named checks against the documented ranges; each is true when the row fails it."""
    spd, lane, d, seg, pos = (F.col(c) for c in ("spd", "lane", "dir", "seg", "pos"))
    seg_ok = (seg >= 0) & (seg <= 99)
    pos_ok = (pos >= 0) & (pos < ROAD_METRES)
    return [
        ("negative_time", F.col("time") < 0),
        ("speed_missing", spd.isNull()),
        ("speed_range", (spd < 0) | (spd > 100)),
        ("lane_missing", lane.isNull()),
        ("lane_range", (lane < 0) | (lane > 4)),
        ("dir_range", ~d.isin(0, 1)),
        ("seg_range", ~seg_ok),
        ("pos_range", ~pos_ok),
        ("seg_pos_mismatch", seg_ok & pos_ok & (seg.cast("int") != F.floor(pos / SEGMENT_METRES).cast("int"))),
    ]


def with_failed_checks(reports: DataFrame) -> DataFrame:
    """Adds ``failed``: the names of the checks the row fails, in check order."""
    tags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in range_checks()]
    return reports.withColumn("failed", F.filter(F.array(*tags), lambda x: x.isNotNull()))


def invalid_reports(reports: DataFrame) -> DataFrame:
    """One row per report and failed check, with the check's name as ``reason``."""
    tagged = with_failed_checks(reports).where(F.size("failed") > 0)
    return tagged.select(*REPORT_COLUMNS, F.explode("failed").alias("reason"))


def clean_reports(reports: DataFrame) -> DataFrame:
    """Reports that pass every range check."""
    return with_failed_checks(reports).where(F.size("failed") == 0).select(*REPORT_COLUMNS)


INVALID_REPORTS_SQL = """
WITH c AS (
  SELECT *, [
    CASE WHEN time < 0 THEN 'negative_time' END,
    CASE WHEN spd IS NULL THEN 'speed_missing' END,
    CASE WHEN spd < 0 OR spd > 100 THEN 'speed_range' END,
    CASE WHEN lane IS NULL THEN 'lane_missing' END,
    CASE WHEN lane < 0 OR lane > 4 THEN 'lane_range' END,
    CASE WHEN dir NOT IN (0, 1) THEN 'dir_range' END,
    CASE WHEN seg < 0 OR seg > 99 THEN 'seg_range' END,
    CASE WHEN pos < 0 OR pos > 527999 THEN 'pos_range' END,
    CASE WHEN seg BETWEEN 0 AND 99 AND pos BETWEEN 0 AND 527999 AND seg <> FLOOR(pos / 5280)
         THEN 'seg_pos_mismatch' END
  ] AS checks FROM position_reports
)
SELECT time, vid, spd, xway, lane, dir, seg, pos, reason
FROM (SELECT *, UNNEST(checks) AS reason FROM c) WHERE reason IS NOT NULL
"""


def invalid_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_reports(read_reports(spark, tables_dir))


def report_quality_summary(reports: DataFrame) -> DataFrame:
    """Per highway: rows, distinct rows (nulls equal), rows failing any check, negative times.

    Equal reports are counted first, so each distinct one is checked once.
    """
    distinct = dealt_out(reports.select(*REPORT_COLUMNS), *REPORT_COLUMNS).groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    copies_if = lambda cond: F.sum(F.when(cond, F.col("copies")).otherwise(0))
    return with_failed_checks(distinct).groupBy("xway").agg(
        F.sum("copies").alias("reports"),
        F.count(F.lit(1)).alias("distinct_reports"),
        copies_if(F.size("failed") > 0).alias("invalid_rows"),
        copies_if(F.col("time") < 0).alias("negative_time"),
    )


REPORT_QUALITY_SUMMARY_SQL = """
WITH d AS (SELECT xway, COUNT(*) AS distinct_reports FROM
             (SELECT DISTINCT time, vid, spd, xway, lane, dir, seg, pos FROM position_reports) GROUP BY xway),
t AS (
  SELECT xway, COUNT(*) AS reports,
    COUNT(*) FILTER (WHERE time < 0 OR spd IS NULL OR spd < 0 OR spd > 100 OR lane IS NULL OR lane < 0 OR lane > 4
      OR dir NOT IN (0, 1) OR seg < 0 OR seg > 99 OR pos < 0 OR pos > 527999
      OR (seg BETWEEN 0 AND 99 AND pos BETWEEN 0 AND 527999 AND seg <> FLOOR(pos / 5280))) AS invalid_rows,
    COUNT(*) FILTER (WHERE time < 0) AS negative_time
  FROM position_reports GROUP BY xway
)
SELECT t.xway, reports, distinct_reports, invalid_rows, negative_time
FROM t JOIN d ON t.xway IS NOT DISTINCT FROM d.xway
"""


def report_quality_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_quality_summary(read_reports(spark, tables_dir))


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Reports occurring more than once (all eight columns equal, nulls equal), with their copies."""
    return (
        reports.groupBy(*REPORT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_REPORTS_SQL = """
SELECT time, vid, spd, xway, lane, dir, seg, pos, COUNT(*) AS copies
FROM position_reports GROUP BY ALL HAVING COUNT(*) >= 2
"""


def duplicate_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_reports(read_reports(spark, tables_dir))


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct report; only exact repeats merge. Idempotent."""
    return reports.select(*REPORT_COLUMNS).dropDuplicates()


DEDUPE_REPORTS_SQL = "SELECT DISTINCT time, vid, spd, xway, lane, dir, seg, pos FROM position_reports"


def dedupe_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_reports(read_reports(spark, tables_dir))
