"""Approximate statistics: distinct vehicles, speed quantiles and heavy-hitter ids.

Sketch aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna style
quantile summaries) merge map-side, so every group ships a fixed-size sketch
through the shuffle regardless of how many rows it holds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.columns import east
from roadpulse.sources.tables import read_reports


def distinct_vehicles_per_segment_approx(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per (xway, heading, seg); ``rsd`` is the HLL++ relative error."""
    return reports.groupBy("xway", east("dir").alias("east"), "seg").agg(
        F.approx_count_distinct("vid", rsd).cast("double").alias("vehicles_approx")
    )


def distinct_vehicles_per_segment_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_vehicles_per_segment_approx(read_reports(spark, tables_dir))


def speed_quantiles_approx(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 reported speed per (xway, heading, seg).

    ``percentile_approx`` returns an observed value whose rank error is at
    most n / ``accuracy``.
    """
    q = F.percentile_approx("spd", [0.5, 0.9, 0.99], accuracy)
    grouped = (
        reports.where(F.col("spd").isNotNull())
        .groupBy("xway", east("dir").alias("east"), "seg")
        .agg(q.alias("q"))
    )
    return grouped.select(
        "xway", "east", "seg",
        *[F.col("q")[i].cast("tinyint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def speed_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_quantiles_approx(read_reports(spark, tables_dir))


def heavy_hitter_vehicles(reports: DataFrame, share: float = 0.0075) -> DataFrame:
    """Vehicle ids sending at least ``share`` of all reports, with their report counts.

    Counts are exact (a partial-then-final count per id); the total is a
    scalar subquery, so no row is joined against the whole table. Any share
    between 0.005 and 0.01 satisfies the heavy-hitter bounds.
    """
    counts = reports.groupBy("vid").agg(F.count(F.lit(1)).alias("reports"))
    total = reports.select(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("reports") >= F.lit(share) * total.scalar()).select(
        "vid", F.col("reports").cast("double").alias("reports_approx")
    )


def heavy_hitter_vehicles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_vehicles(read_reports(spark, tables_dir))
