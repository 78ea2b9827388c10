"""Row filters, routing and projections used by the three reports.

Each filter is a plain predicate, so on a Parquet scan Catalyst pushes it into
the reader (``PushedFilters``) and prunes the columns the query never reads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import east


def over_speed(reports: DataFrame, limit: int = 90) -> DataFrame:
    """Reports strictly faster than ``limit`` mph; a null speed is never over."""
    return reports.where(F.col("spd") > F.lit(limit))


def in_zone(reports: DataFrame, lo: int = 52, hi: int = 56) -> DataFrame:
    """Reports whose segment lies in the inclusive range ``lo..hi``."""
    return reports.where((F.col("seg") >= F.lit(lo)) & (F.col("seg") <= F.lit(hi)))


def stopped(reports: DataFrame) -> DataFrame:
    """Zero-speed reports; a null speed is not a stop."""
    return reports.where(F.col("spd") == F.lit(0))


def with_heading(reports: DataFrame) -> DataFrame:
    """Adds ``east``: every row is routed to exactly one direction."""
    return reports.withColumn("east", east("dir"))


def select_heading(df: DataFrame, eastbound: bool) -> DataFrame:
    """One side of the direction split made by :func:`with_heading`."""
    return df.where(F.col("east") if eastbound else ~F.col("east"))


def entry_segment(east_col: Column, lo: int, hi: int) -> Column:
    """Segment where a crossing of ``lo..hi`` starts: ``lo`` eastbound, ``hi`` westbound."""
    return F.when(east_col, F.lit(lo)).otherwise(F.lit(hi))


def exit_segment(east_col: Column, lo: int, hi: int) -> Column:
    """Segment where a crossing of ``lo..hi`` ends: ``hi`` eastbound, ``lo`` westbound."""
    return F.when(east_col, F.lit(hi)).otherwise(F.lit(lo))


def complete_crossings(sessions: DataFrame, lo: int = 52, hi: int = 56) -> DataFrame:
    """Sessions that start in the entry and end in the exit segment of their heading.

    Also requires a non-negative start and a positive duration. Must run after
    the session aggregate: a session that starts elsewhere is void even if it
    reaches the entry later.
    """
    e = F.col("east")
    return sessions.where(
        (F.col("seg1") == entry_segment(e, lo, hi))
        & (F.col("seg2") == exit_segment(e, lo, hi))
        & (F.col("time1") >= 0)
        & (F.col("time2") > F.col("time1"))
    )


def over_average_speed(crossings: DataFrame, limit: float = 60) -> DataFrame:
    """Crossings strictly faster than ``limit`` mph on average."""
    return crossings.where(F.col("avg_spd") > F.lit(float(limit)))


def as_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """Projects and orders ``df`` to a report layout."""
    return df.select(*columns)
