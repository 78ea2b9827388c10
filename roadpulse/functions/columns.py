"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per second to miles per hour.
METRES_PER_SECOND_TO_MPH = 2.23694

# Report times are whole seconds from the start of the observed span. Event-time
# timestamps put that start at 2000-01-01 00:00:00 UTC: far from the epoch, so an
# initial watermark of zero never counts early rows as late, and a multiple of
# every window length and slide used here, so windows align with report time.
EPOCH_OFFSET_SECONDS = 946684800


def east(dir_col: str | Column = "dir") -> Column:
    """Heading: dir 0 is eastbound; every other value, dirty ones included, is westbound."""
    d = F.col(dir_col) if isinstance(dir_col, str) else dir_col
    return d == 0


def progress(pos_col: str = "pos", dir_col: str = "dir") -> Column:
    """Position along the direction of travel: pos eastbound, -pos westbound, as a long that holds every negated int."""
    pos = F.col(pos_col).cast("long")
    return F.when(east(dir_col), pos).otherwise(-pos)


def event_time(time_col: str = "time") -> Column:
    """Event-time timestamp of an integer report time, in 64-bit arithmetic."""
    return F.timestamp_seconds(F.col(time_col).cast("long") + F.lit(EPOCH_OFFSET_SECONDS))


def mph(metres: Column, seconds: Column) -> Column:
    """Average speed in mph; null instead of an error when seconds is zero."""
    return F.try_divide(metres.cast("double") * F.lit(METRES_PER_SECOND_TO_MPH), seconds.cast("double"))
