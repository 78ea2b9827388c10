"""Short-term segment speed forecast from recent traffic.

For every segment-minute with traffic, the forecast for the next
``horizons`` minutes is a damped linear trend: the level is the mean speed
of all reports in the last ``level_minutes`` minutes, the trend is the
least-squares slope of the minute means over the last ``trend_minutes``
minutes, damped by ``damping`` per minute ahead. Windows run per segment
over minute rows (a bounded number per segment), and the actual mean of the
target minute, when it exists, is joined back for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import east
from roadpulse.sources.tables import read_reports

SEGMENT = ["xway", "east", "seg"]


def minute_speeds(reports: DataFrame) -> DataFrame:
    """Per segment-minute: speed sum and count of non-null speeds (negative times skipped)."""
    return (
        reports.where((F.col("time") >= 0) & F.col("spd").isNotNull())
        .groupBy("xway", east("dir").alias("east"), "seg", F.floor(F.col("time") / 60).cast("int").alias("minute"))
        .agg(F.sum(F.col("spd").cast("long")).alias("spd_sum"), F.count(F.lit(1)).alias("spd_n"))
        .withColumn("mean_spd", F.col("spd_sum") / F.col("spd_n"))
    )


def segment_speed_forecast(
    reports: DataFrame,
    horizons: int = 5,
    level_minutes: int = 5,
    trend_minutes: int = 10,
    damping: float = 0.5,
) -> DataFrame:
    """One row per segment-minute and minute ahead: forecast and (if known) actual mean speed."""
    minutes = minute_speeds(reports)
    w = Window.partitionBy(*SEGMENT).orderBy("minute")
    level_w = w.rangeBetween(-(level_minutes - 1), 0)
    trend_w = w.rangeBetween(-(trend_minutes - 1), 0)
    base = minutes.select(
        *SEGMENT,
        "minute",
        (F.sum("spd_sum").over(level_w) / F.sum("spd_n").over(level_w)).alias("level"),
        F.coalesce(F.regr_slope("mean_spd", "minute").over(trend_w), F.lit(0.0)).alias("trend"),
    )
    ahead = base.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons))))
    # Damped trend: sum of damping^k for k = 1..h times the slope.
    h = F.col("horizon").cast("double")
    gain = F.lit(damping) * (F.lit(1.0) - F.pow(F.lit(damping), h)) / F.lit(1.0 - damping)
    forecast = F.least(F.greatest(F.col("level") + F.col("trend") * gain, F.lit(0.0)), F.lit(127.0))
    staged = ahead.select(
        *SEGMENT, "minute", "horizon", (F.col("minute") + F.col("horizon")).alias("target_minute"),
        forecast.alias("forecast_spd"),
    )
    actual = minutes.select(*SEGMENT, F.col("minute").alias("target_minute"), F.col("mean_spd").alias("actual_spd"))
    return staged.join(actual, SEGMENT + ["target_minute"], "left")


def segment_speed_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_speed_forecast(read_reports(spark, tables_dir))
