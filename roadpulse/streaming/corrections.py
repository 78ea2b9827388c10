"""What late reports change: fines and alerts to add to the live job's results or to withdraw."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.setops import union_all
from roadpulse.plans.accidents import accident_alerts
from roadpulse.plans.fines import average_speed_fines
from roadpulse.plans.jobs import in_common_layout


def net_rows(signed: DataFrame, count: str) -> DataFrame:
    """Sums ``count`` over equal rows and repeats each row by its sum; ``count`` becomes 1 or -1, and sums of 0 vanish."""
    columns = [c for c in signed.columns if c != count]
    net = signed.groupBy(*columns).agg(F.sum(count).alias("_n")).where(F.col("_n") != 0)
    once = F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_copy")
    return net.select(*columns, F.signum("_n").cast("int").alias(count), once).drop("_copy")


def action_of(count: str) -> Column:
    """``add`` or ``withdraw`` by the sign of a row's count."""
    return F.when(F.col(count) > 0, "add").otherwise("withdraw").alias("action")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows to ``withdraw`` from and to ``add`` to ``before`` to get ``after``, repeats counted, nulls equal.

    Both need the same columns; ``action`` comes first. One aggregation counts each distinct row on both sides.
    """
    columns = before.columns
    signed = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    return net_rows(signed, "_n").select(action_of("_n"), *columns)


def report_corrections(feed: DataFrame, late: DataFrame, live_fines: DataFrame, live_alerts: DataFrame) -> DataFrame:
    """Corrects the live average-speed fines and accident alerts by the reports that came too late for them.

    ``feed`` holds every report and ``late`` those that the live job dropped. Fines and alerts rest on the
    reports of one vehicle on one highway, so only vehicles with late reports are computed anew and compared;
    all others are right as they are. Speed fines need no correction, as the radar drops nothing.
    """
    touched = late.select("vid", "xway").distinct()
    of_touched = lambda rows: rows.join(touched, ["vid", "xway"], "left_semi")
    reports = of_touched(feed)
    both = {"avgspeedfines": (live_fines, average_speed_fines(reports)), "accidents": (live_alerts, accident_alerts(reports))}
    live = union_all([in_common_layout(name, of_touched(rows)) for name, (rows, _) in both.items()])
    complete = union_all([in_common_layout(name, rows) for name, (_, rows) in both.items()])
    return row_changes(live, complete)
