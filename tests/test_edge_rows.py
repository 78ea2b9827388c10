"""Rows at the edges of what the rules accept. All reports are made up for the tests."""

import os

from pyspark.sql import functions as F

from roadpulse.plans.accidents import accident_upstream_slowdown
from roadpulse.plans.behaviour import driving_features
from roadpulse.plans.fines import average_speed_fines
from roadpulse.plans.traffic import vehicle_trips
from roadpulse.sources.text import read_lines
from roadpulse.streaming.tables import merge_alerts, read_alert_table

REPORT = "time int, vid int, spd tinyint, xway int, lane tinyint, dir tinyint, seg tinyint, pos int"
ALERT = "time1 int, time2 int, vid int, xway int, seg tinyint, dir tinyint, pos int"


def test_dirty_direction_is_no_turn(spark):
    reports = spark.createDataFrame([(30 * i, 1, 50, 0, 1, 3 if i == 2 else 1, 10, 53000) for i in range(5)], REPORT)
    assert driving_features(reports).first().heading_changes == 0


def test_smallest_position_does_not_stop_the_control(spark):
    reports = spark.createDataFrame([(0, 1, 50, 0, 1, 1, 56, -(2**31)), (30, 1, 50, 0, 1, 1, 52, 2**31 - 1)], REPORT)
    assert average_speed_fines(reports).count() == 0


def test_trips_with_repeated_reports_and_missing_values(spark):
    # A block of time ends at 900. Of the reports at 870 and 930, the outermost with a place are the trip's ends.
    rows = [(870, 20), (870, 10), (870, None), (900, None), (900, 15), (930, 30), (930, 40), (930, 40), (930, None), (961, None)]
    reports = spark.createDataFrame([(t, vid, 50 if pos == 15 else None, 0, 1, 0, 1, pos) for t, pos in rows for vid in (1, None)], REPORT)
    columns = ["vid", "dir", "time1", "time2", "pos1", "pos2", "reports", "distance", "max_spd"]
    trips = {tuple(r) for r in vehicle_trips(reports).select(columns).collect()}
    assert trips == {t for vid in (1, None) for t in [(vid, 0, 870, 930, 10, 40, 9, 30, 50), (vid, None, 961, 961, None, None, 1, None, None)]}
    assert vehicle_trips(reports.limit(0)).count() == 0


def test_traffic_behind_a_stop_leaves_out_the_stopped_vehicle(spark):
    alerts = spark.createDataFrame([(0, 90, 1, 0, 10, 0, 53000), (0, 90, 2, 5, 10, 0, 53000)], ALERT)
    rows = [(30 * i, 1, 0, 0, 1, 0, 10, 53000) for i in range(4)]
    # Counted: 40 and its repeat, 60 two segments back. Not counted: too far back, too late, the other heading.
    rows += [(30, 7, 40, 0, 1, 0, 9, 48000)] * 2 + [(60, 8, 60, 0, 1, 0, 8, 43000)]
    rows += [(30, 7, 99, 0, 1, 0, 7, 38000), (91, 7, 99, 0, 1, 0, 10, 53000), (30, 9, 99, 0, 1, 1, 10, 53000)]
    found = {r.vid: (r.reports, r.mean_spd) for r in accident_upstream_slowdown(alerts, spark.createDataFrame(rows, REPORT)).collect()}
    assert found == {1: (3, 140 / 3), 2: (0, None)}


def test_lines_keep_an_empty_last_line_and_file_names(spark, scratch_dir):
    name = "reports 08+05.csv"
    with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as file:
        file.write("a\n\n")
    assert [tuple(r) for r in read_lines(spark, scratch_dir).orderBy("line_no").collect()] == [(name, 1, "a"), (name, 2, "")]


def test_alert_table_after_a_replay_with_other_batches(spark, scratch_dir):
    landing = f"{scratch_dir}/alerts"
    spark.range(8).select(
        *(F.col("id").cast(kind).alias(name) for name, kind in (c.split() for c in ALERT.split(", ")))
    ).repartition(4).write.parquet(landing)
    for run, files in (("a", 4), ("b", 1)):
        stream = spark.readStream.schema(ALERT).option("maxFilesPerTrigger", files).parquet(landing)
        merge_alerts(spark, stream, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint-{run}")
        assert read_alert_table(spark, f"{scratch_dir}/table").count() == 8
