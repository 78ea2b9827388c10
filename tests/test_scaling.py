"""Rows move between tasks no more often than the work needs, and groups join in few rounds."""

import random

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.graph import connected_components
from roadpulse.plans import accidents, controls, fines, fleets, quality, tolls, tracks, traffic
from roadpulse.sources.text import read_numbered_lines

# A vehicle that drives east on one highway for half an hour, 300 metres each 30 s, then stands.
DRIVE = [(30 * i, 0, 20 if i < 60 else 0, 1, 1, 0, 300 * min(i, 60) // 5280, 300 * min(i, 60)) for i in range(66)]
COLUMNS = "time int, vid int, spd tinyint, xway int, lane tinyint, dir tinyint, seg tinyint, pos int"


@pytest.fixture
def drive(spark, tmp_path):
    spark.createDataFrame(DRIVE, COLUMNS).write.parquet(f"{tmp_path}/drive")
    return spark.read.parquet(f"{tmp_path}/drive")


def plan_lines(df):
    """The physical plan from the result down to the scans."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def below_last_exchange(df):
    lines = plan_lines(df)
    return "\n".join(lines[max(i for i, line in enumerate(lines) if "Exchange" in line) + 1:])


def exchanges(df):
    return sum("Exchange" in line for line in plan_lines(df))


def test_long_paths_join_in_few_rounds(spark, monkeypatch):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    rounds = []
    kind = type(edges)
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *args: rounds.append(1) or checkpoint(self, *args))
    labels = connected_components(spark.createDataFrame([(v,) for v in order], "id long"), edges).collect()
    assert len(labels) == 200 and {r.component for r in labels} == {0}
    assert len(rounds) <= 20


def test_traffic_load_moves_reports_once(drive):
    load = tracks.segment_traffic_load(drive)
    assert exchanges(load) == 2  # the reports, then the sums
    assert sum(r.east_metres for r in load.collect()) == 18000


def test_stops_by_position_move_reports_once(drive):
    found = accidents.position_stop_alerts(drive)
    assert exchanges(found) == 2  # the reports, then those where blocks of time meet
    assert sorted((r.time1, r.time2) for r in found.collect()) == [(1800, 1890), (1830, 1920), (1860, 1950)]


def test_trips_are_joined_within_blocks_of_time_before_they_move_on(drive):
    trips = traffic.vehicle_trips(drive)
    lines = plan_lines(trips)
    onward, first = (i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("Window" in line for line in lines[onward:first])
    assert [tuple(r) for r in trips.collect()] == [(0, 1, 0, 0, 1950, 0, 18000, 0, 3, 66, 18000, 20)]


def test_fleets_read_all_reports_for_trips_and_counts_alone(drive, spark, tmp_path):
    # A report without a vehicle, speed or segment counts, but has no fine or alert.
    drive.unionByName(spark.createDataFrame([(0, None, None, 1, 1, 0, None, 5)], COLUMNS)).write.parquet(f"{tmp_path}/some")
    registry = spark.createDataFrame([(0, 7, 0), (0, 8, 1850)], "vid long, fleet_id long, valid_from long")
    found = fleets.fleet_report(spark.read.parquet(f"{tmp_path}/some"), registry)
    assert sum("FileScan" in line and tmp_path.name in line for line in plan_lines(found)) == 2
    assert {tuple(r) for r in found.collect()} == {(7, 1, 62, 18000, 0, 0, 2), (8, 1, 4, 0, 0, 0, 1), (None, 1, 1, 0, 0, 0, 0)}


def test_zones_are_told_apart_after_reports_moved(drive):
    found = fines.average_speed_fines_all_zones(drive, limit=1)
    assert exchanges(found) == 1
    assert "Generate" not in below_last_exchange(found)


def test_controls_are_placed_from_reports_that_moved_once(drive, monkeypatch):
    plans, kind = [], type(drive)
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *args: plans.append(below_last_exchange(self)) or checkpoint(self, *args))
    fast = drive.withColumn("pos", F.col("pos") * 2).withColumn("seg", F.floor(F.col("pos") / 5280).cast("tinyint"))
    sites = controls.place_speed_controls(fines.average_speed_fines_all_zones(fast, limit=1)).collect()
    assert [tuple(r) for r in sites] == [(1, 1, True, 0, 1, 1)]
    assert "Generate" not in plans[0]


def test_only_stretches_that_cross_blocks_are_joined_as_a_graph(drive, monkeypatch):
    sizes = []

    def counted(vertices, edges):
        sizes.append(vertices.count())
        return connected_components(vertices, edges)

    monkeypatch.setattr(tracks, "connected_components", counted)
    assert [tuple(r) for r in tracks.shared_id_tracks(drive).collect()] == [(1, True, 0, 1950, 0, 18000, 66)]
    assert sizes == [3]


def test_slowdown_sends_no_traffic_through_a_filter_by_many_stops(drive, monkeypatch):
    monkeypatch.setattr(accidents, "FEW_PLACES", 0)
    others = drive.withColumn("vid", F.lit(7)).withColumn("spd", F.lit(9).cast("tinyint"))
    reports = drive.unionByName(others)
    found = accidents.accident_upstream_slowdown(accidents.accident_alerts(reports), reports)
    assert not any("LeftSemi" in line for line in plan_lines(found))
    assert {(r.reports, r.mean_spd) for r in found.collect()} == {(4, 9.0)}


def test_charges_count_vehicles_without_sending_them_on(drive):
    charges = tolls.segment_charges(drive)
    assert exchanges(charges) == 2  # the reports, then the sums
    assert {r.vehicles for r in charges.collect()} == {1}


def test_quality_counts_distinct_reports_after_they_moved(drive):
    summary = quality.report_quality_summary(drive.union(drive))
    assert "Aggregate" not in below_last_exchange(summary)
    assert [tuple(r)[:3] for r in summary.collect()] == [(1, 132, 66)]


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    (tmp_path / "lines").write_text("a\n\nb\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a file too large to send to all tasks
    try:
        numbered = read_numbered_lines(spark, str(tmp_path / "lines"))
        assert not any("SortMergeJoin" in line or "ShuffledHashJoin" in line for line in plan_lines(numbered))
        assert sorted((r.line_no, r.line) for r in numbered.collect()) == [(1, "a"), (2, ""), (3, "b")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
