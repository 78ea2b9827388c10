"""Every batch query equals the SQL that states its result, on the small and the odd tables."""

import importlib

import pytest

from roadpulse.plans import fleets, routes
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = [
    ("plans.fines", n)
    for n in [
        "speed_fines", "crossing_sessions", "zone_crossings", "average_speed_fines", "average_speed_fines_all_zones",
        "average_speed_fines_longest_span", "fine_notices", "speed_fines_by_segment", "speed_fines_per_vehicle",
        "top_speeders", "repeat_offenders", "zone_crossing_speed_stats",
    ]
] + [
    ("plans.accidents", n)
    for n in [
        "accident_alerts", "stop_runs", "accident_segments", "position_stop_alerts", "segment_stop_pairs",
        "accident_upstream_slowdown",
    ]
] + [
    ("plans.traffic", n)
    for n in [
        "vehicle_summary", "highway_summary", "speed_histogram", "latest_vehicle_positions", "segment_minute_stats",
        "segment_speed_sliding", "vehicle_trips", "trip_od_matrix", "wrong_way_moves", "implausible_jumps",
    ]
] + [
    ("plans.quality", n)
    for n in ["invalid_reports", "report_quality_summary", "duplicate_reports", "dedupe_reports"]
] + [
    ("sources.ingest", n)
    for n in ["ingest_report_lines", "ingest_valid_report_lines", "quarantine_report_lines", "file_validation_summary"]
] + [("plans.tracks", "shared_id_tracks"), ("plans.tracks", "segment_traffic_load"), ("plans.tolls", "segment_toll_notices"), ("plans.fleets", "fleet_report"),
    ("plans.jobs", "fines_by_highway"), ("plans.jobs", "run_reports_files"), ("plans.incidents", "incident_clusters"), ("plans.incidents", "jam_extents"),
    ("plans.privacy", "keep_evidence_reports"), ("plans.privacy", "publish_anonymous_trips")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_query_equals_sql(spark, scale, module, name):
    mod = importlib.import_module(f"roadpulse.{module}")
    tables = data_dir(scale)
    actual = spark_rows(getattr(mod, f"{name}_job")(spark, tables))
    expected = duckdb_rows(getattr(mod, f"{name.upper()}_SQL"), tables)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_route_times_equal_sql(spark, scale):
    # Sums of decimals often end halfway between two rounded values, so they are compared by difference.
    actual = {r[:5]: r[5] for r in spark_rows(routes.route_travel_times_job(spark, data_dir(scale)))}
    expected = {r[:5]: r[5] for r in duckdb_rows(routes.ROUTE_TRAVEL_TIMES_SQL, data_dir(scale))}
    assert actual == pytest.approx(expected, rel=1e-9) and expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fuel_equals_sql(spark, scale):
    by_vehicle = lambda rows: {r[:2]: r[2:] for r in rows}
    actual = by_vehicle(spark_rows(fleets.fleet_fuel_report_job(spark, data_dir(scale))))
    expected = by_vehicle(duckdb_rows(fleets.FLEET_FUEL_REPORT_SQL, data_dir(scale)))
    assert actual.keys() == expected.keys() and all(actual[k] == pytest.approx(expected[k], rel=1e-9, abs=1e-9) for k in expected)
    assert all(sum(r[i] for r in actual.values()) > 0 for i in range(4))
