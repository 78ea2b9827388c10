"""Speed controls by greedy choice, kept evidence and published trips. Small rows are made up for the tests."""

from collections import Counter, defaultdict

import pytest

from roadpulse.plans.controls import place_speed_controls, place_speed_controls_job
from roadpulse.plans.fines import AVERAGE_SPEED_FINES_ALL_ZONES_SQL
from roadpulse.plans.jobs import three_reports
from roadpulse.plans.privacy import anonymous_trips, keep_evidence_reports
from roadpulse.sources.tables import read_reports
from tests.helpers import data_dir, duckdb_rows, spark_rows


def _greedy(fines, most=10):
    """(vid, xway, dir, zone_lo) rows to the chosen sites, by sets."""
    caught = defaultdict(set)
    for vid, xway, heading, lo in fines:
        caught[xway, heading != 0, lo].add(vid)
    seen, chosen = set(), []
    while len(chosen) < most and any(v - seen for v in caught.values()):
        site = min(caught, key=lambda s: (-len(caught[s] - seen), s))
        chosen.append((len(chosen) + 1, site[0], not site[1], site[2], len(caught[site] - seen), len(caught[site])))
        seen |= caught[site]
    return chosen


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_controls_equal_a_choice_by_sets(spark, scale):
    fines = duckdb_rows("SELECT vid, xway, dir, zone_lo FROM (" + AVERAGE_SPEED_FINES_ALL_ZONES_SQL + ")", data_dir(scale))
    assert sorted(spark_rows(place_speed_controls_job(spark, data_dir(scale)))) == _greedy(fines)


def test_controls_break_ties_and_end_early(spark):
    rows = [(1, 2, 0, 5), (1, 1, 3, 9), (2, 1, 0, 9), (2, 1, 0, 9), (3, 1, 0, 7), (3, 1, 1, 9)]
    chosen = spark_rows(place_speed_controls(spark.createDataFrame(rows, "vid int, xway int, dir tinyint, zone_lo tinyint")))
    assert sorted(chosen) == _greedy(rows) == [(1, 1, False, 9, 2, 2), (2, 1, True, 9, 1, 1)]
    assert place_speed_controls(spark.createDataFrame([], "vid int, xway int, dir tinyint, zone_lo tinyint")).count() == 0


def test_kept_evidence_gives_the_same_reports_and_loses_nothing_more(spark, scratch_dir):
    reports, path = read_reports(spark, data_dir("sf0.01")), f"{scratch_dir}/reports"
    reports.write.parquet(path)
    kept = Counter(spark_rows(keep_evidence_reports(spark, path).select(reports.columns)))
    assert 0 < kept.total() < reports.count()
    for name, rows in three_reports(spark.read.parquet(path)).items():
        assert not Counter(spark_rows(three_reports(reports)[name])) - Counter(spark_rows(rows))
    assert Counter(spark_rows(keep_evidence_reports(spark, path).select(reports.columns))) == kept


def test_trips_are_published_in_the_finest_cell_with_enough_vehicles(spark):
    trip = lambda vid, seg1, time1: (vid, 0, 0, time1, time1 + 60, seg1, 30)
    fine = [trip(v, 11, 10) for v in (1, 2, 3, 4, 5, 5)]
    coarse = [trip(v, 12 + v % 3, 20) for v in (1, 2, 3, 4, 6)]
    hourly = [trip(v, 40, 1000 * v) for v in (0, 1, 2, 3)] + [trip(0, 41, 5)] * 9
    rows = spark.createDataFrame(fine + coarse + hourly, "vid int, xway int, dir tinyint, time1 int, time2 int, seg1 tinyint, seg2 tinyint")
    found = sorted(spark_rows(anonymous_trips(rows)))
    assert found == [(1, 0, True, 11, 30, 0, 6, 5, 60.0), (2, 0, True, 10, 30, 0, 5, 5, 60.0)]
    more = rows.union(spark.createDataFrame([trip(9, 3, 3599)], rows.schema))
    assert (3, 0, True, 0, 0, 0, 14, 5, 60.0) in spark_rows(anonymous_trips(more))
