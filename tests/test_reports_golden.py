"""Golden cases for the speed radar, the average-speed control and the accident reporter."""

from pyspark.sql import functions as F

from roadpulse.plans.accidents import accident_alerts, position_stop_alerts, stop_runs
from roadpulse.plans.fines import (
    average_speed_fines,
    average_speed_fines_all_zones,
    average_speed_fines_longest_span,
    crossing_sessions,
    speed_fines,
    zone_crossings,
)
from tests.helpers import assert_same_rows, spark_rows
from tests.rows import (
    SPEED_EXPECTED,
    SPEED_INPUT,
    STOP_EXPECTED,
    STOP_INPUT,
    ZONE_EXPECTED,
    ZONE_INPUT,
    csv_rows,
    reports_from_csv,
)


def test_speed_fines_strict_limit_keeps_repeats(spark):
    out = speed_fines(reports_from_csv(spark, SPEED_INPUT))
    assert out.columns == ["time", "vid", "xway", "seg", "dir", "spd"]
    assert_same_rows(spark_rows(out), csv_rows(SPEED_EXPECTED))


def test_speed_fines_null_speed_never_fined(spark):
    reports = reports_from_csv(spark, "0,1,,0,1,0,10,52800\n0,2,95,0,,0,10,52800")
    assert [r.vid for r in speed_fines(reports).collect()] == [2]


def test_average_speed_fines_cases(spark):
    out = average_speed_fines(reports_from_csv(spark, ZONE_INPUT))
    assert out.columns == ["time1", "time2", "vid", "xway", "dir", "avg_spd"]
    assert_same_rows(spark_rows(out), csv_rows(ZONE_EXPECTED), digits=3)


def test_zone_crossings_contain_fines_and_slow_crossings(spark):
    reports = reports_from_csv(spark, ZONE_INPUT)
    crossings = zone_crossings(reports)
    fined = crossings.where(F.col("avg_spd") > 60).select("time1", "time2", "vid", "xway", "dir", "avg_spd")
    assert_same_rows(spark_rows(fined), spark_rows(average_speed_fines(reports)))
    slow = crossings.where(F.col("vid") == 21).collect()
    assert len(slow) == 1 and slow[0].avg_spd < 60 and slow[0].distance == 804


def test_crossing_sessions_one_report_session_has_equal_times(spark):
    sessions = crossing_sessions(reports_from_csv(spark, ZONE_INPUT)).where(F.col("vid") == 23).collect()
    assert len(sessions) == 1 and sessions[0].time1 == sessions[0].time2 == 0


def test_exact_gap_merges_and_longer_gap_splits(spark):
    reports = reports_from_csv(spark, ZONE_INPUT)
    s = crossing_sessions(reports).where(F.col("vid") == 14).collect()
    assert len(s) == 2


def test_all_zones_include_the_standard_zone(spark):
    reports = reports_from_csv(spark, ZONE_INPUT)
    zone52 = average_speed_fines_all_zones(reports).where(F.col("zone_lo") == 52).drop("zone_lo")
    assert_same_rows(spark_rows(zone52), spark_rows(average_speed_fines(reports)))


def test_longest_span_uses_farthest_pair(spark):
    out = {r.vid: r for r in average_speed_fines_longest_span(reports_from_csv(spark, ZONE_INPUT)).collect()}
    # Vehicle 24's farthest exit report is at 30 s (300000), not the last one.
    assert out[24].time2 == 30 and abs(out[24].avg_spd - 25000 * 2.23694 / 30) < 1e-6
    # Vehicle 15 never starts in 52 before reaching 56 within the longest rule too.
    assert 15 in out and out[15].time1 == 30


def test_accident_alerts_cases(spark):
    out = accident_alerts(reports_from_csv(spark, STOP_INPUT))
    assert out.columns == ["time1", "time2", "vid", "xway", "seg", "dir", "pos"]
    assert_same_rows(spark_rows(out), csv_rows(STOP_EXPECTED))


def test_stop_runs_law_matches_alert_count(spark):
    reports = reports_from_csv(spark, STOP_INPUT)
    runs = stop_runs(reports).collect()
    assert sum(r.reports - 3 for r in runs) == accident_alerts(reports).count()
    by_vid = {r.vid: r for r in runs}
    assert by_vid[3].reports == 8 and by_vid[35].time1 == 30 and by_vid[35].reports == 4


def test_position_stop_alerts_ignore_speed_and_spacing(spark):
    reports = reports_from_csv(spark, "0,7,5,0,1,0,1,100\n10,7,0,0,1,0,1,100\n50,7,9,0,1,0,1,100\n51,7,0,0,1,0,1,100")
    rows = position_stop_alerts(reports).collect()
    assert [(r.time1, r.time2) for r in rows] == [(0, 51)]


def _brute_position_alerts(rows):
    """Direct reading of the rule: sort each (vid, xway, dir) and test every window of four."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[3], r[5]), []).append(r)

    def key(r):
        return tuple((v is not None, v) for v in (r[0], r[7], r[6], r[2], r[4]))

    for (vid, xway, d), rs in groups.items():
        rs.sort(key=key)
        for j in range(len(rs) - 3):
            w = rs[j : j + 4]
            if all(x[6] == w[0][6] and x[7] == w[0][7] for x in w):
                out.append((w[0][0], w[3][0], vid, xway, w[0][6], d, w[0][7]))
    return out


def test_position_stop_alerts_with_a_crowded_shared_id(spark):
    import random

    rnd = random.Random(11)
    rows = []
    for t in range(0, 300, 30):
        for _ in range(rnd.randrange(1, 7)):
            # Vehicle 0 stands for many devices: several reports per second, few positions.
            pos = rnd.choice([100, 100, 200, 300])
            rows.append((t, 0, rnd.choice([0, 5, None]), 1, rnd.choice([1, 2]), 0, pos // 100, pos))
        rows.append((t, 7, 0, 1, 1, 1, 3, 300))
    rows += rows[:5]
    from roadpulse.schemas import REPORT_SCHEMA

    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    assert_same_rows(spark_rows(position_stop_alerts(df)), _brute_position_alerts(rows))


def test_position_stop_alerts_across_blocks_with_missing_values(spark):
    import random

    from roadpulse.schemas import REPORT_SCHEMA

    rnd = random.Random(5)
    rows = [
        (rnd.randrange(-300, 900), rnd.choice([7, None]), rnd.choice([0, None]), 1, None, rnd.choice([0, None]), rnd.choice([1, 1, 1, None]), rnd.choice([100] * 6 + [200, None]))
        for _ in range(400)
    ]
    rows += rows[:20]
    expected = _brute_position_alerts([r for r in rows if r[6] is not None and r[7] is not None])
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    assert expected and position_stop_alerts(df.limit(0)).count() == 0
    for seconds in (10, 60, 900):
        assert_same_rows(spark_rows(position_stop_alerts(df, block_seconds=seconds)), expected)


def test_count_window_frames(spark):
    from roadpulse.operators.runs import count_window

    reports = reports_from_csv(spark, "0,1,0,0,1,0,1,5\n30,1,0,0,1,0,1,5\n60,1,0,0,1,0,1,5\n90,1,0,0,1,0,1,5\n150,1,0,0,1,0,1,5")
    rows = count_window(reports, ["vid"], 4).orderBy("time").collect()
    assert [(r.frame_first, r.frame_last, r.frame_rows) for r in rows] == [
        (0, 0, 1), (0, 30, 2), (0, 60, 3), (0, 90, 4), (30, 150, 4),
    ]


def test_wrong_way_and_jumps_use_unambiguous_reports(spark):
    from roadpulse.plans.traffic import implausible_jumps, wrong_way_moves

    reports = reports_from_csv(
        spark,
        "\n".join(
            [
                "0,1,50,0,1,0,10,53000",
                "30,1,50,0,1,0,10,52900",  # eastbound, moved back: wrong way
                "30,1,50,0,1,0,10,52900",  # a copy counts once
                "60,1,50,0,1,0,10,60000",  # 7100 m in 30 s: implausible
                "0,2,50,0,1,1,10,53000",
                "30,2,50,0,1,1,10,53100",  # westbound, moved east: wrong way
                "60,2,50,0,1,1,10,53300",
                "60,2,,0,1,1,10,53300",  # a different report at 60: the time is dropped
                "90,2,50,0,1,1,10,53400",
            ]
        ),
    )
    moves = sorted((r.vid, r.time1, r.time2) for r in wrong_way_moves(reports).collect())
    assert moves == [(1, 0, 30), (2, 0, 30)]
    jumps = sorted((r.vid, r.time1, r.time2) for r in implausible_jumps(reports).collect())
    assert jumps == [(1, 30, 60)]


def test_segment_stop_pairs_overlaps(spark):
    from roadpulse.plans.accidents import segment_stop_pairs

    def stops(vid, pos, times, seg=4, d=0):
        return [f"{t},{vid},0,0,1,{d},{seg},{pos}" for t in times]

    text = "\n".join(
        stops(1, 21200, range(0, 181, 30))  # alerts 0-90 .. 90-180
        + stops(2, 21300, range(180, 301, 30))  # alerts 180-270 .. 210-300: touches vehicle 1 at 180
        + stops(3, 21400, range(400, 491, 30))  # alone in time
        + stops(4, 21500, range(0, 91, 30), seg=5)  # other segment
        + stops(5, 21600, range(60, 151, 30), d=1)  # other direction
    )
    rows = sorted(tuple(r) for r in segment_stop_pairs(accident_alerts(reports_from_csv(spark, text))).collect())
    assert rows == [(0, 0, 4, 1, 2, 180, 180)]
