"""Properties: non-default parameters against a direct reading of the rules, and mirror symmetry."""

import random

from pyspark.sql import functions as F

from roadpulse.plans.accidents import accident_alerts, stop_runs
from roadpulse.plans.fines import average_speed_fines, crossing_sessions
from roadpulse.schemas import REPORT_SCHEMA
from tests.helpers import assert_same_rows, spark_rows


def _random_stops(seed: int, cadence: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for vid in range(1, 15):
        t = rnd.randrange(0, 50)
        for _ in range(rnd.randrange(3, 14)):
            rows.append((t, vid, rnd.choice([0, 0, 0, 0, 7, None]), 1, 1, vid % 2, 3, 1000 + vid % 3))
            if rnd.random() < 0.15:
                rows.append(rows[-1])
            t += rnd.choice([cadence, cadence, cadence, cadence + 1, 2 * cadence])
    return rows


def _sequences(rows):
    seqs = {}
    for r in rows:
        if r[2] == 0:
            seqs.setdefault((r[1], r[3], r[5], r[6], r[7]), []).append(r[0])
    return {k: sorted(v) for k, v in seqs.items()}


def _brute_alerts(rows, n, cadence):
    out = []
    for (vid, xway, d, seg, pos), ts in _sequences(rows).items():
        for j in range(len(ts) - n + 1):
            if all(ts[j + i] == ts[j] + i * cadence for i in range(n)):
                out.append((ts[j], ts[j + n - 1], vid, xway, seg, d, pos))
    return out


def _brute_runs(rows, cadence, min_reports):
    out = []
    for (vid, xway, d, seg, pos), ts in _sequences(rows).items():
        start = 0
        for j in range(1, len(ts) + 1):
            if j == len(ts) or ts[j] - ts[j - 1] != cadence:
                if j - start >= min_reports:
                    out.append((vid, xway, d, seg, pos, ts[start], ts[j - 1], j - start))
                start = j
    return out


def test_alerts_and_runs_with_other_parameters(spark):
    for seed, n, cadence in [(1, 3, 20), (2, 4, 30), (3, 5, 15)]:
        rows = _random_stops(seed, cadence)
        df = spark.createDataFrame(rows, REPORT_SCHEMA)
        assert_same_rows(spark_rows(accident_alerts(df, n=n, cadence=cadence)), _brute_alerts(rows, n, cadence))
        runs = stop_runs(df, cadence=cadence, min_reports=n)
        assert_same_rows(spark_rows(runs), _brute_runs(rows, cadence, n))


def _random_crossings(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for vid in range(1, 40):
        t = rnd.randrange(-40, 100)
        pos = 52 * 5280 + rnd.randrange(0, 5280)
        for _ in range(12):
            rows.append((t, vid, 70, 1, 1, 0, pos // 5280, pos))
            t += rnd.choice([30] * 9 + [31, 10])
            # Steps shorter than a segment, so a crossing cannot skip the exit segment.
            pos += rnd.randrange(800, 4000)
    return rows


def test_mirroring_direction_keeps_average_speed(spark):
    rows = _random_crossings(5)
    road = 528000
    mirrored = [(t, v, s, x, ln, 1, 108 - seg, road - 1 - pos) for (t, v, s, x, ln, d, seg, pos) in rows]
    east = average_speed_fines(spark.createDataFrame(rows, REPORT_SCHEMA))
    west = average_speed_fines(spark.createDataFrame(mirrored, REPORT_SCHEMA))
    assert east.count() > 0
    assert_same_rows(
        spark_rows(east.select("time1", "time2", "vid", "avg_spd")),
        spark_rows(west.select("time1", "time2", "vid", "avg_spd")),
    )


def test_session_gap_parameter(spark):
    rows = [(0, 1, 70, 1, 1, 0, 52, 275000), (40, 1, 70, 1, 1, 0, 54, 285000), (80, 1, 70, 1, 1, 0, 56, 296000)]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    assert crossing_sessions(df).count() == 3
    wide = crossing_sessions(df, gap=40).collect()
    assert [(r.time1, r.time2, r.seg1, r.seg2) for r in wide] == [(0, 80, 52, 56)]
    assert average_speed_fines(df, gap=40).where(F.col("vid") == 1).count() == 1
