"""Streams over small landed feeds: lateness, sessions and runs across arrivals, drain and restart."""

import os
import re

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadpulse.streaming import reports as sr
from roadpulse.streaming.feed import drain, gate_feed, read_late, read_marks, read_on_time
from roadpulse.streaming.jobs import late_rows_dropped, read_state_sizes, run_reports_stream
from roadpulse.streaming.runner import run_available
from roadpulse.streaming.warnings import accident_warnings_stream

BASE = pd.Timestamp("2027-01-06 08:00:00", tz="UTC")
SCHEMA = pa.schema(
    [("arrived_at", pa.timestamp("us", tz="UTC")), ("time", pa.int32()), ("vid", pa.int32()), ("spd", pa.int8()),
     ("xway", pa.int32()), ("lane", pa.int8()), ("dir", pa.int8()), ("seg", pa.int8()), ("pos", pa.int32())]
)


def land(landing: str, arrivals: list[list[tuple]], start: int = 0, name: str = "arrival") -> None:
    """Writes one file per arrival; each row is (time, vid, spd, seg, pos) on highway 0 eastbound."""
    os.makedirs(landing, exist_ok=True)
    for i, rows in enumerate(arrivals, start=start):
        at = BASE + pd.Timedelta(minutes=i)
        data = {
            "arrived_at": [at] * len(rows), "time": [r[0] for r in rows], "vid": [r[1] for r in rows],
            "spd": [r[2] for r in rows], "xway": [0] * len(rows), "lane": [1] * len(rows), "dir": [0] * len(rows),
            "seg": [r[3] for r in rows], "pos": [r[4] for r in rows],
        }
        path = os.path.join(landing, f"{name}-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pydict(data, schema=SCHEMA), path)
        stamp = int(at.timestamp())
        os.utime(path, (stamp, stamp))


def warnings(rows):
    """Warnings need the on-time rows twice."""
    return accident_warnings_stream(rows, rows)


def run(spark, base, build):
    gate_feed(spark, f"{base}/landing", f"{base}/gate")
    run_available(build(read_on_time(spark, f"{base}/gate")), f"{base}/out", f"{base}/ck/out")
    return spark.read.parquet(f"{base}/out")


def stop(t, vid=1):
    return (t, vid, 0, 1, 6000)


def test_run_spanning_arrivals_gives_one_alert_without_late_rows(spark, scratch_dir):
    land(f"{scratch_dir}/landing", [[stop(0), stop(30)], [stop(60), stop(90)], [(1000, 9, 50, 1, 100)]])
    drain(spark, f"{scratch_dir}/landing")
    alerts = run(spark, scratch_dir, sr.accident_alerts_stream).collect()
    assert [(r.time1, r.time2) for r in alerts] == [(0, 90)]
    assert read_late(spark, f"{scratch_dir}/gate").count() == 0


def test_disorder_within_lateness_follows_event_time(spark, scratch_dir):
    # Rows 130 and 190 arrive after 160: 130 is below 160 - 1 and is late; so is nothing else.
    land(f"{scratch_dir}/landing", [[stop(100), stop(160)], [stop(130), stop(190)], [(1000, 9, 50, 1, 100)]])
    drain(spark, f"{scratch_dir}/landing")
    alerts = run(spark, scratch_dir, sr.accident_alerts_stream).collect()
    assert alerts == []
    late = read_late(spark, f"{scratch_dir}/gate").collect()
    assert [(r.time, r.vid) for r in late] == [(130, 1)]


def test_timestamp_tie_across_arrivals_keeps_one_session(spark, scratch_dir):
    def zone(t, vid, seg, pos):
        return (t, vid, 70, seg, pos)

    land(
        f"{scratch_dir}/landing",
        [[zone(100, 1, 52, 275000), zone(130, 2, 52, 275000)], [zone(130, 1, 56, 296000)], [(1000, 9, 50, 10, 5)]],
    )
    drain(spark, f"{scratch_dir}/landing")
    fines = run(spark, scratch_dir, sr.average_speed_fines_stream).collect()
    assert [(r.vid, r.time1, r.time2) for r in fines] == [(1, 100, 130)]


def test_lateness_marks_per_arrival(spark, scratch_dir):
    land(f"{scratch_dir}/landing", [[stop(100)], [stop(200)], [stop(150), stop(199), stop(198)], [stop(50)]])
    gate_feed(spark, f"{scratch_dir}/landing", f"{scratch_dir}/gate")
    marks = sorted((r.max_time, r.watermark, r.late_rows) for r in read_marks(spark, f"{scratch_dir}/gate").collect())
    # Arrival three: 150 and 198 are below 200 - 1; 199 is exactly at the watermark and is on time.
    assert marks == [(50, 199, 1), (100, None, 0), (199, 199, 2), (200, 99, 0)]


# A few vehicles that stop, speed and cross the zone over twelve arrivals; one row comes late and one twice.
MIXED_ARRIVALS = [
    [stop(t), stop(t, 2), (t, 3, 95, min(52 + t // 30, 57), 275000 + t * 45), (t, 4, 91, 7, 37000), (t, 4, 91, 7, 37000)]
    + ([(t - 60, 5, 99, 7, 37000)] if t == 180 else [])
    for t in range(0, 360, 30)
]


def test_vehicles_behind_a_stop_are_warned_once_per_alert(spark, scratch_dir):
    behind = [(t, 7, 60, 0, 6000 - d) for t, d in ((89, 100), (90, 0), (90, 0), (119, 10560), (120, 5), (125, 10561), (149, -1), (149, 1))]
    land(f"{scratch_dir}/landing", [[stop(0), stop(30), stop(60)], behind[:1], [stop(90), *behind[1:3]], behind[3:4], [stop(120), *behind[4:]]])
    drain(spark, f"{scratch_dir}/landing")
    warned = sorted((r.time, r.distance, r.stopped_since) for r in run(spark, scratch_dir, warnings).collect())
    assert warned == [(90, 0, 0), (119, 10560, 0), (120, 5, 30), (149, 1, 30)]


@pytest.mark.parametrize(
    "build",
    [
        sr.accident_alerts_stream, sr.average_speed_fines_stream, sr.segment_minute_stats_stream,
        sr.speed_fines_per_5min_stream, sr.distinct_vehicles_per_minute_stream_approx, sr.dedupe_reports_stream, warnings,
    ],
    ids=lambda f: f.__name__,
)
def test_restarts_neither_lose_nor_repeat_rows(spark, scratch_dir, build):
    whole, split = f"{scratch_dir}/whole", f"{scratch_dir}/split"
    land(f"{whole}/landing", MIXED_ARRIVALS)
    drain(spark, f"{whole}/landing")
    expected = sorted(map(repr, run(spark, whole, build).collect()))
    for start in (0, 5, 8):
        land(f"{split}/landing", MIXED_ARRIVALS[start : {0: 5, 5: 8, 8: 12}[start]], start=start)
        if start == 8:
            drain(spark, f"{split}/landing")
        resumed = run(spark, split, build)
    assert sorted(map(repr, resumed.collect())) == expected and expected


def test_whole_job_resumes_and_writes_csv(spark, scratch_dir):
    counts = []
    for parts in ([(0, 12)], [(0, 5), (5, 8), (8, 12)]):
        base = f"{scratch_dir}/{len(parts)}"
        for start, end in parts:
            land(f"{base}/landing", MIXED_ARRIVALS[start:end], start=start)
            if end == 12:
                drain(spark, f"{base}/landing")
            found = run_reports_stream(spark, f"{base}/landing", f"{base}/job", fmt="csv")
        counts.append({r.report: r.rows for r in found.collect()})
        assert late_rows_dropped(spark, f"{base}/job") == 1
        held = read_state_sizes(spark, f"{base}/job").groupBy("report").agg(F.max("state_rows"), F.max_by("state_rows", "batch")).collect()
        assert {r[0]: (r[1] > 0, r[2]) for r in held} == {"avgspeedfines": (True, 0), "accidents": (True, 0)}
    assert counts[0] == counts[1] and counts[0]["speedfines"] == 37 and counts[0]["accidents"] == 18


def test_file_that_lands_after_its_arrival_was_handled_is_judged_as_later(spark, scratch_dir):
    land(f"{scratch_dir}/landing", [[stop(100)], [stop(200)]])
    gate_feed(spark, f"{scratch_dir}/landing", f"{scratch_dir}/gate")
    land(f"{scratch_dir}/landing", [[stop(150, 2), stop(230, 2)]], start=1, name="second-half")
    gate_feed(spark, f"{scratch_dir}/landing", f"{scratch_dir}/gate")
    assert [(r.time, r.vid) for r in read_late(spark, f"{scratch_dir}/gate").collect()] == [(150, 2)]
    marks = {r.max_time: (r.rows, r.late_rows) for r in read_marks(spark, f"{scratch_dir}/gate").collect()}
    assert marks == {100: (1, 0), 230: (3, 1)}


def test_filters_stay_above_the_watermark(spark, scratch_dir, capsys):
    land(f"{scratch_dir}/landing", [[stop(0)]])
    gate_feed(spark, f"{scratch_dir}/landing", f"{scratch_dir}/gate")
    capsys.readouterr()
    sr.accident_alerts_stream(read_on_time(spark, f"{scratch_dir}/gate")).explain(True)
    text = capsys.readouterr().out
    lines = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].splitlines()
    watermark_at = next(i for i, line in enumerate(lines) if "EventTimeWatermark" in line)
    filter_at = next(i for i, line in enumerate(lines) if "Filter" in line and "spd" in line)
    assert filter_at < watermark_at


def test_speed_fines_stream_has_no_lateness(spark, scratch_dir):
    land(f"{scratch_dir}/landing", [[(100, 1, 95, 1, 10)], [(10, 2, 99, 1, 10)]])
    from roadpulse.streaming.feed import read_feed

    run_available(sr.speed_fines_stream(read_feed(spark, f"{scratch_dir}/landing")), f"{scratch_dir}/o", f"{scratch_dir}/c")
    assert sorted(r.vid for r in spark.read.parquet(f"{scratch_dir}/o").collect()) == [1, 2]


def test_segment_minutes_emit_once_with_exact_distinct(spark, scratch_dir):
    land(f"{scratch_dir}/landing", [[(0, 1, 30, 5, 26400), (10, 1, 50, 5, 26500), (20, 2, 40, 5, 26600)], [(200, 3, 60, 5, 1)]])
    drain(spark, f"{scratch_dir}/landing")
    rows = run(spark, scratch_dir, sr.segment_minute_stats_stream).where(F.col("minute") == 0).collect()
    assert [(r.reports, r.vehicles, r.mean_spd) for r in rows] == [(3, 2, 40.0)]


def test_dedupe_keeps_first_arrival_even_within_one_batch(spark, scratch_dir):
    land(f"{scratch_dir}/landing", [[stop(100), stop(100)], [stop(100), stop(130, 2)], [(1000, 9, 50, 1, 100)]])
    drain(spark, f"{scratch_dir}/landing")
    rows = run(spark, scratch_dir, sr.dedupe_reports_stream).where(F.col("vid") == 1).collect()
    assert len(rows) == 1 and rows[0].first_arrived_at.replace(tzinfo=None) == BASE.tz_localize(None).to_pydatetime()


def test_keyed_tables_are_unchanged_by_a_replay(spark, scratch_dir, capsys):
    from roadpulse.streaming.feed import read_feed
    from roadpulse.streaming.tables import alerts_of_hours, merge_alerts, read_alert_table, read_latest_positions, upsert_latest_positions

    land(f"{scratch_dir}/landing", [[stop(t) for t in (0, 30)], [stop(t) for t in (60, 90, 120)], [(400, 2, 50, 3, 9)]])
    drain(spark, f"{scratch_dir}/landing")
    gate_feed(spark, f"{scratch_dir}/landing", f"{scratch_dir}/gate")
    snapshots = []
    for attempt in range(2):
        # The second pass replays every arrival from a fresh checkpoint into the same tables.
        alerts = sr.accident_alerts_stream(read_on_time(spark, f"{scratch_dir}/gate"))
        merge_alerts(spark, alerts, f"{scratch_dir}/alerts", f"{scratch_dir}/ck/alerts-{attempt}")
        feed = read_feed(spark, f"{scratch_dir}/landing")
        upsert_latest_positions(spark, feed.where(feed.time < 10**6), f"{scratch_dir}/latest", f"{scratch_dir}/ck/latest-{attempt}")
        snapshots.append(
            (
                sorted(tuple(r) for r in read_alert_table(spark, f"{scratch_dir}/alerts").collect()),
                sorted(tuple(r) for r in read_latest_positions(spark, f"{scratch_dir}/latest").collect()),
            )
        )
    assert snapshots[0] == snapshots[1]
    capsys.readouterr()
    alerts_of_hours(spark, f"{scratch_dir}/alerts", [0, 7]).explain()
    assert re.search(r"PartitionFilters: \[[^]]*hour", capsys.readouterr().out)
    assert [(r[0], r[1]) for r in snapshots[0][0]] == [(0, 90), (30, 120)]
    assert {r[1]: r[0] for r in snapshots[0][1]} == {1: 120, 2: 400}
