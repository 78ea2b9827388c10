"""The live job from text to text, and corrections for late reports. The report lines are made up for the tests."""

import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from roadpulse.plans.accidents import accident_alerts
from roadpulse.plans.fines import average_speed_fines
from roadpulse.plans.jobs import REPORT_NAMES, in_common_layout, read_report_files, three_reports
from roadpulse.schemas import FEED_SCHEMA, REPORT_SCHEMA
from roadpulse.streaming.complete import read_report_changes, run_complete_reports
from roadpulse.streaming.corrections import report_corrections, row_changes
from roadpulse.streaming.jobs import late_rows_dropped
from roadpulse.streaming.text_job import read_text_quarantine, run_reports_text_stream


def _line(t, vid, spd, seg, pos):
    return f"{t},{vid},{spd},0,1,0,{seg},{pos}"


# Nine arrivals: a stop, a fast crossing of the zone, a speeder whose report at 60 comes late, and broken lines.
ARRIVALS = [
    [_line(t, 1, 0, 1, 6000), _line(t, 3, 80, 52 + t // 30, 275000 + t * 45), " +9,x", ""]
    + ([_line(60, 4, 99, 7, 37000) + ",extra\r"] if t == 180 else [])
    for t in range(0, 270, 30)
]


def _land(folder: str, numbers: range) -> None:
    for i in numbers:
        for part in range(2):
            path = f"{folder}/at={i}"
            os.makedirs(path, exist_ok=True)
            with open(f"{path}/gate {part}.csv", "w", newline="") as f:
                f.write("\n".join(ARRIVALS[i][part::2]) + "\n")


def test_text_job_writes_the_same_reports_after_two_restarts(spark, scratch_dir):
    arrived = F.timestamp_seconds(F.regexp_extract("_metadata.file_path", "at=([0-9]+)", 1).cast("long") * 60)
    found = []
    for parts in ([(0, 9)], [(0, 4), (4, 6), (6, 9)]):
        base = f"{scratch_dir}/{len(parts)}"
        for start, end in parts:
            _land(f"{base}/in", range(start, end))
            counts = run_reports_text_stream(spark, f"{base}/in/at=*", f"{base}/out", arrived, ended=end == 9)
        rows = sorted(map(tuple, read_report_files(spark, f"{base}/out").collect()), key=repr)
        assert {r.report: r.rows for r in counts.collect()} == Counter(r[0] for r in rows)
        assert late_rows_dropped(spark, f"{base}/out") == 1
        rejected = Counter((os.path.basename(r.drop_file), r.line, r.reason) for r in read_text_quarantine(spark, f"{base}/out").collect())
        found.append((rows, rejected))
    assert found[0] == found[1]
    rows, rejected = found[0]
    assert Counter(r[0] for r in rows) == {"speedfines": 1, "avgspeedfines": 1, "accidents": 6}
    assert rejected == {("gate 0.csv", " +9,x", "too_few_fields"): 9, ("gate 1.csv", "", "too_few_fields"): 9}


def test_corrections_turn_live_results_into_complete_ones(spark):
    stops = [(t, 1, 0, 0, 1, 0, 1, 6000) for t in (0, 30, 60, 90, 120, 150)]
    zone = [(t, 2, 80, 0, 1, 0, 52 + t // 30, 275000 + t * 45) for t in (0, 30, 60, 90, 120)]
    late = [stops[1], zone[4], stops[3]]  # the last one repeats a stop and so breaks its run
    on_time = [*stops[:1], *stops[2:], *zone[:4], (0, 9, 0, 0, 1, 0, 1, 5)]
    table = lambda rows: spark.createDataFrame(rows, REPORT_SCHEMA)
    live, feed = table(on_time), table(on_time + late)
    changes = report_corrections(feed, table(late), average_speed_fines(live), accident_alerts(live)).collect()
    expected = [("add", "accidents", 0), ("add", "avgspeedfines", 0), ("withdraw", "accidents", 60)]
    assert sorted((r.action, r.report, r.time1) for r in changes) == expected
    assert report_corrections(live, table([]), average_speed_fines(live), accident_alerts(live)).count() == 0


def test_row_changes_count_repeats(spark):
    table = lambda rows: spark.createDataFrame(rows, "a int, b string")
    changes = row_changes(table([(1, None)] * 3 + [(2, "x")]), table([(1, None), (2, "x"), (2, "x"), (3, "y")])).collect()
    assert sorted(map(tuple, changes)) == [("add", 2, "x"), ("add", 3, "y"), ("withdraw", 1, None), ("withdraw", 1, None)]


def _complete_log(feed, arrivals):
    """What each arrival changes, found by computing the three reports anew after each."""
    log, before = Counter(), Counter()
    for at in arrivals:
        so_far = feed.where(F.col("arrived_at") <= at)
        after = Counter(tuple(r) for name, rows in three_reports(so_far).items() for r in in_common_layout(name, rows).collect())
        log.update({(at, "add", *r): n for r, n in (after - before).items()})
        log.update({(at, "withdraw", *r): n for r, n in (before - after).items()})
        before = after
    return log, before


def test_complete_job_logs_each_change_once_over_restarts(spark, scratch_dir):
    # Made up: a stop with a late report and a late repeat, a zone crossing that late reports join and lengthen, two headings, speeders.
    stop = [(t, 1, 0, 0, 1, 0, 1, 6000) for t in range(0, 180, 30)]
    zone = [(t, 0, 95 if t == 60 else 80, 0, 1, 0, 52 + t // 30, 275000 + t * 45) for t in range(0, 150, 30)]
    west = [(t, 0, 80, 0, 1, d, 56 - t // 30, 299000 - t * 45) for t, d in zip(range(0, 150, 30), (1, 2, 1, 1, 3))]
    batches = [stop[:3] + zone[:2], [stop[3], *zone[3:], *west], [stop[5], zone[2], zone[2]], [stop[4], (150, 0, 80, 0, 1, 0, 56, 300000)], [stop[2], west[4]]]
    at = [datetime(2027, 1, 6, 8, m) for m in range(len(batches))]
    feed = spark.createDataFrame([(at[i], *r) for i, rows in enumerate(batches) for r in rows], FEED_SCHEMA)
    expected, reports = _complete_log(feed, at)
    assert {r[1:3] for r in expected} == {("add", n) for n in REPORT_NAMES} | {("withdraw", "accidents"), ("withdraw", "avgspeedfines")}
    for name, parts in (("whole", [range(5)]), ("stopped", [range(2), range(2, 3), range(3, 5)])):
        for part in parts:
            feed.where(F.minute("arrived_at").isin(*part)).repartition(2).write.mode("append").parquet(f"{scratch_dir}/{name}/in")
            run_complete_reports(spark, f"{scratch_dir}/{name}/in", f"{scratch_dir}/{name}/out", ended=4 in part)
        assert Counter(map(tuple, read_report_changes(spark, f"{scratch_dir}/{name}/out").collect())) == expected
        assert Counter(map(tuple, read_report_files(spark, f"{scratch_dir}/{name}/out").collect())) == reports


def test_complete_job_sums_an_arrival_that_lands_in_parts(spark, scratch_dir):
    at = datetime(2027, 1, 6, 8)
    for times in ((0, 30, 60, 90), (30,)):
        rows = [(at, t, 1, 0, 0, 1, 0, 1, 6000) for t in times]
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/in")
        run_complete_reports(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert read_report_changes(spark, f"{scratch_dir}/out").count() == 0
