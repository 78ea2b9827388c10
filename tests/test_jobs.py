"""Whole jobs that write: reports as CSV, per-file runs, report lines, partitioned storage."""

import glob
import os

from roadpulse.plans.accidents import accident_alerts
from roadpulse.plans.fines import average_speed_fines, speed_fines
from roadpulse.plans.jobs import (
    read_report_files,
    run_reports,
    run_reports_per_file,
    run_reports_text,
    store_reports_partitioned,
    write_speed_fines_csv,
)
from tests.helpers import data_dir
from tests.rows import SPEED_INPUT, STOP_INPUT, ZONE_INPUT, reports_from_csv


def test_run_reports_writes_three_headerless_reports(spark, scratch_dir):
    reports = reports_from_csv(spark, SPEED_INPUT + ZONE_INPUT + STOP_INPUT)
    out = {r.report: r.rows for r in run_reports(spark, reports, scratch_dir).collect()}
    assert out == {
        "speedfines": speed_fines(reports).count(),
        "avgspeedfines": average_speed_fines(reports).count(),
        "accidents": accident_alerts(reports).count(),
    }
    first = spark.read.text(f"{scratch_dir}/accidents").first().value
    assert first.count(",") == 6 and not first.startswith("time")
    # A rerun replaces the outputs instead of adding to them.
    again = {r.report: r.rows for r in run_reports(spark, reports, scratch_dir).collect()}
    assert again == out


def test_report_csv_lines_single_file_and_rerun(spark, scratch_dir):
    reports = reports_from_csv(spark, SPEED_INPUT + "\n-30,6,99,0,1,0,3,1000")
    path = f"{scratch_dir}/speed"
    for _ in range(2):
        lines = sorted(r.line for r in write_speed_fines_csv(spark, reports, path, single_file=True).collect())
    assert lines == sorted(["0,2,0,10,0,91", "30,2,0,10,0,100", "30,3,2,99,1,95", "60,5,1,20,0,127", "60,5,1,20,0,127", "-30,6,0,3,0,99"])
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1


def test_store_partitioned_rerun_replaces(spark, scratch_dir):
    reports = reports_from_csv(spark, SPEED_INPUT + "\n-5,6,,0,,0,3,1000")
    path = f"{scratch_dir}/table"
    store_reports_partitioned(spark, reports, path)
    back = store_reports_partitioned(spark, reports, path)
    assert back.count() == reports.count()
    assert {r.hour for r in back.collect()} == {0, -1}
    assert os.path.isdir(os.path.join(path, "xway=0", "hour=-1"))


def test_per_file_runs(spark, scratch_dir):
    lines = [("ok.csv", i + 1, line) for i, line in enumerate(STOP_INPUT.strip().splitlines())]
    lines += [("bad.csv", 1, "0,1,95,0,1,0,10,52800"), ("bad.csv", 2, "not a report")]
    df = spark.createDataFrame(lines, "drop_file string, line_no int, line string")
    result = {r.drop_file: r for r in run_reports_per_file(spark, df, scratch_dir).collect()}
    assert result["bad.csv"].status == "failed" and result["bad.csv"].speed_fines is None
    assert result["ok.csv"].status == "ok" and result["ok.csv"].accidents == 9 and result["ok.csv"].speed_fines == 0
    assert glob.glob(os.path.join(scratch_dir, "accidents.csv", "drop_file=ok.csv", "part-*"))
    assert not glob.glob(os.path.join(scratch_dir, "accidents.csv", "drop_file=bad.csv"))
    # A run without speeding still writes its report.
    (empty,) = glob.glob(os.path.join(scratch_dir, "speedfines.csv", "drop_file=ok.csv", "part-*"))
    assert os.path.getsize(empty) == 0


def test_text_to_text(spark, scratch_dir):
    stops = [f"{t},3,0,0,1,0,26,139158" for t in range(870, 1081, 30)]
    os.makedirs(f"{scratch_dir}/in/gateway 1")
    # The run of stops spans two files; the third file holds a broken line made up for the test.
    files = {"a+b.csv": stops[:3], "gateway 1/b.csv": stops[3:], "bad.csv": ["0,1,95,0,1,0,10,52800", "0,1,fast"]}
    for name, lines in files.items():
        with open(f"{scratch_dir}/in/{name}", "w") as out:
            out.write("\n".join(lines) + "\n")
    for _ in range(2):  # the second run replaces the files
        rows = {r.report: r.rows for r in run_reports_text(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()}
    assert rows == {"speedfines": 0, "avgspeedfines": 0, "accidents": 5}
    with open(f"{scratch_dir}/out/accidents.csv") as found:
        assert sorted(found.read().split()) == sorted(f"{t},{t + 90},3,0,26,0,139158" for t in range(870, 991, 30))
    assert os.path.getsize(f"{scratch_dir}/out/speedfines.csv") == 0
    assert sorted(f for f in os.listdir(f"{scratch_dir}/out") if not f.startswith(".")) == [
        "accidents.csv", "avgspeedfines.csv", "rejected_files", "speedfines.csv",
    ]
    (left_out,) = spark.read.text(f"{scratch_dir}/out/rejected_files").collect()
    assert left_out.value.endswith("/in/bad.csv")
    assert read_report_files(spark, f"{scratch_dir}/out").where("report = 'accidents' and seg = 26").count() == 5


def test_run_reports_on_table_matches_queries(spark, scratch_dir):
    reports = spark.read.parquet(os.path.join(data_dir("sf0.001"), "position_reports.parquet"))
    out = {r.report: r.rows for r in run_reports(spark, reports, scratch_dir).collect()}
    assert out["speedfines"] == speed_fines(reports).count()
    assert out["accidents"] == accident_alerts(reports).count()
