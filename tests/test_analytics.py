"""Approximate sketches, connected groups, forecast accuracy, abnormal driving and plan shapes."""

import random

from pyspark.sql import functions as F

from roadpulse.operators.graph import connected_components
from roadpulse.plans import approx, behaviour, fines, forecast
from roadpulse.plans.accidents import accident_alerts
from roadpulse.sources.tables import read_reports
from tests.helpers import data_dir
from tests.rows import reports_from_csv


def test_distinct_vehicle_estimates_within_tolerance(spark):
    reports = read_reports(spark, data_dir("odd"))
    est = {(r.xway, r.east, r.seg): r.vehicles_approx for r in approx.distinct_vehicles_per_segment_approx(reports).collect()}
    exact = reports.groupBy("xway", (F.col("dir") == 0).alias("east"), "seg").agg(F.count_distinct("vid").alias("n"))
    for r in exact.collect():
        assert abs(est[(r.xway, r.east, r.seg)] - r.n) <= 0.05 * r.n


def test_speed_quantiles_are_observed_values_near_rank(spark):
    reports = read_reports(spark, data_dir("sf0.001"))
    got = {(r.xway, r.east, r.seg): r for r in approx.speed_quantiles_approx(reports).collect()}
    pdf = reports.where(F.col("spd").isNotNull()).select("xway", (F.col("dir") == 0).alias("east"), "seg", "spd").toPandas()
    for key, grp in pdf.groupby(["xway", "east", "seg"]):
        vals = sorted(grp["spd"].tolist())
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[key], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_heavy_hitters_include_the_shared_id(spark):
    reports = read_reports(spark, data_dir("sf0.001"))
    n = reports.count()
    hits = {r.vid: r.reports_approx for r in approx.heavy_hitter_vehicles(reports).collect()}
    counts = {r.vid: r["count"] for r in reports.groupBy("vid").count().collect()}
    for vid, c in counts.items():
        if c >= 0.01 * n:
            assert vid in hits and abs(hits[vid] - c) <= 0.05 * c
        if c < 0.005 * n:
            assert vid not in hits


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(70, 99)]
    verts = list(range(100))
    parent = list(range(100))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    expected = {}
    for v in verts:
        expected.setdefault(find(v), set()).add(v)
    labels = connected_components(
        spark.createDataFrame([(v,) for v in verts], "id long"), spark.createDataFrame(edges, "src long, dst long")
    ).collect()
    got = {}
    for r in labels:
        got.setdefault(r.component, set()).add(r.id)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))
    assert all(r.component == min(got[r.component]) for r in labels)


def test_forecast_beats_global_mean_on_held_out_minutes(spark):
    reports = read_reports(spark, data_dir("sf0.01"))
    f = forecast.segment_speed_forecast(reports).where((F.col("horizon") == 1) & F.col("actual_spd").isNotNull())
    seg_mean = forecast.minute_speeds(reports).groupBy("xway", "east", "seg").agg(F.avg("mean_spd").alias("seg_mean"))
    scored = f.join(seg_mean, ["xway", "east", "seg"]).agg(
        F.avg(F.abs(F.col("forecast_spd") - F.col("actual_spd"))).alias("model"),
        F.avg(F.abs(F.col("seg_mean") - F.col("actual_spd"))).alias("baseline"),
    ).first()
    assert scored.model < scored.baseline


def test_abnormal_driver_is_flagged(spark):
    # Twenty vehicles drive 50 mph together; vehicle 99 drives 120 mph among them (made-up rows).
    rows = []
    for t in range(0, 600, 30):
        for vid in range(1, 21):
            rows.append(f"{t},{vid},50,0,1,0,10,{52800 + vid}")
        rows.append(f"{t},99,120,0,1,0,10,52900")
    out = {r.vid: r for r in behaviour.abnormal_driving_vehicles(reports_from_csv(spark, "\n".join(rows))).collect()}
    assert out[99].abnormal and not any(out[v].abnormal for v in range(1, 21))


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_plans_stay_in_the_jvm_and_shuffle_little(spark, capsys):
    reports = read_reports(spark, data_dir("sf0.001"))
    q1 = _plan(fines.speed_fines(reports), capsys)
    assert "Exchange" not in q1 and "PushedFilters: [IsNotNull(spd), GreaterThan(spd,90)]" in q1
    assert "ReadSchema: struct<time:int,vid:int,spd:tinyint,xway:int,dir:tinyint,seg:tinyint>" in q1
    for df in (fines.average_speed_fines(reports), accident_alerts(reports)):
        text = _plan(df, capsys)
        assert "EvalPython" not in text and "SortAggregate" not in text
        assert text.count("Exchange hashpartitioning") <= 2


def test_results_ignore_input_partitioning(spark):
    reports = read_reports(spark, data_dir("sf0.001"))
    shuffled = reports.repartition(7, F.rand(3))
    for build in (fines.average_speed_fines, accident_alerts, fines.crossing_sessions):
        assert sorted(map(tuple, build(reports).collect())) == sorted(map(tuple, build(shuffled).collect()))
