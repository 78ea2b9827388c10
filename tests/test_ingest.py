"""Strict ingest rule, quarantine reasons and file verdicts on hand-written lines."""

from pyspark.sql import functions as F

from roadpulse.sources.ingest import (
    file_validation_summary,
    ingest_strict,
    ingest_valid,
    parse_report_lines,
    quarantine,
)
from roadpulse.sources.text import read_numbered_lines

# Raw lines made up for the test, covering accepted oddities and rejects.
LINES = [
    ("a.csv", "0 , 1 ,91,0,1,0,10,52800", None, None),
    ("a.csv", "0,1,+91,0,1,0,10,52800", None, None),
    ("a.csv", "0,1,91,0,1,0,10,52800,x", None, None),
    ("a.csv", "0,1,91,0,1,0,10,52800,,,", None, None),
    ("a.csv", "0,1,91,0,1,0,10,52800\r", None, None),
    ("a.csv", "\t-5,007,91,0,1,0,10,52800", None, None),
    ("b.csv", "0,1,91,0,1,0,10", "too_few_fields", None),
    ("b.csv", "0,1,128,0,1,0,10,52800", "bad_field", 2),
    ("b.csv", "0,1,91.0,0,1,0,10,52800", "bad_field", 2),
    ("b.csv", "0,1,,0,1,0,10,52800", "bad_field", 2),
    ("b.csv", '0,1,"91",0,1,0,10,52800', "bad_field", 2),
    ("b.csv", "", "too_few_fields", None),
    ("b.csv", "0,1,91,0,x,0,10,52800", "bad_field", 4),
    ("b.csv", "," * 6000, "too_few_fields", None),
    ("b.csv", "0,1,91,0,1,0,10, 52800", "bad_field", 7),
    ("b.csv", "99999999999999999999,1,1,1,1,1,1,1", "bad_field", 0),
    ("b.csv", "time,vid,spd,xway,lane,dir,seg,pos", "bad_field", 0),
    ("b.csv", "0,1,--5,0,1,0,10,52800", "bad_field", 2),
    ("b.csv", "0,1,9,0,1,0,10,2147483648", "bad_field", 7),
]


def _lines(spark):
    rows = [(f, i + 1, line) for i, (f, line, _, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "drop_file string, line_no int, line string")


def test_reasons_and_first_failing_field(spark):
    got = {r.line_no: (r.reason, r.field) for r in parse_report_lines(_lines(spark)).collect()}
    for i, (_, _, reason, field) in enumerate(LINES):
        assert got[i + 1] == (reason, field), LINES[i]


def test_accepted_values_are_typed(spark):
    rows = {r.line_no: r for r in ingest_valid(_lines(spark)).collect()}
    assert rows[6].time == -5 and rows[6].vid == 7 and rows[2].spd == 91
    assert ingest_valid(_lines(spark)).schema["spd"].dataType.simpleString() == "tinyint"


def test_accepted_and_rejected_partition_the_lines(spark):
    lines = _lines(spark)
    assert ingest_valid(lines).count() + quarantine(parse_report_lines(lines)).count() == lines.count()


def test_strict_ingest_fails_whole_files(spark):
    strict = ingest_strict(_lines(spark))
    assert {r.drop_file for r in strict.select("drop_file").distinct().collect()} == {"a.csv"}
    summary = {r.drop_file: r for r in file_validation_summary(_lines(spark)).collect()}
    assert summary["a.csv"].status == "ok" and summary["b.csv"].status == "failed"
    b = summary["b.csv"]
    assert b.too_few_fields + b.bad_field == b.rejected and b.accepted + b.rejected == b.lines


def test_quarantine_keeps_line_text(spark):
    q = quarantine(parse_report_lines(_lines(spark))).where(F.col("reason") == "too_few_fields")
    assert "" in {r.line for r in q.collect()}


def test_lines_of_a_file_read_in_many_splits_are_numbered_without_gaps(spark, scratch_dir):
    lines = [["", "a\r", "é" * 50, "1,2", "x" * (i % 97)][i % 5] for i in range(4000)]
    for name, count in (("one", 4000), ("two", 7), ("empty", 0)):
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines[:count]))
    settings = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "100"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = read_numbered_lines(spark, scratch_dir)
        assert rows.rdd.getNumPartitions() >= 8
        found = {}
        for r in rows.collect():
            found.setdefault(r.drop_file.rsplit("/", 1)[1], []).append((r.line_no, r.line))
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert {name: sorted(rows) for name, rows in found.items()} == {"one": list(enumerate(lines, 1)), "two": list(enumerate(lines[:7], 1))}
