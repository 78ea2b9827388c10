"""Small hand-built inputs for the golden tests (rows written for these tests)."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schemas import REPORT_SCHEMA


def reports_from_csv(spark: SparkSession, text: str) -> DataFrame:
    rows = []
    for line in text.strip().splitlines():
        if not line.strip():
            continue
        vals = [int(v) if v != "" else None for v in line.split(",")]
        rows.append(tuple(vals))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def csv_rows(text: str) -> list[tuple]:
    out = []
    for line in text.strip().splitlines():
        out.append(tuple(float(v) if "." in v else int(v) for v in line.split(",")))
    return out


SPEED_INPUT = """
0,1,90,0,1,0,10,52800
0,2,91,0,1,0,10,52900
30,2,100,0,4,0,10,54200
30,3,95,2,0,1,99,527999
30,4,0,1,2,1,0,0
60,5,127,1,3,0,20,105600
60,5,127,1,3,0,20,105600
"""

SPEED_EXPECTED = """
0,2,0,10,0,91
30,2,0,10,0,100
30,3,2,99,1,95
60,5,1,20,0,127
60,5,1,20,0,127
"""

ZONE_INPUT = """
0,10,70,0,1,0,51,274000
30,10,70,0,1,0,52,275000
60,10,70,0,1,0,52,279000
90,10,70,0,1,0,54,287000
120,10,70,0,1,0,56,296000
150,10,70,0,1,0,56,300000
180,10,70,0,1,0,57,302000
0,11,70,1,1,1,56,300000
30,11,70,1,1,1,54,287000
60,11,70,1,1,1,52,276000
0,12,70,0,1,0,52,275000
30,12,70,0,1,0,54,287000
0,13,70,0,1,0,55,291000
30,13,70,0,1,0,56,296000
0,14,70,0,1,0,52,275000
31,14,70,0,1,0,56,296000
0,15,70,0,1,0,53,280000
30,15,70,0,1,0,52,279000
60,15,70,0,1,0,56,296000
0,16,70,0,1,2,56,297000
30,16,70,0,1,1,52,279000
0,17,70,0,1,0,56,296000
30,17,70,0,1,0,52,275000
0,18,70,0,1,0,52,275000
30,18,70,1,1,0,56,296000
0,19,70,0,1,0,52,275000
30,19,70,0,1,0,56,296000
600,19,70,0,1,0,52,278000
630,19,70,0,1,0,56,296000
0,20,70,0,1,0,52,275000
30,20,70,0,1,0,56,296000
60,20,70,0,1,0,55,295000
0,21,99,0,1,0,52,275000
30,21,99,0,1,0,56,275804
0,22,10,0,1,0,52,275000
30,22,10,0,1,0,56,275805
0,23,70,0,1,0,52,275000
0,24,70,0,1,0,52,275000
30,24,70,0,1,0,56,300000
60,24,70,0,1,0,56,296000
"""

ZONE_EXPECTED = """
30,150,10,0,0,466.029167
0,60,11,1,1,894.776
0,30,16,0,2,1342.164
0,30,19,0,0,1565.858
600,630,19,0,0,1342.164
0,30,22,0,0,60.024557
0,60,24,0,0,782.929
"""

STOP_INPUT = """
870,3,0,0,1,0,26,139158
900,3,0,0,1,0,26,139158
930,3,0,0,1,0,26,139158
960,3,0,0,1,0,26,139158
990,3,0,0,1,0,26,139158
1020,3,0,0,1,0,26,139158
1050,3,0,0,1,0,26,139158
1080,3,0,0,1,0,26,139158
0,30,0,0,1,0,1,6000
30,30,0,0,1,0,1,6000
60,30,0,0,1,0,1,6000
0,31,0,0,1,0,1,6000
30,31,0,0,1,0,1,6000
60,31,0,0,1,0,1,6000
120,31,0,0,1,0,1,6000
0,32,5,0,1,0,1,6000
30,32,0,0,1,0,1,6000
60,32,0,0,1,0,1,6000
90,32,0,0,1,0,1,6000
0,33,0,2,1,1,1,6000
30,33,0,2,2,1,1,6000
60,33,0,2,3,1,1,6000
90,33,0,2,4,1,1,6000
0,34,0,0,1,0,1,6000
30,34,0,0,1,0,1,6000
60,34,0,0,1,0,1,6001
90,34,0,0,1,0,1,6001
0,35,0,0,1,0,1,6000
30,35,0,0,1,0,1,6000
30,35,0,0,1,0,1,6000
60,35,0,0,1,0,1,6000
90,35,0,0,1,0,1,6000
120,35,0,0,1,0,1,6000
0,36,0,0,1,0,1,6000
20,36,0,0,1,0,1,6000
60,36,0,0,1,0,1,6000
90,36,0,0,1,0,1,6000
0,37,0,0,1,0,1,6000
30,37,0,0,1,0,1,6000
45,37,20,0,1,0,1,6100
60,37,0,0,1,0,1,6000
90,37,0,0,1,0,1,6000
2,38,0,0,1,0,1,6000
17,38,0,0,1,0,1,6000
47,38,0,0,1,0,1,6000
77,38,0,0,1,0,1,6000
107,38,0,0,1,0,1,6000
"""

STOP_EXPECTED = """
870,960,3,0,26,0,139158
900,990,3,0,26,0,139158
930,1020,3,0,26,0,139158
960,1050,3,0,26,0,139158
990,1080,3,0,26,0,139158
0,90,33,2,1,1,6000
30,120,35,0,1,0,6000
0,90,37,0,1,0,6000
17,107,38,0,1,0,6000
"""
