"""Fixed schemas and column orders of reports, outputs and raw inputs."""

from pyspark.sql import types as T

# Position report layout, in file order: time, vid, spd, xway, lane, dir, seg, pos.
REPORT_COLUMNS = ["time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("time", T.IntegerType()),
        T.StructField("vid", T.IntegerType()),
        T.StructField("spd", T.ByteType()),
        T.StructField("xway", T.IntegerType()),
        T.StructField("lane", T.ByteType()),
        T.StructField("dir", T.ByteType()),
        T.StructField("seg", T.ByteType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

FEED_SCHEMA = T.StructType([T.StructField("arrived_at", T.TimestampType())] + list(REPORT_SCHEMA.fields))

LINES_SCHEMA = T.StructType(
    [
        T.StructField("drop_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Output layouts of the three reports.
SPEED_FINE_COLUMNS = ["time", "vid", "xway", "seg", "dir", "spd"]
AVERAGE_SPEED_FINE_COLUMNS = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]
ACCIDENT_COLUMNS = ["time1", "time2", "vid", "xway", "seg", "dir", "pos"]
SESSION_COLUMNS = ["time1", "time2", "vid", "xway", "dir", "pos1", "pos2", "seg1", "seg2"]

# Accident key: a stopped vehicle at one place. Lane is deliberately not part of it.
STOP_KEY = ["vid", "xway", "dir", "seg", "pos"]
