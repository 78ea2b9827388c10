"""Strict typed ingest of raw report lines, with a quarantine for rejected lines.

The parse rule: split the line at every comma and drop trailing empty fields;
fewer than eight fields rejects the line (``too_few_fields``). Each of the
first eight fields, stripped of leading and trailing characters with code at
most U+0020, must be an optional sign and one or more ASCII digits within its
type: INT for time, vid, xway, pos and TINYINT for spd, lane, dir, seg.
Otherwise the line is rejected (``bad_field``) and the first failing field's
zero-based index is recorded. Fields after the eighth are ignored.

Spark's CSV reader accepts quoted numbers and empty fields and skips blank
lines, so the rule is written as column expressions over the raw text. The
whole parse is one projection inside whole-stage codegen; the strict,
file-failing variant removes failed files with an anti join against the
(small) set of failed file names instead of shuffling every line by file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import REPORT_COLUMNS
from roadpulse.sources.tables import read_report_lines

# Type range of each report field, in file order.
FIELD_RANGES = [
    ("time", "int", -(2**31), 2**31 - 1),
    ("vid", "int", -(2**31), 2**31 - 1),
    ("spd", "tinyint", -128, 127),
    ("xway", "int", -(2**31), 2**31 - 1),
    ("lane", "tinyint", -128, 127),
    ("dir", "tinyint", -128, 127),
    ("seg", "tinyint", -128, 127),
    ("pos", "int", -(2**31), 2**31 - 1),
]

# Characters stripped from both ends of a field: every code point up to U+0020.
_CONTROL_OR_SPACE = "".join(chr(c) for c in range(0x21))
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def parse_report_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the eight typed fields plus ``reason`` and ``field`` (both null for an accepted line).

    The rule runs in stages (fields, trimmed texts, numbers) so each line is
    split and each field trimmed once. The verdict is then attached through
    ``inline`` of a one-row array: filters on ``reason`` stay above that
    generator instead of being pushed below it with the whole parse copied
    into the predicate.
    """
    # Dropping trailing commas drops the trailing empty fields; rtrim is linear in
    # the line length, also for junk lines of thousands of commas.
    staged = lines.withColumn("_fields", F.split(F.rtrim(F.col(line_col), F.lit(",")), ",", -1))
    staged = staged.select(
        "*",
        F.size("_fields").alias("_n"),
        *[F.btrim(F.get(F.col("_fields"), i), F.lit(_CONTROL_OR_SPACE)).alias(f"_t{i}") for i in range(8)],
    )
    staged = staged.select(
        "*",
        *[F.when(F.col(f"_t{i}").rlike(_SIGNED_DIGITS), F.col(f"_t{i}").try_cast("long")).alias(f"_v{i}") for i in range(8)],
    )
    valid = [F.coalesce(F.col(f"_v{i}").between(lo, hi), F.lit(False)) for i, (_, _, lo, hi) in enumerate(FIELD_RANGES)]
    first_bad = F.coalesce(*[F.when(~ok, F.lit(i)) for i, ok in enumerate(valid)])
    too_few = F.col("_n") < 8
    verdict = F.struct(
        *[F.when(ok, F.col(f"_v{i}").cast(typ)).alias(name) for i, (ok, (name, typ, _, _)) in enumerate(zip(valid, FIELD_RANGES))],
        F.when(too_few, F.lit("too_few_fields")).when(first_bad.isNotNull(), F.lit("bad_field")).alias("reason"),
        F.when(~too_few, first_bad).cast("int").alias("field"),
    )
    return staged.select(*lines.columns, F.inline(F.array(verdict)))


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed reports keyed by (drop_file, line_no)."""
    return parsed.where(F.col("reason").isNull()).select("drop_file", "line_no", *REPORT_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines, unchanged, with their reason and first failing field."""
    return parsed.where(F.col("reason").isNotNull()).select("drop_file", "line_no", "line", "reason", "field")


def ingest_valid(lines: DataFrame) -> DataFrame:
    """Lenient ingest: every accepted line of every file."""
    return accepted_lines(parse_report_lines(lines))


def ingest_strict(lines: DataFrame) -> DataFrame:
    """Strict ingest: a file with any rejected line yields no rows at all."""
    parsed = parse_report_lines(lines)
    failed_files = parsed.where(F.col("reason").isNotNull()).select("drop_file").distinct()
    return accepted_lines(parsed).join(failed_files, "drop_file", "left_anti")


def ingest_with_quarantine(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Writes rejected lines to ``quarantine_path`` (Parquet, replaced) and returns accepted reports."""
    parsed = parse_report_lines(lines)
    quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)
    return accepted_lines(parsed)


def file_validation_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, accepted, rejected by reason, and whether strict ingest accepts it."""
    parsed = parse_report_lines(lines)
    summary = parsed.groupBy("drop_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason") == "too_few_fields").alias("too_few_fields"),
        F.count_if(F.col("reason") == "bad_field").alias("bad_field"),
    )
    return summary.withColumn("status", F.when(F.col("rejected") == 0, "ok").otherwise("failed"))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line by its number: its report, or the reason for its rejection and its text.

    Returns line_no, the eight report fields, reason and rejected_line. Either the fields are null or the last two are.
    """
    parsed = parse_report_lines(lines)
    accepted = F.col("reason").isNull()
    return parsed.select("line_no", *[F.when(accepted, F.col(c)).alias(c) for c in REPORT_COLUMNS], "reason", F.when(~accepted, F.col("line")).alias("rejected_line"))


def ingest_report_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_strict(read_report_lines(spark, tables_dir))


def quarantine_report_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(parse_report_lines(read_report_lines(spark, tables_dir)))


def file_validation_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_validation_summary(read_report_lines(spark, tables_dir))


def ingest_valid_report_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadpulse.session import run_dir

    out = run_dir(spark, "ingest")
    return ingest_with_quarantine(read_report_lines(spark, tables_dir), f"{out}/quarantine")


# The parse rule in SQL: one row per raw line with reason and first failing field.
PARSED_REPORT_LINES_SQL = """
WITH s AS (
  SELECT drop_file, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM report_lines
), t AS (
  SELECT *, len(f) AS n,
    list_transform(range(1, 9), lambda i: regexp_replace(coalesce(f[i], ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))
      AS v
  FROM s
), c AS (
  SELECT *, list_transform(range(1, 9), lambda i:
      CASE WHEN regexp_full_match(v[i], '[+-]?[0-9]+') THEN TRY_CAST(v[i] AS BIGINT) END) AS num
  FROM t
), ok AS (
  SELECT *, [
    num[1] BETWEEN -2147483648 AND 2147483647, num[2] BETWEEN -2147483648 AND 2147483647,
    num[3] BETWEEN -128 AND 127, num[4] BETWEEN -2147483648 AND 2147483647,
    num[5] BETWEEN -128 AND 127, num[6] BETWEEN -128 AND 127, num[7] BETWEEN -128 AND 127,
    num[8] BETWEEN -2147483648 AND 2147483647] AS good
  FROM c
)
SELECT drop_file, line_no, line,
  CASE WHEN n < 8 THEN 'too_few_fields'
       WHEN list_position(list_transform(good, lambda x: coalesce(x, false)), false) IS NOT NULL THEN 'bad_field' END
    AS reason,
  CASE WHEN n >= 8 THEN CAST(list_position(list_transform(good, lambda x: coalesce(x, false)), false) - 1 AS INTEGER) END
    AS field,
  TRY_CAST(num[1] AS INTEGER) AS time, TRY_CAST(num[2] AS INTEGER) AS vid, TRY_CAST(num[3] AS TINYINT) AS spd,
  TRY_CAST(num[4] AS INTEGER) AS xway, TRY_CAST(num[5] AS TINYINT) AS lane, TRY_CAST(num[6] AS TINYINT) AS dir,
  TRY_CAST(num[7] AS TINYINT) AS seg, TRY_CAST(num[8] AS INTEGER) AS pos
FROM ok
"""

QUARANTINE_REPORT_LINES_SQL = (
    "WITH p AS (" + PARSED_REPORT_LINES_SQL + ") SELECT drop_file, line_no, line, reason, field FROM p"
    " WHERE reason IS NOT NULL"
)

INGEST_VALID_REPORT_LINES_SQL = (
    "WITH p AS (" + PARSED_REPORT_LINES_SQL + ") SELECT drop_file, line_no, time, vid, spd, xway, lane, dir, seg,"
    " pos FROM p WHERE reason IS NULL"
)

INGEST_REPORT_LINES_SQL = (
    "WITH p AS (" + PARSED_REPORT_LINES_SQL + ") SELECT drop_file, line_no, time, vid, spd, xway, lane, dir, seg,"
    " pos FROM p WHERE reason IS NULL AND drop_file NOT IN (SELECT drop_file FROM p WHERE reason IS NOT NULL)"
)

FILE_VALIDATION_SUMMARY_SQL = (
    "WITH p AS (" + PARSED_REPORT_LINES_SQL + ") SELECT drop_file, COUNT(*) AS lines,"
    " COUNT(*) FILTER (WHERE reason IS NULL) AS accepted, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected,"
    " COUNT(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,"
    " COUNT(*) FILTER (WHERE reason = 'bad_field') AS bad_field,"
    " CASE WHEN COUNT(*) FILTER (WHERE reason IS NOT NULL) = 0 THEN 'ok' ELSE 'failed' END AS status"
    " FROM p GROUP BY drop_file"
)

# All lines as one file, in the order of their files and numbers.
INGEST_ARCHIVE_FILE_SQL = (
    "WITH p AS (" + PARSED_REPORT_LINES_SQL + ") SELECT row_number() OVER (ORDER BY drop_file, p.line_no) AS line_no, "
    + ", ".join(f"CASE WHEN reason IS NULL THEN {c} END AS {c}" for c in REPORT_COLUMNS)
    + ", reason, CASE WHEN reason IS NOT NULL THEN line END AS rejected_line FROM p"
)
