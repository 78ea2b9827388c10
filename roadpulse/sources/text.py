"""Raw text input: landed CSV files as (drop_file, line_no, line) rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def decoded_path(path: Column) -> Column:
    """Paths come back percent-encoded; a plus sign in a name stands for itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def lines_from_text(files: DataFrame, base: str = "") -> DataFrame:
    """Splits whole-file rows (``value`` plus ``_metadata``) into numbered lines.

    ``drop_file`` is the file path with the ``base`` prefix removed. A final
    newline does not make an extra empty line; any other empty line is kept.
    Carriage returns stay part of the line.
    """
    path = F.col("_metadata.file_path")
    prefix = base.rstrip("/") + "/" if base else ""
    # File paths come back as URIs (file:/..., hdfs://...), so find the base inside the path.
    at = F.instr(path, prefix)
    drop_file = F.when(F.lit(bool(prefix)) & (at > 0), F.expr(f"substring(_metadata.file_path, instr(_metadata.file_path, '{prefix}') + {len(prefix)})")).otherwise(path)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    exploded = files.select(decoded_path(drop_file).alias("drop_file"), F.posexplode(F.split(body, "\n", -1)).alias("i", "line"))
    return exploded.select("drop_file", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def read_lines(spark: SparkSession, path: str, streaming: bool = False, base: str | None = None) -> DataFrame:
    """Reads landed text files under ``path`` (a directory or glob) as numbered lines.

    Each file is read whole, so line numbers are exact; a file must fit in one
    task, which landed hourly files do. A missing path is an error in batch
    mode. With ``streaming`` each newly landed file is read once.
    """
    reader = spark.readStream if streaming else spark.read
    files = reader.format("text").option("wholetext", "true").load(path).select("value", "_metadata")
    return lines_from_text(files, base if base is not None else path)


def read_unnumbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files under ``path``, subfolders included, as (drop_file, line).

    Without line numbers, Spark can split a large file over many tasks. ``drop_file`` is the file's whole path.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    return reader.text(path).select(decoded_path(F.col("_metadata.file_path")).alias("drop_file"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files of any size under ``path`` as (drop_file, line_no, line), numbered from 1 in each file.

    Spark reads a large file in splits, each in one task and in order. The lines of every split are counted
    first; a running sum over a file's splits then says where each one starts, so no task sees a whole file.
    These starts, a row for each split, go to all tasks, and the lines stay where they are read. Only a line feed
    ends a line.
    """
    files = spark.read.option("lineSep", "\n").text(path)
    lines = files.select(
        decoded_path(F.col("_metadata.file_path")).alias("drop_file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    splits = lines.groupBy("drop_file", "split").agg(F.count("*").alias("lines"), F.min("at").alias("first"))
    earlier = Window.partitionBy("drop_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("drop_file", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("start"))
    numbered = lines.join(F.broadcast(starts), ["drop_file", "split"])
    return numbered.select("drop_file", (F.col("at") + F.col("start") + 1).alias("line_no"), "line")
