"""Single named files on any storage that Spark can write to."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """A path and its file system."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def file_exists(spark: SparkSession, path: str) -> bool:
    fs, where = _located(spark, path)
    return bool(fs.exists(where))


def write_empty_file(spark: SparkSession, path: str) -> None:
    """Makes ``path`` an empty file, replacing an earlier file of that name."""
    fs, where = _located(spark, path)
    fs.create(where, True).close()


def write_csv_file(df: DataFrame, path: str) -> None:
    """Writes ``df`` as one headerless CSV file named ``path``, replacing an earlier file of that name.

    The file is written whole beside its place and then renamed, so readers never see half of it. All rows
    pass through one task; for a report too large for that, write a folder. No rows give an empty file.
    """
    spark = df.sparkSession
    staging = f"{path}-{uuid.uuid4().hex[:12]}.tmp"
    df.repartition(1).write.option("header", "false").csv(staging)
    fs, folder = _located(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    if parts:
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename = getattr(hadoop, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        target = fs.makeQualified(hadoop.Path(path))
        hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(parts[0], target, options)
    else:
        write_empty_file(spark, path)
    fs.delete(folder, True)


def replace_table(df: DataFrame, path: str) -> None:
    """Replaces the Parquet table at ``path`` by ``df``, which may read that same table.

    The rows are first written whole to a folder beside it. That folder is deleted at the end; after a stop
    halfway it is still there and complete, named ``<path>-<id>.tmp``.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}-{uuid.uuid4().hex[:12]}.tmp"
    df.write.parquet(staging)
    spark.read.schema(df.schema).parquet(staging).write.mode("overwrite").parquet(path)
    fs, folder = _located(spark, staging)
    fs.delete(folder, True)
