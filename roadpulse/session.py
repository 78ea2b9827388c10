"""Session helpers: a configured SparkSession and run folders in the shared checkpoint location."""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task takes from a shuffle made by ``dealt_out``, on average.
ROWS_PER_TASK = 1_000_000


def build_session(master: str | None = None, app_name: str = "roadpulse", **conf: str) -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE on, UI off unless asked."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session names none, a fresh local folder is created and
    registered as the checkpoint directory. On a cluster that is an error, as
    executors do not see each other's folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="roadpulse-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "rdd"))
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run's outputs under the shared folder."""
    return f"{shared_dir(spark)}/roadpulse-runs/{name}-{uuid.uuid4().hex[:12]}"


def dealt_out(rows: DataFrame, *keys: str, of: DataFrame | None = None) -> DataFrame:
    """``rows`` shuffled by ``keys`` over so many tasks that the memory of each stays the same for any size.

    ``of`` is a frame with about as many rows that is cheaper to count, such as the table that they come from.
    """
    spark = rows.sparkSession
    tasks = 1 + (rows if of is None else of).count() // ROWS_PER_TASK
    return rows.repartition(max(tasks, spark.sparkContext.defaultParallelism), *keys)
