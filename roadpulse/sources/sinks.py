"""Report output: headerless CSV that replaces earlier output at its path."""

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes ``df`` as headerless comma-separated text, replacing what ``path`` held.

    Numbers are written as plain decimals without quotes. ``single_file``
    gathers the rows into one task so the output is exactly one part file; use
    it only for reports small enough for one task. ``repartition(1)`` is used
    rather than ``coalesce(1)`` so the upstream stages keep their parallelism.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", "false").csv(path)
