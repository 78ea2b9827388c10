"""Running streaming queries to the end of the landed input, with restartable state."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available(
    df: DataFrame, out_path: str, checkpoint: str, fmt: str = "parquet", options: dict | None = None
) -> StreamingQuery:
    """Appends ``df`` to ``out_path`` for all input landed so far, then stops.

    Progress and state live in ``checkpoint``; running again resumes after
    the last committed micro-batch, so every row is written exactly once.
    """
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    query = writer.trigger(availableNow=True).start(out_path)
    query.awaitTermination()
    return query


def run_batches(df: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Runs ``handler(batch_df, epoch_id)`` for each micro-batch of the landed input, then stops."""
    query = (
        df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


STATE_DDL = "batch bigint, watermark timestamp, operator string, state_rows bigint, state_bytes bigint, late_rows bigint"


def state_sizes(query: StreamingQuery) -> list[tuple]:
    """What each stateful operator of a query held after each of its last batches, in the order of STATE_DDL.

    ``late_rows`` counts what the operator dropped below the watermark in that batch.
    """
    sizes = []
    for progress in query.recentProgress:
        mark = (progress.get("eventTime") or {}).get("watermark")
        at = None if mark is None else datetime.fromisoformat(mark)
        for number, op in enumerate(progress.get("stateOperators") or []):
            name = f"{number}: {op['operatorName']}"
            sizes.append((progress["batchId"], at, name, op["numRowsTotal"], op["memoryUsedBytes"], op["numRowsDroppedByWatermark"]))
    return sizes
