"""Set operations."""

from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Unions any number of frames by column name, keeping duplicates.

    One input passes through unchanged; none is an error.
    """
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), dfs)
