"""Shared helpers: a local Spark session, DuckDB views over the tables, multiset comparison."""

import math
import os
from collections import Counter

import duckdb

TABLES = ("position_reports", "report_feed", "report_lines", "landed_lines", "vehicle_registry")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits: int = 6):
    a = as_multiset(actual, digits)
    e = as_multiset(expected, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:5]}, extra sample {list(extra)[:5]}"
    )


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
