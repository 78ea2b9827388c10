"""The live job without losses: reports follow every arrival, and late reports correct what was said before.

No report is dropped as late, so nothing waits for a watermark. Each key keeps its history as state: one entry
for each second in which it reported, however many devices share the key. An arrival updates the histories it
touches, and whatever it changes in their alerts and fines is logged at once, as a row that is added or
withdrawn. Histories have to be kept as long as late reports may come; on a large feed keep them in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse.functions.columns import east, progress
from roadpulse.operators.filters import as_report, complete_crossings, in_zone, over_average_speed, over_speed, stopped
from roadpulse.operators.sessions import decode_endpoint, endpoint_code, with_average_speed, with_travel
from roadpulse.operators.setops import union_all
from roadpulse.plans.jobs import REPORT_NAMES, in_common_layout
from roadpulse.schemas import ACCIDENT_COLUMNS, AVERAGE_SPEED_FINE_COLUMNS, SPEED_FINE_COLUMNS, STOP_KEY
from roadpulse.sources.files import write_csv_file
from roadpulse.streaming.corrections import action_of, net_rows
from roadpulse.streaming.feed import read_feed
from roadpulse.streaming.runner import run_available

# A history has a row for each distinct time of a key: time, least and greatest code, number of reports.
_NO_HISTORY = np.zeros((0, 4), np.int64)
#: What is found in a history: (time1, time2, first code, last code).
Found = set[tuple[int, int, int, int]]


def _merged(*histories: np.ndarray) -> np.ndarray:
    rows = np.concatenate(histories)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[0, 0] - 1))
    reduced = (np.minimum, np.maximum, np.add)
    return np.column_stack([rows[starts, 0], *(f.reduceat(rows[:, i + 1], starts) for i, f in enumerate(reduced))])


def runs_in(history: np.ndarray, n: int = 4, cadence: int = 30) -> Found:
    """Windows of ``n`` consecutive reports, ``cadence`` apart; a repeat inside a window breaks it."""
    last = len(history) - n + 1
    if last <= 0:
        return set()
    time, copies = history[:, 0], history[:, 3]
    full = np.ones(last, bool)
    for i in range(1, n):
        full &= time[i : last + i] == time[:last] + i * cadence
        if i < n - 1:
            full &= copies[i : last + i] == 1
    return {(t, t + (n - 1) * cadence, 0, 0) for t in time[:last][full].tolist()}


def sessions_in(history: np.ndarray, gap: int = 30) -> Found:
    """Stretches without a step over ``gap`` seconds, with the codes of their first and last report."""
    if not len(history):
        return set()
    cuts = np.flatnonzero(np.diff(history[:, 0]) > gap)
    first, last = history[np.r_[0, cuts + 1]], history[np.r_[cuts, len(history) - 1]]
    return set(zip(first[:, 0].tolist(), last[:, 0].tolist(), first[:, 1].tolist(), last[:, 2].tolist()))


def history_changes(rows: DataFrame, keys: Sequence[str], find: Callable[[np.ndarray], Found]) -> DataFrame:
    """Logs how each arrival changes what ``find`` finds in the histories of the keys it touches.

    ``rows`` is a stream of ``keys``, ``arrived_at``, ``time`` and ``code``. Returns ``keys``, ``arrived_at``,
    ``time1``, ``time2``, ``first_code``, ``last_code`` and ``change`` (1 or -1).
    """
    types = dict(rows.dtypes)
    found_columns = ["arrival", "time1", "time2", "first_code", "last_code", "change"]

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrivals: dict[int, np.ndarray] = {}
        for part in parts:
            for arrival, new in part.groupby("arrival"):
                read = np.column_stack([new["time"], new["code"], new["code"], np.ones(len(new))]).astype(np.int64)
                arrivals[arrival] = _merged(arrivals.get(arrival, _NO_HISTORY), read)
        history = np.frombuffer(state.get[0], np.int64).reshape(-1, 4) if state.exists else _NO_HISTORY
        before, log = find(history), []
        for arrival in sorted(arrivals):
            history = _merged(history, arrivals[arrival])
            after = find(history)
            log += [(arrival, *f, 1) for f in after - before] + [(arrival, *f, -1) for f in before - after]
            before = after
        state.update((history.tobytes(),))
        if log:
            changes = pd.DataFrame(log, columns=found_columns)
            yield pd.concat([pd.DataFrame([key] * len(log), columns=list(keys)), changes], axis=1)

    changed = rows.select(*keys, F.unix_micros("arrived_at").alias("arrival"), "time", "code").groupBy(*keys).applyInPandasWithState(
        update,
        ", ".join(f"{k} {types[k]}" for k in keys) + ", arrival long, time1 int, time2 int, first_code long, last_code long, change int",
        "history binary", "append", GroupStateTimeout.NoTimeout,
    )
    return changed.withColumn("arrived_at", F.timestamp_micros("arrival")).drop("arrival")


def accident_alert_changes(feed: DataFrame) -> DataFrame:
    """Alerts that each arrival adds or withdraws: an alert comes with the arrival that completes its four reports."""
    rows = stopped(feed).select(*STOP_KEY, "arrived_at", "time", F.lit(0).cast("long").alias("code"))
    return as_report(history_changes(rows, STOP_KEY, runs_in), ["arrived_at", "change", *ACCIDENT_COLUMNS])


def average_speed_fine_changes(feed: DataFrame, lo: int = 52, hi: int = 56, limit: float = 60) -> DataFrame:
    """Average-speed fines that each arrival adds or withdraws; a session still under way counts as it stands."""
    staged = in_zone(feed, lo, hi).withColumn("east", east("dir")).withColumn("progress", progress())
    rows = staged.select("vid", "xway", "east", "arrived_at", "time", endpoint_code().alias("code"))
    changes = history_changes(rows, ["vid", "xway", "east"], sessions_in)
    first, last = decode_endpoint(F.col("first_code"), F.col("time1")), decode_endpoint(F.col("last_code"), F.col("time2"))
    sessions = changes.select("*", first.alias("first"), last.alias("last")).select(
        "arrived_at", "change", "vid", "xway", "east", "time1", "time2", F.col("first.dir").alias("dir"),
        *(F.col(f"{end}.{c}").alias(f"{c}{n}") for n, end in ((1, "first"), (2, "last")) for c in ("pos", "seg")),
    )
    fined = over_average_speed(with_average_speed(with_travel(complete_crossings(sessions, lo, hi))), limit)
    return as_report(fined, ["arrived_at", "change", *AVERAGE_SPEED_FINE_COLUMNS])


def speed_fine_changes(feed: DataFrame, limit: int = 90) -> DataFrame:
    """Speed fines as they arrive; none is ever withdrawn."""
    return as_report(over_speed(feed, limit).withColumn("change", F.lit(1)), ["arrived_at", "change", *SPEED_FINE_COLUMNS])


def run_complete_reports(spark: SparkSession, landing_dir: str, work_dir: str, ended: bool = False) -> None:
    """Logs what everything landed since the last call changes in the three reports.

    Each report has its log and progress in ``work_dir``, so a call after a stop logs each change once. With
    ``ended`` the input is over, and the reports as they stand are written as one headerless file each,
    ``speedfines.csv``, ``avgspeedfines.csv`` and ``accidents.csv``, in place of earlier ones.
    """
    base = work_dir.rstrip("/")
    changes = (speed_fine_changes, average_speed_fine_changes, accident_alert_changes)
    for name, changes_of in zip(REPORT_NAMES, changes):
        run_available(changes_of(read_feed(spark, landing_dir)), f"{base}/log/{name}", f"{base}/checkpoints/{name}")
        if ended:
            report = net_rows(spark.read.parquet(f"{base}/log/{name}").drop("arrived_at"), "change")
            write_csv_file(report.drop("change"), f"{base}/{name}.csv")


def read_report_changes(spark: SparkSession, work_dir: str) -> DataFrame:
    """The log: arrived_at, action (add or withdraw), and the row in the common layout of the three reports.

    Changes of one arrival are summed, so an arrival whose files were read in several batches counts as one.
    """
    logs = []
    for name in REPORT_NAMES:
        log = net_rows(spark.read.parquet(f"{work_dir.rstrip('/')}/log/{name}"), "change")
        logs.append(in_common_layout(name, log, ["arrived_at", action_of("change")]))
    return union_all(logs)
