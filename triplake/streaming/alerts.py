"""Alerts for pickup zones whose demand falls far below the usual, sent as each hour ends.

For each zone the state keeps the trips of each hour of the last four weeks. Spark wakes a zone
at the end of the next hour in which trips are expected, so a zone that falls silent is
noticed too. Time is the pickup time of the feed; rows without a zone only move it on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from triplake.functions.times import event_time, wall_clock
from triplake.schema import PICKUP

HOUR, WEEK, WEEKS = 3600, 168, 4


def ended_hours(hours: np.ndarray, trips: np.ndarray, judged: int, now: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hours from ``judged`` up to ``now`` in which trips were expected, their trips, and those expected.

    ``hours`` are sorted and have ``trips``. Expected are the mean trips of the same hour in
    the four weeks before.
    """
    usual = np.unique(np.concatenate([hours + WEEK * k for k in range(1, WEEKS + 1)]))
    due = usual[(usual >= judged) & (usual < now)]

    def at(wanted: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(hours, wanted), len(hours) - 1)
        return np.where(hours[place] == wanted, trips[place], 0)

    return due, at(due), sum(at(due - WEEK * k) for k in range(1, WEEKS + 1)) / WEEKS


def low_demand_alerts(trips: DataFrame, least: float = 1.0) -> DataFrame:
    """Zones and hours with fewer than half of the expected trips, where at least ``least`` were expected.

    ``trips`` is a stream of clean trips in order of pickup. Returns PULocationID,
    hour_start, trips and expected_trips.
    """

    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # A missing zone arrives as None or, in a column of numbers, as NaN.
        if key[0] is None or key[0] != key[0]:
            return
        hours, counts, judged = (np.array(state.get[0], np.int64), np.array(state.get[1], np.int64), state.get[2]) if state.exists else (np.zeros(0, np.int64), np.zeros(0, np.int64), None)
        fresh = [batch["hour"].to_numpy(np.int64) for batch in batches]
        every, place = np.unique(np.concatenate([hours, *fresh]), return_inverse=True)
        added = np.concatenate([counts, *(np.ones(len(f), np.int64) for f in fresh)])
        hours, counts = every, np.bincount(place, added, len(every)).astype(np.int64)
        now = max(0, state.getCurrentWatermarkMs() // 1000 // HOUR)
        judged = int(hours[0]) if judged is None else judged
        due, seen, expected = ended_hours(hours, counts, judged, now)
        low = (expected >= least) & (seen * 2 < expected)
        judged = max(judged, now)
        kept = hours >= judged - WEEK * WEEKS
        hours, counts = hours[kept], counts[kept]
        if len(hours):
            state.update((hours.tolist(), counts.tolist(), judged))
            ahead = np.concatenate([hours + WEEK * k for k in range(1, WEEKS + 1)])
            state.setTimeoutTimestamp(int(ahead[ahead >= judged].min() + 1) * HOUR * 1000)
        else:
            state.remove()
        if low.any():
            yield pd.DataFrame({"zone": key[0], "hour": due[low], "trips": seen[low], "expected_trips": expected[low]})

    timed = trips.selectExpr("PULocationID", f"{event_time(PICKUP)} AS event_time").withWatermark("event_time", "0 seconds")
    found = timed.selectExpr("PULocationID", "event_time", f"unix_seconds(event_time) div {HOUR} AS hour").groupBy("PULocationID").applyInPandasWithState(
        judge, "zone long, hour long, trips long, expected_trips double", "hours array<long>, counts array<long>, judged long", "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.selectExpr("zone AS PULocationID", f"{wall_clock(f'(hour * {HOUR})')} AS hour_start", "trips", "expected_trips")


def start(trips: DataFrame, out_dir: str, checkpoint_dir: str, least: float = 1.0, available_now: bool = True) -> StreamingQuery:
    """Appends alerts to ``out_dir``; after a restart none is missing or there twice."""
    writer = (
        low_demand_alerts(trips, least)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
