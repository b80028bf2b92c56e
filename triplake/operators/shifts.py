"""Lasting changes in the level of daily demand, overall and by pickup zone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from triplake.functions.sql import aggregate
from triplake.operators.reports import YEAR_END, YEAR_START, pickup_between
from triplake.session import stored

#: Days of the shortest period, and what each cut must gain, in units of the series' own noise.
SHORTEST, PENALTY = 14, 1.5

#: Gains that differ by less are equal.
EQUAL = 1e-9


def _gain(trips: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How much better a level of its own explains each period's trips."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(trips > 0, trips * np.log(trips / expected), 0.0)


def periods_of(trips: np.ndarray, weekdays: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[tuple[int, int, float]]:
    """First day, day after the last, and level of the periods of one series of daily trips.

    Expected trips are the mean of the same weekday, so a weekly pattern is no change. The
    periods maximise the likelihood of Poisson counts with a level for each, less a price for
    each cut that grows with the series' noise. Ties go to fewer, then earlier cuts.
    """
    n, trips = len(trips), trips.astype(np.float64)
    expected = np.array([trips[weekdays == day].mean() for day in range(7) if (weekdays == day).any()])[np.unique(weekdays, return_inverse=True)[1]]
    noise = max(1.0, float(np.mean(np.divide((trips - expected) ** 2, expected, out=np.zeros(n), where=expected > 0))))
    price = penalty * noise * np.log(n)
    seen, due = (np.concatenate([[0.0], np.cumsum(x)]) for x in (trips, expected))
    best, cuts = np.full(n + 1, -np.inf), [()] * (n + 1)
    for end in range(min(shortest, n), n + 1):
        # The whole stretch from the first day, or the best periods up to a cut and one more.
        starts = np.array([0, *range(shortest, end - shortest + 1)])
        gains = _gain(seen[end] - seen[starts], due[end] - due[starts]) + np.where(starts > 0, best[starts] - price, 0.0)
        ties = starts[gains >= gains.max() - EQUAL]
        cuts[end] = min(((*cuts[s], int(s)) if s else () for s in ties), key=lambda c: (len(c), c))
        best[end] = gains.max()
    edges = [0, *cuts[n], n]
    return [(a, b, float((seen[b] - seen[a]) / (due[b] - due[a])) if due[b] > due[a] else 0.0) for a, b in zip(edges, edges[1:])]


def zone_demand_shifts(silver: DataFrame, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """The periods of steady demand of 'all' trips and of each pickup zone between two dates.

    One row for each period: series, period_start, period_end, trips, and level, the trips as
    a multiple of those expected from the weekdays. The trips are counted by day first; a
    series then has one row for each day, whatever the number of trips.
    """
    days = stored(aggregate(silver.where(pickup_between(start, end)).groupBy("PULocationID", "pickup_date"), "count(1) AS trips"), "zone-days")
    dates = sorted(r["pickup_date"] for r in days.select("pickup_date").distinct().collect())
    weekdays = np.array([day.weekday() for day in dates], np.int64)
    place = {day: i for i, day in enumerate(dates)}
    series = aggregate(
        days.selectExpr("explode(array('all', CAST(PULocationID AS STRING))) AS series", "pickup_date", "trips").where("series IS NOT NULL").groupBy("series", "pickup_date"),
        "sum(trips) AS trips",
    )

    def cut(own: pd.DataFrame) -> pd.DataFrame:
        trips = np.zeros(len(dates), np.int64)
        trips[[place[day] for day in own["pickup_date"]]] = own["trips"]
        rows = [(own["series"].iloc[0], dates[a], dates[b - 1], int(trips[a:b].sum()), level) for a, b, level in periods_of(trips, weekdays)]
        return pd.DataFrame(rows, columns=["series", "period_start", "period_end", "trips", "level"])

    return series.groupBy("series").applyInPandas(cut, "series string, period_start date, period_end date, trips bigint, level double")
