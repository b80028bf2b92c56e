"""Trips under way and free cabs, against plain counting of made-up trips."""

import datetime as dt
import random
from collections import Counter

from made_up import silver
from triplake.operators import fleet


def moments(rows):
    """Plain count: the highest number of trips at midnight or any pickup of each date."""
    days, out = set(), {}
    for start, end in rows:
        day = start.date()
        while dt.datetime.combine(day, dt.time()) < end:
            days.add(day)
            day += dt.timedelta(1)
    for day in days:
        midnight = dt.datetime.combine(day, dt.time())
        at = [midnight, *(s for s, _ in rows if s.date() == day)]
        levels = [(-sum(s <= t < e for s, e in rows), t) for t in at]
        low, first = min(levels)
        out[day] = (-low, first)
    return out


def test_peaks_equal_plain_counting(spark):
    rng, start = random.Random(1), dt.datetime(2023, 1, 30)
    rows = [(start, start + dt.timedelta(days=6)), (start, start + dt.timedelta(days=1))]
    for _ in range(250):
        pickup = start + dt.timedelta(minutes=rng.randrange(3 * 1440), milliseconds=rng.choice([0, 0, 250]))
        rows.append((pickup, pickup + dt.timedelta(minutes=rng.choice([1, 5, 30, 2000]))))
    rows.append((dt.datetime(2023, 3, 1, 23, 50), dt.datetime(2023, 3, 2)))  # ends at midnight: not under way that day
    trips = silver(spark, [{"pickup": s.isoformat(), "dropoff": e.isoformat()} for s, e in rows])
    found = {r.day: (r.peak_trips, r.peak_at) for r in fleet.peak_trips_under_way(trips).collect()}
    assert found == moments(rows)
    assert fleet.peak_trips_under_way(trips.limit(0)).count() == 0


def test_cabs_gather_where_more_trips_end(spark):
    trips = silver(spark, [
        {"pickup": "2023-01-02T08:55:00", "dropoff": "2023-01-02T09:05:00", "PULocationID": 4, "DOLocationID": 7},
        {"pickup": "2023-01-09T08:10:00", "dropoff": "2023-01-09T08:20:00", "PULocationID": 4, "DOLocationID": 4},
        {"pickup": "2023-01-08T23:59:00", "dropoff": "2023-01-09T00:01:00", "PULocationID": None, "DOLocationID": 7},
        {"pickup": "2023-01-08T10:00:00", "PULocationID": 7, "DOLocationID": None},
    ])
    found = Counter(map(tuple, fleet.zone_cab_balance(trips).collect()))
    assert found == Counter([(4, 0, 8, 2, 1, -1), (7, 0, 9, 0, 1, 1), (7, 0, 0, 0, 1, 1), (7, 6, 10, 1, 0, -1)])
