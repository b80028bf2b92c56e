"""Demand shifts against trying every cut, and live alerts across a restart, on made-up trips."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from made_up import silver, trips
from triplake.operators import shifts
from triplake.session import fresh_folder
from triplake.streaming import alerts


def best_cuts(trips, weekdays, shortest):
    n = len(trips)
    expected = [sum(t for t, w in zip(trips, weekdays) if w == own) / weekdays.count(own) for own in weekdays]
    noise = max(1, sum((t - e) ** 2 / e if e else 0 for t, e in zip(trips, expected)) / n)

    def score(cuts):
        edges, total = [0, *cuts, n], -1.5 * noise * math.log(n) * len(cuts)
        for a, b in zip(edges, edges[1:]):
            own = sum(trips[a:b])
            total += own * math.log(own / sum(expected[a:b])) if own else 0
        return total

    allowed = [c for k in range(4) for c in itertools.combinations(range(1, n), k) if k == 0 or min(np.diff([0, *c, n])) >= shortest]
    return min(allowed, key=lambda c: (-round(score(c), 7), len(c), c))


def test_shifts_equal_trying_every_cut():
    rng = random.Random(6)
    for _ in range(40):
        weekdays = [i % 7 for i in range(rng.choice([3, 20, 24]))]
        levels = [rng.choice([0, 2, 10, 40]) for _ in range(3)]
        trips = [int(levels[i * 3 // len(weekdays)] * rng.uniform(0.8, 1.2)) for i in range(len(weekdays))]
        found = shifts.periods_of(np.array(trips), np.array(weekdays), shortest=5)
        assert tuple(a for a, *_ in found[1:]) == best_cuts(trips, weekdays, 5)


def test_a_lasting_change_is_found_and_a_weekly_pattern_is_not(spark):
    rows = []
    for i in range(60):
        day = (dt.date(2023, 3, 6) + dt.timedelta(i)).isoformat()
        busy = 6 if i % 7 == 5 else 2
        rows += [{"pickup": f"{day}T09:00:00", "PULocationID": 1}] * busy + [{"pickup": f"{day}T09:00:00", "PULocationID": 2}] * (busy * (1 if i < 30 else 9))
    rows += [{"pickup": "2022-12-31T09:00:00", "PULocationID": 3}, {"pickup": "2023-03-06T09:00:00", "PULocationID": None}]
    found = [(r.series, str(r.period_start), str(r.period_end)) for r in shifts.zone_demand_shifts(silver(spark, rows)).orderBy("series", "period_start").collect()]
    assert found == [
        ("1", "2023-03-06", "2023-05-04"), ("2", "2023-03-06", "2023-04-04"), ("2", "2023-04-05", "2023-05-04"),
        ("all", "2023-03-06", "2023-04-04"), ("all", "2023-04-05", "2023-05-04"),
    ]


def test_alerts_are_neither_lost_nor_repeated_by_a_restart(spark):
    first = dt.datetime(2023, 1, 2, 9)
    usual = [(first + dt.timedelta(weeks=w, minutes=m), 5) for w in range(4) for m in range(8)]  # eight trips each Monday at nine
    later = [(first + dt.timedelta(weeks=4), 5), (first + dt.timedelta(weeks=4, hours=5), 9)]  # then a single one
    feed = [usual, later, [(first + dt.timedelta(weeks=9), None)]]  # then silence, which only the clock tells of
    landing, out, ckpt = (fresh_folder(spark, name) for name in ("feed", "alerts", "alerts-ckpt"))
    for i, part in enumerate(feed):
        trips(spark, [{"pickup": at.isoformat(), "PULocationID": zone} for at, zone in part]).coalesce(1).write.parquet(f"{landing}/part={i}")
        stream = spark.readStream.schema(trips(spark, []).schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        for _ in range(2):
            alerts.start(stream, out, ckpt).awaitTermination()
    found = sorted((r.PULocationID, r.hour_start, r.trips, r.expected_trips) for r in spark.read.parquet(out).collect())
    monday = [first + dt.timedelta(weeks=w) for w in range(9)]
    assert found == [(5, monday[4], 1, 8.0), (5, monday[5], 0, 6.25), (5, monday[6], 0, 4.25), (5, monday[7], 0, 2.25)]
