"""Twenty hand-written trips covering every cleaning rule, and their daily metrics."""

import datetime as dt
import math

from triplake.operators import cleaning, metrics

T = dt.datetime
COLS = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double, total_amount double, source_month string"

# Made-up trips: each row exercises one rule (pickup, drop-off, distance, fare,
# duration) or one edge of the daily roll-up.
TRIPS = [
    (T(2023, 1, 1, 8, 0), T(2023, 1, 1, 8, 10), 2.0, 10.0, 13.0, "2023-01"),
    (T(2023, 1, 1, 23, 55), T(2023, 1, 2, 0, 15, 30), 5.0, 20.0, 25.5, "2023-01"),
    (T(2023, 1, 1, 9, 0), T(2023, 1, 1, 9, 0, 1), 0.0, 0.0, 0.0, "2023-01"),
    (None, T(2023, 1, 1, 10, 5), 1.0, 5.0, 6.0, "2023-01"),
    (T(2023, 1, 1, 10, 0), None, 1.0, 5.0, 6.0, "2023-01"),
    (T(2023, 1, 1, 10, 0), T(2023, 1, 1, 10, 5), -0.1, 5.0, 6.0, "2023-01"),
    (T(2023, 1, 1, 10, 0), T(2023, 1, 1, 10, 5), None, 5.0, 6.0, "2023-01"),
    (T(2023, 1, 1, 10, 0), T(2023, 1, 1, 10, 5), 1.0, -5.0, 6.0, "2023-01"),
    (T(2023, 1, 1, 10, 0), T(2023, 1, 1, 10, 5), 1.0, None, 6.0, "2023-01"),
    (T(2023, 1, 1, 10, 0), T(2023, 1, 1, 10, 0), 1.0, 5.0, 6.0, "2023-01"),
    (T(2023, 1, 1, 10, 0), T(2023, 1, 1, 9, 59), 1.0, 5.0, 6.0, "2023-01"),
    (T(2023, 1, 2, 10, 0), T(2023, 1, 2, 10, 5), 1.0, 5.0, -7.0, "2023-01"),
    (T(2023, 1, 2, 10, 0), T(2023, 1, 2, 10, 5), 1.0, 5.0, -7.0, "2023-01"),
    (T(2023, 1, 3, 10, 0), T(2023, 1, 3, 10, 30), 3.0, 15.0, None, "2023-01"),
    (T(2022, 12, 31, 23, 50), T(2023, 1, 1, 0, 5), 4.0, 12.0, 14.0, "2023-01"),
    (T(2023, 1, 4, 0, 0, 0, 900000), T(2023, 1, 4, 0, 0, 1, 100000), 1.0, 3.0, 4.0, "2023-01"),
    (T(2023, 1, 4, 0, 0, 0, 100000), T(2023, 1, 4, 0, 0, 0, 900000), 1.0, 3.0, 4.0, "2023-01"),
    (T(2023, 1, 5), T(2023, 1, 7), 900.0, 2000.0, 2100.0, "2023-01"),
    (T(2023, 2, 1, 12, 0), T(2023, 2, 1, 12, 20), 6.0, 22.0, 30.0, "2023-02"),
    (T(2023, 1, 1, 12, 0), T(2023, 1, 1, 12, 6), 1.0, 6.0, 8.0, "2023-02"),
]

EXPECTED = {
    dt.date(2022, 12, 31): (1, 14.0, 12.0, 4.0, 15.0),
    dt.date(2023, 1, 1): (4, 46.5, 9.0, 2.0, 9.13),
    dt.date(2023, 1, 2): (2, -14.0, 5.0, 1.0, 5.0),
    dt.date(2023, 1, 3): (1, None, 15.0, 3.0, 30.0),
    dt.date(2023, 1, 4): (1, 4.0, 3.0, 1.0, 0.02),
    dt.date(2023, 1, 5): (1, 2100.0, 2000.0, 900.0, 2880.0),
    dt.date(2023, 2, 1): (1, 30.0, 22.0, 6.0, 20.0),
}


def raw(spark, rows=TRIPS):
    df = spark.createDataFrame(rows, COLS)
    return df.selectExpr(
        "1L AS VendorID", "*", "1D AS passenger_count", "0D AS tip_amount", "1L AS payment_type",
        "100L AS PULocationID", "200L AS DOLocationID",
    )


def test_eleven_trips_survive_with_expected_durations(spark):
    silver = cleaning.refine(raw(spark)).collect()
    assert len(silver) == 11
    assert sorted(r.trip_duration_min for r in silver) == sorted(
        [10.0, 20.5, 0.02, 5.0, 5.0, 30.0, 15.0, 0.02, 2880.0, 20.0, 6.0]
    )


def test_daily_metrics_of_golden_trips(spark):
    gold = metrics.daily_metrics(cleaning.refine(raw(spark))).collect()
    got = {r.pickup_date: tuple(r)[1:] for r in gold}
    assert got == EXPECTED


def test_reject_counts_count_each_rule_alone(spark):
    counts = {r.source_month: r for r in cleaning.reject_counts(raw(spark)).collect()}
    jan = counts["2023-01"]
    assert (jan.raw_rows, jan.fail_pickup, jan.fail_dropoff, jan.fail_distance, jan.fail_fare) == (18, 1, 1, 2, 2)
    assert jan.fail_duration == 5 and jan.clean_rows == 9


def test_half_cent_mean_rounds_up_and_nan_propagates(spark):
    rows = [
        (T(2023, 1, 9, 8, 0), T(2023, 1, 9, 8, 10), 1.0, 1.00, 1.0, "2023-01"),
        (T(2023, 1, 9, 9, 0), T(2023, 1, 9, 9, 10), 1.0, 1.01, 1.0, "2023-01"),
        (T(2023, 1, 10, 8, 0), T(2023, 1, 10, 8, 10), 1.0, float("nan"), 1.0, "2023-01"),
        (T(2023, 1, 10, 9, 0), T(2023, 1, 10, 9, 10), 1.0, 10.0, 1.0, "2023-01"),
    ]
    got = {r.pickup_date: r for r in metrics.daily_metrics(cleaning.refine(raw(spark, rows))).collect()}
    assert got[dt.date(2023, 1, 9)].avg_fare_amount == 1.01
    assert got[dt.date(2023, 1, 10)].total_trips == 2
    assert math.isnan(got[dt.date(2023, 1, 10)].avg_fare_amount)


def test_partials_merge_to_full_rebuild(spark):
    silver = cleaning.refine(raw(spark))
    merged = metrics.merge_partials(metrics.daily_partials(silver)).collect()
    assert {r.pickup_date: tuple(r)[1:] for r in merged} == EXPECTED


def test_large_amounts_stay_exact(spark):
    day = [(T(2023, 3, 1, 8, 0), T(2023, 3, 1, 8, 10), 1.0, fare, fare, "2023-03") for fare in (4e12, 0.01, 0.02, 0.02)]
    huge = [(T(2023, 3, 2, 8, 0), T(2023, 3, 2, 8, 10), 1.0, fare, fare, "2023-03") for fare in (1e300, 1.0)]
    got = {r.pickup_date: r for r in metrics.daily_metrics(cleaning.refine(raw(spark, day + huge))).collect()}
    first, second = got[dt.date(2023, 3, 1)], got[dt.date(2023, 3, 2)]
    # The mean is 1e12 and 1.25 cents.
    assert (first.total_revenue, first.avg_fare_amount) == (4000000000000.05, 1000000000000.01)
    assert (second.total_revenue, second.avg_fare_amount) == (1e300, 5e299)
