"""Corrected trips, drifting columns, revenue drivers and promotions, against rows worked out by hand."""

import math

import pytest

from made_up import landings, silver, trips
from triplake.operators import feed, promotions

NAN = float("nan")


def plain(rows):
    return sorted(tuple("nan" if v != v else str(v) for v in r) for r in rows)


def test_corrections_pair_versions_of_a_trip(spark):
    old = [
        {"VendorID": 1}, {"VendorID": 1}, {"VendorID": 2, "total_amount": 20.0}, {"VendorID": 3, "total_amount": NAN},
        {"VendorID": 4, "total_amount": 5.0}, {"VendorID": 4, "total_amount": 9.0}, {"VendorID": 5, "total_amount": None, "extra": 0.0},
    ]
    new = [
        {"VendorID": 1}, {"VendorID": 2, "total_amount": 21.0, "fare_amount": 11.0}, {"VendorID": 3, "total_amount": NAN},
        {"VendorID": 4, "total_amount": 10.0}, {"VendorID": 4, "total_amount": 6.0}, {"VendorID": 4, "total_amount": NAN}, {"VendorID": 5, "total_amount": None, "extra": -0.0},
    ]
    other = [{"VendorID": 7, "file_id": 1}, {"VendorID": 8, "file_id": 4}]
    records = trips(spark, [*({**r, "file_id": 2} for r in old), *({**r, "file_id": 3} for r in new), *other])
    copies = landings(spark, [(1, "2023-01", 1, True), (2, "2023-01", 2, True), (3, "2023-01", 3, True), (4, "2023-02", 1, True)])
    found = feed.trace_corrections(records, copies).drop("source_month", "tpep_pickup_datetime", "PULocationID")
    assert plain(found.collect()) == plain([
        ("removed", 10.0, None, 12.0, None), ("amended", 10.0, 11.0, 20.0, 21.0),
        ("amended", 10.0, 10.0, 5.0, 6.0), ("amended", 10.0, 10.0, 9.0, 10.0), ("added", None, 10.0, None, NAN),
    ])


def test_profile_of_months(spark):
    january = [{"fare_amount": f} for f in (1.0, 2.0, 2.0, 10.0, NAN, None)]
    february = [{"fare_amount": f} for f in (2.0, 10.0, 11.0)]
    rows = trips(spark, january).selectExpr("*", "'2023-01' AS source_month").union(trips(spark, february).selectExpr("*", "'2023-02' AS source_month"))
    copies = spark.createDataFrame([("2023-01",), ("2023-02",), ("2023-03",)], "source_month string")
    found = feed.month_profile(rows, copies)
    assert found.count() == 3 * 16
    fares = {r.source_month: tuple(r)[2:] for r in found.where("column_name = 'fare_amount'").collect()}
    assert fares == {
        "2023-01": (6, 1, 1, 3, 1.0, 2.0, 10.0, None), "2023-02": (3, 0, 0, 3, 2.0, 10.0, 11.0, pytest.approx(0.75 - 1 / 3)), "2023-03": (0, 0, 0, 0, None, None, None, None),
    }
    assert found.where("column_name = 'extra' AND source_month = '2023-01'").first()[2:] == (6, 6, 0, 0, None, None, None, None)


def test_revenue_changes_split_into_price_and_volume(spark):
    rows = [("01", 1, 10.0), ("01", 1, 20.0), ("01", 2, 7.0), ("01", 3, NAN), ("02", 1, 18.0), ("02", 1, None), ("02", 1, 12.01), ("02", None, 5.0), ("02", 3, 1.0)]
    found = promotions.revenue_change_drivers(silver(spark, [{"pickup": f"2023-{m}-05T09:00:00", "PULocationID": z, "total_amount": a} for m, z, a in rows]))
    assert plain(r[1:] for r in found.where("month_start = DATE'2023-02-01'").collect()) == plain([
        # Three trips at 15 each would have brought 45; they brought 30.01.
        (1, 0.01, -14.99, 15.0), (2, -7.0, 0.0, -7.0), (3, NAN, NAN, NAN), (None, 5.0, 0.0, 5.0),
    ])
    assert found.where("month_start = DATE'2023-03-01'").count() == 3 and found.where("month_start = DATE'2023-01-01'").count() == 0


def test_promotion_is_compared_with_zones_without_one(spark):
    before, during = "2023-05-20T09:00:00", "2023-06-10T09:00:00"
    counts = {10: (4, 9), 1: (4, 4), 2: (4, 8), 3: (0, 0), 20: (0, 5), 99: (50, 1)}  # zone 99 is not listed
    rows = [{"pickup": at, "PULocationID": zone} for zone, own in counts.items() for at, n in zip((before, during), own) for _ in range(n)]
    zones = spark.createDataFrame([(z,) for z in (10, 20, 30, 1, 2, 3)], "LocationID long")
    found = {r.LocationID: tuple(r)[1:] for r in promotions.promotion_uplift(silver(spark, rows), zones).collect()}
    assert found == {10: (4, 9, 6.0, 0.0), 20: (0, 5, 0.0, None), 30: (0, 0, 0.0, None)}
    milder = promotions.promotion_uplift(silver(spark, rows), zones, "LocationID = 1").first()
    assert milder.chance == 1.0 and math.isclose(milder.expected_trips, 4 * 22 / 8)
