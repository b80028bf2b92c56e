import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from made_up import trips
from triplake.functions import periods
from triplake.functions.times import duration_minutes
from triplake.operators import cleaning
from triplake.streaming import windows


def test_requested_months_follow_lag_and_override(spark):
    rows = [
        (1, dt.date(2026, 3, 1), None),
        (2, dt.date(2026, 4, 1), None),
        (3, dt.date(2026, 3, 31), None),
        (4, dt.date(2026, 1, 15), None),
        (5, dt.date(2026, 3, 1), ""),
        (6, dt.date(2026, 3, 1), " 2023-07 "),
        (7, dt.date(2026, 3, 1), "2023-13"),
        (8, dt.date(2026, 3, 1), "../x"),
        (9, dt.date(2026, 3, 1), "2023/05"),
        (10, dt.date(2026, 3, 1), "2023-5"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, run_date date, year_month string")
    got = {r.request_id: r.source_month for r in periods.resolve_requests(df).collect()}
    assert got == {1: "2023-02", 2: "2023-03", 3: "2023-02", 4: "2022-12", 5: "2023-02", 6: "2023-07",
                   7: None, 8: None, 9: None, 10: None}


@pytest.mark.parametrize("bad", ["2023-13", "../x", "2023-5", "", None])
def test_invalid_month_arguments_are_rejected(bad):
    with pytest.raises(ValueError):
        periods.check_month(bad)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_duration_uses_the_wall_clock(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2023-03-12 01:50:00' AS p, timestamp_ntz'2023-03-12 03:10:00' AS d "
            "UNION ALL SELECT timestamp_ntz'1969-12-31 23:59:59.5', timestamp_ntz'1970-01-01 00:00:00.2'"
        )
        got = [r.m for r in df.selectExpr(f"{duration_minutes('p', 'd')} AS m").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [80.0, 0.02]


def test_durations_are_rounded_exactly_without_decimals_for_each_row(spark):
    df = spark.sql("SELECT id - 4000 AS s, timestamp_ntz'1970-01-01 00:30:00.7' AS p FROM range(8001)").selectExpr(
        "s", f"{duration_minutes('p', 'p + make_dt_interval(0, 0, 0, s)')} AS m"
    )
    assert "round(" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert all(r.m == float((Decimal(r.s) / 60).quantize(Decimal("0.01"), ROUND_HALF_UP)) for r in df.collect())


def test_trips_are_refined_with_one_duration_each(spark):
    clean = cleaning.refine(trips(spark, [{}, {"dropoff": "2023-01-02T08:00:00.9"}, {"dropoff": "2023-01-02T08:00:01"}]))
    assert clean._jdf.queryExecution().optimizedPlan().toString().lower().count("floor(") == 1
    assert sorted(r.trip_duration_min for r in clean.collect()) == [0.02, 10.0]


def test_stray_pickups_are_found_without_a_date_pattern(spark):
    days = spark.sql("SELECT explode(array(DATE'2024-02-29', DATE'2024-03-01')) AS pickup_date, concat('2024-', '02') AS source_month, rand() AS r")
    stray = days.where(windows.IS_STRAY)
    assert [r.pickup_date.day for r in stray.collect()] == [1] and "yyyy" not in windows.IS_STRAY
