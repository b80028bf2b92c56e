"""The plans Spark runs: pruning and pushdown reach the scan, no shuffle in refine."""

import pytest

from trip_tables import data_dir
from triplake import catalog


def _plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_clean_trips_pushes_filters_and_prunes_columns(spark):
    plan = _plan(catalog.daily_metrics(spark, data_dir("sf0.001")))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(trip_distance,0.0)" in plan
    assert plan.count("trip_records.parquet") == 1
    assert "RatecodeID" not in plan and "store_and_fwd_flag" not in plan


def test_refine_has_no_shuffle(spark):
    plan = _plan(catalog.clean_trips(spark, data_dir("sf0.001")))
    scan = plan[plan.index("Project") :]
    assert "BroadcastHashJoin" in scan and "SortMergeJoin" not in scan


def test_daily_metrics_aggregates_partially(spark):
    plan = _plan(catalog.daily_metrics(spark, data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "report",
    [
        catalog.revenue_trend_daily, catalog.revenue_trend_monthly, catalog.weekly_trend, catalog.rolling_7day_demand,
        catalog.revenue_anomaly_days, catalog.hourly_demand_profile, catalog.promotion_hours, catalog.zone_month_growth,
        catalog.median_fare_monthly,
    ],
)
def test_reports_read_the_trips_once(spark, report):
    assert _plan(report(spark, data_dir("sf0.001"))).count("trip_records.parquet") == 1
