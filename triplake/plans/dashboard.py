"""Refreshes the dashboard's tables from the stored daily metrics, without reading a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.times import weekday
from triplake.operators import reports
from triplake.sources import lake as lake_io

#: Each table of the dashboard and the report that fills it.
TABLES = {
    "low_demand_days": reports.low_demand_days,
    "revenue_trend_daily": reports.revenue_trend_daily,
    "revenue_trend_monthly": reports.revenue_trend_monthly,
    "promotion_weekdays": reports.promotion_weekdays,
}


def read_dashboard(spark: SparkSession, lake: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{lake}/dashboard/{table}")


def refresh_dashboard(spark: SparkSession, lake: str) -> DataFrame:
    """Replaces every table under ``lake/dashboard`` and returns them joined by day.

    Gold has one row for each day, so it is read into memory once for all tables. The
    result has, for each day, its trips, revenue and revenue change, whether it is among the
    days of lowest demand, and whether its weekday is open to a promotion (in the reports' year).
    """
    gold = lake_io.read_gold(spark, lake).cache()
    try:
        for table, report in TABLES.items():
            lake_io.write_folder(report(gold).coalesce(1), f"{lake}/dashboard/{table}")
    finally:
        gold.unpersist()
    low, trend, weekdays = (read_dashboard(spark, lake, t) for t in ("low_demand_days", "revenue_trend_daily", "promotion_weekdays"))
    days = lake_io.read_gold(spark, lake).select("pickup_date", "total_trips", "total_revenue").join(trend.select("pickup_date", "revenue_change"), "pickup_date")
    flagged = days.join(low.selectExpr("pickup_date", "TRUE AS low"), "pickup_date", "left").selectExpr("*", f"{weekday('pickup_date')} AS weekday")
    return flagged.join(weekdays.select("weekday", "is_candidate"), "weekday", "left").selectExpr(
        "pickup_date", "total_trips", "total_revenue", "revenue_change", "coalesce(low, FALSE) AS is_low_demand",
        f"coalesce(is_candidate AND pickup_date BETWEEN DATE'{reports.YEAR_START}' AND DATE'{reports.YEAR_END}', FALSE) AS is_promotion_weekday",
    )
