"""Each named result against reference SQL run by DuckDB over the same tables."""

import pytest

from trip_tables import assert_same_rows, data_dir
from triplake import catalog
from triplake.functions import periods
from triplake.operators import breakdowns, cleaning, metrics, quality, reports, sketches, zones
from triplake.sources import landings

CASES = {
    "clean_trips": (catalog.clean_trips, cleaning.CLEAN_TRIPS_RESULT_SQL),
    "daily_metrics": (catalog.daily_metrics, metrics.DAILY_METRICS_SQL),
    "select_period": (catalog.select_period, periods.SELECT_PERIOD_SQL),
    "month_manifest": (catalog.month_manifest, periods.MONTH_MANIFEST_SQL),
    "audit_files": (catalog.audit_files, landings.AUDIT_FILES_SQL),
    "low_demand_days": (catalog.low_demand_days, reports.LOW_DEMAND_DAYS_SQL),
    "revenue_trend_daily": (catalog.revenue_trend_daily, reports.REVENUE_TREND_DAILY_SQL),
    "revenue_trend_monthly": (catalog.revenue_trend_monthly, reports.REVENUE_TREND_MONTHLY_SQL),
    "promotion_weekdays": (catalog.promotion_weekdays, reports.PROMOTION_WEEKDAYS_SQL),
    "hourly_demand_profile": (catalog.hourly_demand_profile, reports.HOURLY_DEMAND_PROFILE_SQL),
    "promotion_hours": (catalog.promotion_hours, reports.PROMOTION_HOURS_SQL),
    "rolling_7day_demand": (catalog.rolling_7day_demand, reports.ROLLING_7DAY_DEMAND_SQL),
    "weekly_trend": (catalog.weekly_trend, reports.WEEKLY_TREND_SQL),
    "day_gaps": (catalog.day_gaps, reports.DAY_GAPS_SQL),
    "revenue_anomaly_days": (catalog.revenue_anomaly_days, reports.REVENUE_ANOMALY_DAYS_SQL),
    "zone_daily_demand": (catalog.zone_daily_demand, zones.ZONE_DAILY_DEMAND_SQL),
    "borough_daily_demand": (catalog.borough_daily_demand, zones.BOROUGH_DAILY_DEMAND_SQL),
    "borough_pair_flows": (catalog.borough_pair_flows, zones.BOROUGH_PAIR_FLOWS_SQL),
    "service_zone_revenue": (catalog.service_zone_revenue, zones.SERVICE_ZONE_REVENUE_SQL),
    "airport_trip_share": (catalog.airport_trip_share, zones.AIRPORT_TRIP_SHARE_SQL),
    "unmatched_zones": (catalog.unmatched_zones, zones.UNMATCHED_ZONES_SQL),
    "low_demand_zones": (catalog.low_demand_zones, zones.LOW_DEMAND_ZONES_SQL),
    "top_zone_pairs": (catalog.top_zone_pairs, zones.TOP_ZONE_PAIRS_SQL),
    "zone_month_growth": (catalog.zone_month_growth, zones.ZONE_MONTH_GROWTH_SQL),
    "monthly_zone_revenue_rank": (catalog.monthly_zone_revenue_rank, zones.MONTHLY_ZONE_REVENUE_RANK_SQL),
    "revenue_by_payment_type": (catalog.revenue_by_payment_type, breakdowns.REVENUE_BY_PAYMENT_TYPE_SQL),
    "tip_share_by_payment": (catalog.tip_share_by_payment, breakdowns.TIP_SHARE_BY_PAYMENT_SQL),
    "vendor_daily_share": (catalog.vendor_daily_share, breakdowns.VENDOR_DAILY_SHARE_SQL),
    "passenger_count_mix": (catalog.passenger_count_mix, breakdowns.PASSENGER_COUNT_MIX_SQL),
    "refund_days": (catalog.refund_days, breakdowns.REFUND_DAYS_SQL),
    "distance_bands": (catalog.distance_bands, breakdowns.DISTANCE_BANDS_SQL),
    "late_arrivals": (catalog.late_arrivals, breakdowns.LATE_ARRIVALS_SQL),
    "avg_speed_by_hour": (catalog.avg_speed_by_hour, breakdowns.AVG_SPEED_BY_HOUR_SQL),
    "median_fare_monthly": (catalog.median_fare_monthly, sketches.MEDIAN_FARE_MONTHLY_SQL),
    "approx_top_pickup_zones": (catalog.approx_top_pickup_zones, sketches.APPROX_TOP_PICKUP_ZONES_SQL),
    "duplicate_trip_rows": (catalog.duplicate_trip_rows, quality.DUPLICATE_TRIP_ROWS_SQL),
    "redelivery_diff": (catalog.redelivery_diff, quality.REDELIVERY_DIFF_SQL),
}


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, dataset, name):
    fn, sql = CASES[name]
    folder = data_dir(dataset)
    df = fn(spark, folder)
    got = df.collect()
    con = duck(folder)
    exp = con.execute(sql).fetchall()
    assert_same_rows(got, exp, df.columns)
