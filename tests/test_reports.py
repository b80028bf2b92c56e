"""Reports give the same rows from clean trips and from the daily metrics made of them."""

import pytest

from trip_tables import assert_same_rows, data_dir
from triplake import catalog
from triplake.operators import reports


@pytest.mark.parametrize(
    "report",
    [
        reports.low_demand_days, reports.revenue_trend_daily, reports.revenue_trend_monthly,
        reports.promotion_weekdays, reports.rolling_7day_demand, reports.revenue_anomaly_days,
    ],
)
def test_daily_metrics_serve_the_report(spark, report):
    root = data_dir("sf0.001")
    from_trips = report(catalog.silver(spark, root))
    from_gold = report(catalog.daily_metrics(spark, root))
    assert_same_rows(from_gold.collect(), from_trips.collect(), from_trips.columns)
