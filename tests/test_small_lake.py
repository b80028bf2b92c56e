"""Results over a small made-up landing area, against rows worked out by hand."""

import datetime as dt

import pytest

from made_up import landings, silver, time, trips
from triplake import catalog
from triplake.operators import metrics, reports
from triplake.plans import jobs
from triplake.schema import TRIP_COLUMNS
from triplake.session import fresh_folder
from triplake.sources import lake as lake_io

#: VendorID numbers the rows. The first file of January is superseded, the third of its files is no Parquet.
ROWS = [
    {"file_id": 1, "VendorID": 99},
    {"file_id": 2, "VendorID": 1, "pickup": "2023-01-02T08:15:30"},
    {"file_id": 2, "VendorID": 2, "pickup": None},
    {"file_id": 2, "VendorID": 3, "dropoff": None},
    {"file_id": 2, "VendorID": 4, "trip_distance": -0.1},
    {"file_id": 2, "VendorID": 5, "trip_distance": None},
    {"file_id": 2, "VendorID": 6, "trip_distance": float("nan")},
    {"file_id": 2, "VendorID": 7, "fare_amount": -0.01},
    {"file_id": 2, "VendorID": 8, "pickup": "2023-01-02T08:00:00.100", "dropoff": "2023-01-02T08:00:00.900"},
    {"file_id": 2, "VendorID": 9, "trip_distance": 0.0, "fare_amount": 0.0},
    {"file_id": 3, "VendorID": 98},
    {"file_id": 4, "VendorID": 10, "pickup": "2023-02-28T23:59:59"},
    {"file_id": 5, "VendorID": 97},
]
COPIES = [(1, "2023-01", 1, True), (2, "2023-01", 3, True), (3, "2023-01", 4, False), (4, "2023-02", 2, True), (5, "2023-03", 5, False)]
CURRENT = set(range(1, 11))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    requests = [(1, time("2026-02-15"), None), (2, time("2020-01-01"), " 2023-02 "), (3, time("2020-01-01"), "2023-04"), (4, time("2020-01-01"), "2023-13"), (5, time("2020-01-01"), "2023-03")]
    tables = {
        "trip_records": trips(spark, ROWS),
        "file_landings": landings(spark, COPIES),
        "run_requests": spark.createDataFrame(requests, "request_id long, run_date timestamp_ntz, year_month string").selectExpr("request_id", "cast(run_date as date) run_date", "year_month"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def ids(df):
    return sorted(r.VendorID for r in df.collect())


def test_scans_take_current_copies(spark, root):
    month = catalog.scan_month(spark, root, "2023-01")
    assert ids(month) == list(range(1, 10)) and len(month.columns) == 20
    everything = {(r.VendorID, r.source_month) for r in catalog.scan_all_months(spark, root).collect()}
    assert everything == {(i, "2023-02" if i == 10 else "2023-01") for i in CURRENT}
    assert catalog.project_trips_result(spark, root).columns == TRIP_COLUMNS
    with pytest.raises(LookupError):
        catalog.scan_month(spark, root, "2023-03")


def test_each_rule_drops_its_rows(spark, root):
    # The trip without a pickup has no drop-off either.
    dropped = {"filter_pickup": {2}, "filter_dropoff": {2, 3}, "filter_distance": {4, 5}, "filter_fare": {7}, "filter_duration": {2, 3, 8}}
    assert {name: CURRENT - set(ids(getattr(catalog, name)(spark, root))) for name in dropped} == dropped
    assert ids(catalog.clean_trips(spark, root)) == [1, 6, 9, 10]


def test_rejected_rows_are_kept_with_their_reasons(spark, root):
    times, duration = ["pickup_null", "dropoff_null"], "duration_not_positive"
    found = sorted((r.source_month, r.reasons) for r in catalog.job_quality_checks(spark, root).collect())
    reasons = [[*times, duration], [times[1], duration], ["distance_invalid"], ["distance_invalid"], ["fare_invalid"], [duration]]
    assert found == sorted(("2023-01", r) for r in reasons)
    counts = {(r.source_month, r.rule): r.failed_rows for r in catalog.quality_rule_counts(spark, root).collect()}
    january = {"pickup_null": 1, "dropoff_null": 2, "distance_invalid": 2, "fare_invalid": 1, duration: 3}
    assert counts == {(m, rule): n if m == "2023-01" else 0 for m in ("2023-01", "2023-02") for rule, n in january.items()}


def test_calendar_columns(spark, root):
    found = {r.VendorID: tuple(r)[-5:] for r in catalog.pickup_calendar(spark, root).where("VendorID in (1, 10)").collect()}
    assert found == {1: (dt.date(2023, 1, 2), 2023, 1, 2, 8), 10: (dt.date(2023, 2, 28), 2023, 2, 28, 23)}


def test_layers_previews_and_order(spark, root):
    assert {tuple(r) for r in catalog.layer_counts(spark, root).collect()} == {("bronze", 10), ("silver", 4), ("gold", 2)}
    assert set(ids(catalog.preview_trips(spark, root))) <= {1, 6, 9, 10} and catalog.preview_trips(spark, root).count() == 4
    assert [str(r.pickup_date) for r in catalog.sort_daily(spark, root).collect()] == ["2023-01-02", "2023-02-28"]
    days = metrics.daily_metrics(silver(spark, [{"pickup": f"2023-01-{d:02}T09:00:00"} for d in range(28, 0, -2)]))
    assert [r.pickup_date.day for r in metrics.first_days(days, 10).collect()] == list(range(2, 22, 2))


def test_requests_name_their_files(spark, root):
    found = {r.source_month: r.file_name for r in catalog.month_manifest(spark, root).collect()}
    assert found == {m: f"yellow_tripdata_{m}.parquet" for m in ("2023-01", "2023-02", "2023-03", "2023-04")}


def test_ingest_tells_what_became_of_each_month(spark, root):
    found = {tuple(r) for r in catalog.job_ingest(spark, root).collect()}
    assert found == {("2023-01", 2, 9, "landed"), ("2023-02", 4, 1, "landed"), ("2023-03", None, 0, "failed"), ("2023-04", None, 0, "missing")}


def test_publishing_again_drops_days_that_left_gold(spark):
    lake, table = fresh_folder(spark, "lake"), "days_" + fresh_folder(spark, "x")[-12:]
    for days in (["2023-01-01", "2023-01-02"], ["2023-01-02", "2023-01-03"]):
        lake_io.write_silver_month(silver(spark, [{"pickup": f"{d}T09:00:00"} for d in days]).drop("source_month"), lake, "2023-01")
        jobs.aggregate_gold(spark, lake)
        published = lake_io.publish_table(spark, lake, table)
    assert sorted(str(r.pickup_date) for r in published.collect()) == ["2023-01-02", "2023-01-03"]


def on_days(spark, counts, amount=12.0):
    return silver(spark, [{"pickup": f"{day}T09:00:00", "total_amount": amount} for day, n in counts.items() for _ in range(n)])


def test_days_of_lowest_demand(spark):
    rows = on_days(spark, {"2022-12-31": 1, "2023-01-03": 2, "2023-01-02": 2, "2023-01-01": 3, "2023-01-04": 1})
    found = [(str(r.pickup_date), r.total_trips, r.total_revenue, r.demand_rank) for r in reports.low_demand_days(rows, 3).collect()]
    assert sorted(found, key=lambda r: r[3]) == [("2023-01-04", 1, 12.0, 1), ("2023-01-02", 2, 24.0, 2), ("2023-01-03", 2, 24.0, 3)]


def test_revenue_trends_compare_neighbouring_periods_only(spark):
    rows = on_days(spark, {"2023-01-30": 1, "2023-01-31": 3, "2023-02-01": 2, "2023-02-03": 1, "2023-04-01": 1}, 10.05)
    daily = {str(r.pickup_date): (r.total_revenue, r.revenue_change) for r in reports.revenue_trend_daily(rows).collect()}
    assert daily == {"2023-01-30": (10.05, None), "2023-01-31": (30.15, 20.1), "2023-02-01": (20.1, -10.05), "2023-02-03": (10.05, None), "2023-04-01": (10.05, None)}
    monthly = {str(r.month_start): tuple(r)[1:] for r in reports.revenue_trend_monthly(rows).collect()}
    assert monthly == {"2023-01-01": (4, 40.2, None), "2023-02-01": (3, 30.15, -10.05), "2023-04-01": (1, 10.05, None)}


def test_weekdays_below_the_daily_mean_are_open_to_promotions(spark):
    # Mondays with 4 and 2 trips, a Tuesday with 1, a Sunday with 3: 2.5 trips a day.
    found = {tuple(r) for r in reports.promotion_weekdays(on_days(spark, {"2023-01-02": 4, "2023-01-09": 2, "2023-01-03": 1, "2023-01-08": 3})).collect()}
    assert found == {(0, 2, 3.0, False), (1, 1, 1.0, True), (6, 1, 3.0, False)}
