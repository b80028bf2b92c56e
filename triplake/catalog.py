"""Named results over a landing area, each a function of ``(spark, root)``.

``root`` is the folder holding the landing-area tables (see
``triplake.sources.tables``). Every function builds one lazy DataFrame: the
current rows of each month, cleaned into silver on the fly, then the operator.
Nothing is collected except the bounded list of current file copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from triplake.functions import periods
from triplake.operators import (
    breakdowns, cleaning, feed, fleet, graph, learning, metrics, promotions, quality, reports, shifts, sketches, tips,
)
from triplake.operators import zones as zone_ops
from triplake.plans import dashboard, incremental, jobs, publishing
from triplake.plans import quality as quality_plan
from triplake.schema import project_raw, project_trips
from triplake.session import fresh_folder
from triplake.sources import lake as lake_io
from triplake.sources import landings as landing_ops
from triplake.sources import tables
from triplake.sources.current import current_rows, staged_copies


# --- building blocks -------------------------------------------------------


def current(spark: SparkSession, root: str, tag_month: bool = True) -> DataFrame:
    """Current rows of every month (all twenty stored columns, plus source_month)."""
    return current_rows(
        tables.trip_records(spark, root), tables.file_landings(spark, root), tag_month=tag_month
    )


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips of every month's current copy, in silver column order."""
    return cleaning.refine(current(spark, root))


def gold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_metrics(silver(spark, root))


# --- scans and projections -------------------------------------------------


def project_trips_result(spark: SparkSession, root: str) -> DataFrame:
    return project_trips(current(spark, root, tag_month=False))


def scan_all_months(spark: SparkSession, root: str) -> DataFrame:
    return project_trips(current(spark, root), extra=["source_month"])


def scan_month(spark: SparkSession, root: str, month: str = "2023-08") -> DataFrame:
    """All stored columns of one month's current copy; fails if the month has none."""
    periods.check_month(month)
    copies = landing_ops.current_copies(tables.file_landings(spark, root)).where(
        f"source_month = '{month}'"
    )
    found = copies.select("file_id").collect()
    if not found:
        raise LookupError(f"month {month} has no current copy")
    trips = tables.trip_records(spark, root)
    return project_raw(trips.where(trips["file_id"] == found[0]["file_id"]))


# --- cleaning and gold -----------------------------------------------------


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root)


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)


def sort_daily(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sort_daily(gold(spark, root))


def first_days(spark: SparkSession, root: str) -> DataFrame:
    return metrics.first_days(gold(spark, root), 10)


def preview_trips(spark: SparkSession, root: str) -> DataFrame:
    """Any five silver rows (the cheapest five: a limit stops the scan early)."""
    return silver(spark, root).limit(5)


def hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.hourly_metrics(silver(spark, root))


def gold_partials(spark: SparkSession, root: str) -> DataFrame:
    return metrics.partials_view(metrics.daily_partials(silver(spark, root)))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.layer_counts(current(spark, root, tag_month=False))


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return metrics.gold_reconciliation(silver(spark, root))


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    copies = landing_ops.current_copies(tables.file_landings(spark, root))
    return quality.for_every_month(cleaning.reject_counts(current(spark, root)), copies)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.quarantine(current(spark, root))


# --- periods and files -----------------------------------------------------


def select_period(spark: SparkSession, root: str) -> DataFrame:
    return periods.resolve_requests(tables.run_requests(spark, root))


def month_manifest(spark: SparkSession, root: str, lake: str = "s3a://lake") -> DataFrame:
    return periods.month_manifest(tables.run_requests(spark, root), lake)


def audit_files(spark: SparkSession, root: str) -> DataFrame:
    return landing_ops.audit_landings(tables.file_landings(spark, root), tables.run_requests(spark, root))



# --- reports ----------------------------------------------------------------


def low_demand_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_demand_days(silver(spark, root))


def revenue_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_trend_daily(silver(spark, root))


def revenue_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_trend_monthly(silver(spark, root))


def promotion_weekdays(spark: SparkSession, root: str) -> DataFrame:
    return reports.promotion_weekdays(silver(spark, root))


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_demand_profile(silver(spark, root))


def promotion_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.promotion_hours(silver(spark, root))


def rolling_7day_demand(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_7day_demand(silver(spark, root))


def weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_trend(silver(spark, root))


def revenue_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_anomaly_days(silver(spark, root))


def day_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.day_gaps(silver(spark, root))


# --- zones ------------------------------------------------------------------


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.zones(tables.zone_lookup(spark, root))


def zone_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.zone_daily_demand(silver(spark, root))


def borough_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.borough_daily_demand(silver(spark, root), _zones(spark, root))


def borough_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.borough_pair_flows(silver(spark, root), _zones(spark, root))


def service_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.service_zone_revenue(silver(spark, root), _zones(spark, root))


def airport_trip_share(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.airport_trip_share(silver(spark, root), _zones(spark, root))


def unmatched_zones(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.unmatched_zones(current(spark, root, tag_month=False), _zones(spark, root))


def low_demand_zones(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.low_demand_zones(silver(spark, root), tables.zone_lookup(spark, root))


def top_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.top_zone_pairs(silver(spark, root))


def zone_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.zone_month_growth(silver(spark, root))


def monthly_zone_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    return zone_ops.monthly_zone_revenue_rank(silver(spark, root))


# --- breakdowns -------------------------------------------------------------


def revenue_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.revenue_by_payment_type(silver(spark, root))


def tip_share_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.tip_share_by_payment(silver(spark, root))


def vendor_daily_share(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.vendor_daily_share(silver(spark, root))


def passenger_count_mix(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.passenger_count_mix(silver(spark, root))


def surcharge_totals_monthly(spark: SparkSession, root: str) -> DataFrame:
    fees = cleaning.refine(current(spark, root), carry=("source_month", *breakdowns.SURCHARGES.values()))
    return breakdowns.surcharge_totals_monthly(fees)


def refund_days(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.refund_days(silver(spark, root))


def avg_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.avg_speed_by_hour(silver(spark, root))


def distance_bands(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.distance_bands(silver(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.late_arrivals(silver(spark, root))


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    return fleet.peak_trips_under_way(silver(spark, root))


def zone_cab_balance(spark: SparkSession, root: str) -> DataFrame:
    return fleet.zone_cab_balance(silver(spark, root))


def zone_demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    return shifts.zone_demand_shifts(silver(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return promotions.revenue_change_drivers(silver(spark, root))


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    return promotions.promotion_uplift(silver(spark, root), tables.zone_lookup(spark, root))


# --- sketches and quality ---------------------------------------------------


def approx_daily_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_fare_quantiles(silver(spark, root))


def approx_distinct_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_zone_pairs(silver(spark, root))


def approx_top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_pickup_zones(silver(spark, root))


def median_fare_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sketches.median_fare_monthly(silver(spark, root))


def duplicate_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    copies = landing_ops.current_copies(tables.file_landings(spark, root))
    return quality.for_every_month(quality.duplicate_trip_rows(current(spark, root)), copies)


def redelivery_diff(spark: SparkSession, root: str) -> DataFrame:
    return quality.redelivery_diff(tables.trip_records(spark, root), tables.file_landings(spark, root))


def job_trace_corrections(spark: SparkSession, root: str) -> DataFrame:
    return feed.trace_corrections(tables.trip_records(spark, root), tables.file_landings(spark, root))


def month_profile(spark: SparkSession, root: str) -> DataFrame:
    copies = landing_ops.current_copies(tables.file_landings(spark, root))
    return feed.month_profile(current(spark, root), copies)


# --- single rules and derived columns ----------------------------------------


def _projected(spark: SparkSession, root: str) -> DataFrame:
    return project_trips(current(spark, root), extra=["source_month"])


def filter_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Current trip rows whose pickup time is present."""
    return _projected(spark, root).where("tpep_pickup_datetime IS NOT NULL")


def filter_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Current trip rows whose drop-off time is present."""
    return _projected(spark, root).where("tpep_dropoff_datetime IS NOT NULL")


def filter_distance(spark: SparkSession, root: str) -> DataFrame:
    """Current trip rows whose distance is not negative (NaN passes, null fails)."""
    return _projected(spark, root).where("trip_distance >= 0")


def filter_fare(spark: SparkSession, root: str) -> DataFrame:
    """Current trip rows whose fare is not negative (NaN passes, null fails)."""
    return _projected(spark, root).where("fare_amount >= 0")


def filter_duration(spark: SparkSession, root: str) -> DataFrame:
    """Current trip rows whose wall-clock duration is positive, with the duration."""
    return _projected(spark, root).selectExpr("*", f"{cleaning.DURATION} AS trip_duration_min").where(
        "trip_duration_min > 0"
    )


def trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Current trip rows with both times present and their duration in minutes."""
    return (
        _projected(spark, root)
        .where("tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL")
        .selectExpr("*", f"{cleaning.DURATION} AS trip_duration_min")
    )


def pickup_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Current trip rows with a pickup time and its calendar columns."""
    cal = cleaning.pickup_calendar_exprs()
    return _projected(spark, root).where("tpep_pickup_datetime IS NOT NULL").selectExpr("*", *cal)


# --- jobs over a fresh lake ---------------------------------------------------
#
# Each job below runs against a new lake folder under the session's shared
# checkpoint folder, so it starts empty and never touches an existing lake.


def _new_lake(spark: SparkSession) -> str:
    return fresh_folder(spark, "lake")


def _all_months(spark: SparkSession, root: str) -> list[str]:
    landed = tables.file_landings(spark, root).select("source_month").distinct()
    return sorted(r["source_month"] for r in landed.collect() if r["source_month"])


def job_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every valid requested month; one row per month with the landed copy."""
    lake = _new_lake(spark)
    months = jobs.resolve_months(tables.run_requests(spark, root))
    return jobs.ingest(spark, tables.trip_records(spark, root), tables.file_landings(spark, root), lake, months)


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land every month that has landings and read the bronze area back."""
    lake = _new_lake(spark)
    jobs.ingest(
        spark, tables.trip_records(spark, root), tables.file_landings(spark, root), lake, _all_months(spark, root)
    )
    return lake_io.read_bronze(spark, lake)


def job_refine_month(spark: SparkSession, root: str, month: str = "2023-03") -> DataFrame:
    """Land one month, refine it into silver, and read that silver month back."""
    periods.check_month(month)
    lake = _new_lake(spark)
    plans = jobs.ingest(spark, tables.trip_records(spark, root), tables.file_landings(spark, root), lake, [month])
    if plans.where("status = 'landed'").count() == 0:
        raise LookupError(f"month {month} has no current copy")
    jobs.refine_month(spark, lake, month)
    return lake_io.read_silver(spark, lake).where(f"source_month = '{month}'")


def _built_lake(spark: SparkSession, root: str) -> str:
    lake = _new_lake(spark)
    months = _all_months(spark, root)
    result = jobs.ingest(spark, tables.trip_records(spark, root), tables.file_landings(spark, root), lake, months)
    landed = sorted(r["source_month"] for r in result.where("status = 'landed'").select("source_month").collect())
    jobs.refine_months(spark, lake, landed)
    return lake


def job_aggregate_gold(spark: SparkSession, root: str) -> DataFrame:
    """Build silver for every month, rebuild gold and read it back in date order."""
    lake = _built_lake(spark, root)
    jobs.aggregate_gold(spark, lake)
    return lake_io.read_gold(spark, lake).orderBy("pickup_date")


def overwrite_month(spark: SparkSession, root: str) -> DataFrame:
    """Replay every passing copy into silver in landing order; report final partitions."""
    lake = _new_lake(spark)
    copies = landing_ops.passing_copies(tables.file_landings(spark, root).coalesce(1))
    trips = staged_copies(tables.trip_records(spark, root), copies)
    order = copies.select("source_month", "file_id", "apply_order", "is_current").collect()
    by_month: dict[str, list] = {}
    for r in order:
        by_month.setdefault(r["source_month"], []).append(r)

    def replay(month: str) -> None:
        for r in sorted(by_month[month], key=lambda x: x["apply_order"]):
            rows = cleaning.refine(trips.where(f"file_id = {int(r['file_id'])}"), carry=())
            lake_io.write_silver_month(rows, lake, month)

    jobs.for_each_month(sorted(by_month), replay)
    last = spark.createDataFrame(
        [(r["source_month"], int(r["file_id"])) for r in order if r["is_current"]], "source_month string, file_id bigint"
    )
    counts = lake_io.read_silver(spark, lake).groupBy("source_month").count()
    return last.join(counts, "source_month", "left").selectExpr(
        "source_month", "file_id", "CAST(coalesce(`count`, 0) AS BIGINT) AS silver_rows"
    )


def publish_table(spark: SparkSession, root: str) -> DataFrame:
    """Build gold for every month and publish it as a day-partitioned table."""
    lake = _built_lake(spark, root)
    jobs.aggregate_gold(spark, lake)
    return lake_io.publish_table(spark, lake, _table_name())


def _table_name() -> str:
    return f"daily_metrics_{uuid.uuid4().hex[:10]}"


def job_full_run(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, refine, aggregate and publish the requested months into a fresh lake."""
    return jobs.full_run(
        spark,
        tables.trip_records(spark, root),
        tables.file_landings(spark, root),
        tables.run_requests(spark, root),
        _new_lake(spark),
        _table_name(),
    )


def job_incremental_gold(spark: SparkSession, root: str) -> DataFrame:
    """Replay every passing copy into per-month partials and merge them into gold."""
    return incremental.replay_copies(
        spark, tables.trip_records(spark, root), tables.file_landings(spark, root), _new_lake(spark)
    )


def job_publish_changes(spark: SparkSession, root: str) -> DataFrame:
    """Replay every passing copy in landing order and publish only the days that each one changes."""
    return publishing.publish_copies(
        spark, tables.trip_records(spark, root), tables.file_landings(spark, root), _new_lake(spark), _table_name()
    )


def job_refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Build gold for every month, then fill the dashboard's tables from it alone."""
    lake = _built_lake(spark, root)
    jobs.aggregate_gold(spark, lake)
    return dashboard.refresh_dashboard(spark, lake)


def job_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rejected current rows with reasons; write rule counts and silver."""
    copies = landing_ops.current_copies(tables.file_landings(spark, root))
    return quality_plan.run_checks(spark, current(spark, root), copies, _new_lake(spark))


def quality_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows that fail each cleaning rule, by month, as the quality job writes them."""
    lake = _new_lake(spark)
    copies = landing_ops.current_copies(tables.file_landings(spark, root))
    quality_plan.run_checks(spark, current(spark, root), copies, lake)
    return spark.read.parquet(f"{lake}/quality")


# --- graph and models ---------------------------------------------------------


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    return graph.zone_flow_rank(silver(spark, root))


def _landed_days(spark: SparkSession, root: str) -> dict[str, str]:
    """First and last day of the months that have a current copy."""
    copies = landing_ops.current_copies(tables.file_landings(spark, root))
    return copies.selectExpr("min(source_month) AS first", "max(source_month) AS last").selectExpr(
        "concat(first, '-01') AS start", "cast(last_day(to_date(last, 'yyyy-MM')) AS string) AS end"
    ).first().asDict()


def forecast_holdout(spark: SparkSession, root: str) -> DataFrame:
    """How well the demand forecast meets the last 28 observed days of the landed months."""
    return learning.forecast_holdout(silver(spark, root), **_landed_days(spark, root))


def daily_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand in the four weeks after the landed months."""
    return learning.daily_demand_forecast(silver(spark, root), **_landed_days(spark, root))


def tip_amount_model(spark: SparkSession, root: str) -> DataFrame:
    return learning.tip_amount_model(silver(spark, root))


def job_predict_tips(spark: SparkSession, root: str) -> DataFrame:
    """Learn tips from all months but the newest, save the model, and predict the newest month's tips with it."""
    path = f"{_new_lake(spark)}/models/tips"
    newest = landing_ops.current_copies(tables.file_landings(spark, root)).selectExpr("max(source_month)").first()[0]
    trips = silver(spark, root)
    tips.train_tip_model(trips.where(f"source_month < '{periods.check_month(newest)}'"), path)
    return tips.predict_tips(trips.where(f"source_month = '{newest}'"), path)


def zone_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.zone_demand_clusters(silver(spark, root), **_landed_days(spark, root))
