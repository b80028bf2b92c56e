"""Splits of clean trips by payment, vendor, passengers, distance and time.

Each is one grouped aggregate over silver (partial, then final), sometimes
followed by a window over the small aggregated result to turn counts into
shares. Columns outside silver (surcharges, fees) are carried through the same
cleaning step from the current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.functions.duck import exact_mean_sql, exact_sum_sql, isnan_sql
from triplake.functions.exact import exact_mean, exact_sum, loose_sum, partial_sum, ratio
from triplake.functions.sql import aggregate
from triplake.functions.times import month_label, month_start
from triplake.operators.cleaning import CLEAN_TRIPS_SQL
from triplake.schema import PICKUP

SURCHARGES = {
    "congestion_total": "congestion_surcharge",
    "airport_fee_total": "airport_fee",
    "tolls_total": "tolls_amount",
    "improvement_total": "improvement_surcharge",
    "extra_total": "extra",
}

# Distance bands in miles: (label, lower bound inclusive, upper bound exclusive).
DISTANCE_BANDS = [("0-1", 0, 1), ("1-2", 1, 2), ("2-5", 2, 5), ("5-10", 5, 10), ("10-20", 10, 20), ("20+", 20, None)]


def revenue_by_payment_type(silver: DataFrame) -> DataFrame:
    return aggregate(
        silver.selectExpr(f"{month_start('pickup_date')} AS month_start", "payment_type", "total_amount").groupBy(
            "month_start", "payment_type"
        ),
        "count(1) AS trips",
        f"{exact_sum('total_amount')} AS revenue",
    )


def tip_share_by_payment(silver: DataFrame) -> DataFrame:
    """Tips as a share of fares per payment type, from unrounded exact sums."""
    sums = aggregate(
        silver.groupBy("payment_type"),
        "count(1) AS trips",
        f"{exact_sum('tip_amount')} AS tip_total",
        f"{exact_sum('fare_amount')} AS fare_total",
        f"{exact_sum('tip_amount', None)} AS tip_raw",
        f"{exact_sum('fare_amount', None)} AS fare_raw",
    )
    return sums.selectExpr(
        "payment_type",
        "trips",
        "tip_total",
        "fare_total",
        "CASE WHEN fare_raw IS NULL OR fare_raw = 0 THEN NULL ELSE tip_raw / fare_raw END AS tip_share",
    )


def vendor_daily_share(silver: DataFrame) -> DataFrame:
    """Each vendor's trips per day and share of that day's trips."""
    counts = aggregate(silver.groupBy("pickup_date", "VendorID"), "count(1) AS trips")
    # The window is partitioned by date over the aggregated counts (a few rows per date).
    return counts.selectExpr(
        "pickup_date", "VendorID", "trips", "trips / sum(trips) OVER (PARTITION BY pickup_date) AS share"
    )


def passenger_count_mix(silver: DataFrame) -> DataFrame:
    """Trips and share per passenger count (null and NaN are groups of their own)."""
    counts = aggregate(silver.groupBy("passenger_count"), "count(1) AS trips")
    # A handful of rows: the grand total is a window over them.
    return counts.selectExpr("passenger_count", "trips", "trips / sum(trips) OVER () AS share")


def surcharge_totals_monthly(clean_with_fees: DataFrame) -> DataFrame:
    """Per pickup month: trips and the totals of each surcharge, fee and toll."""
    return aggregate(
        clean_with_fees.selectExpr(f"{month_start('pickup_date')} AS month_start", *SURCHARGES.values()).groupBy(
            "month_start"
        ),
        "count(1) AS trips",
        *[f"{exact_sum(src)} AS {name}" for name, src in SURCHARGES.items()],
    )


def refund_days(silver: DataFrame) -> DataFrame:
    """Per day: trips with a negative total and the sum of those totals."""
    return aggregate(
        silver.where("total_amount < 0").groupBy("pickup_date"),
        "count(1) AS refund_trips",
        f"{exact_sum('total_amount')} AS refund_amount",
    )


def avg_speed_by_hour(silver: DataFrame) -> DataFrame:
    """Per pickup hour: trips and distance over time in miles per hour.

    Both sums are exact decimals; the quotient is rounded half away from zero.
    """
    sums = aggregate(
        silver.where("NOT isnan(trip_distance)").groupBy("pickup_hour"),
        "count(1) AS trips",
        f"{partial_sum('trip_distance')} AS dist",
        f"CAST({partial_sum('trip_duration_min')} AS DECIMAL(24,6)) AS mins",
        f"{loose_sum('trip_distance')} AS loose",
    )
    return sums.selectExpr(
        "pickup_hour",
        "trips",
        f"CASE WHEN loose IS NULL THEN CAST({ratio('dist * 60', 'mins')} AS DOUBLE) "
        "ELSE (loose + coalesce(CAST(dist AS DOUBLE), 0D)) * 60 / CAST(mins AS DOUBLE) END AS avg_mph",
    )


def distance_band(x: str = "trip_distance") -> str:
    whens = []
    for label, lo, hi in DISTANCE_BANDS:
        cond = f"{x} >= {lo}" + (f" AND {x} < {hi}" if hi is not None else "")
        whens.append(f"WHEN {cond} THEN '{label}'")
    return f"CASE WHEN isnan({x}) THEN 'unknown' {' '.join(whens)} END"


def distance_bands(silver: DataFrame) -> DataFrame:
    return aggregate(
        silver.selectExpr(f"{distance_band()} AS band", "fare_amount", "trip_duration_min").groupBy("band"),
        "count(1) AS trips",
        f"{exact_mean('fare_amount')} AS avg_fare",
        f"{exact_mean('trip_duration_min')} AS avg_duration",
    )


def late_arrivals(silver: DataFrame) -> DataFrame:
    """Clean trips whose pickup month differs from the month of the file they came in."""
    tagged = silver.selectExpr("source_month", f"{month_label(PICKUP)} AS pickup_month", PICKUP)
    return aggregate(
        tagged.where("pickup_month <> source_month").groupBy("source_month", "pickup_month"),
        "count(1) AS trips",
        f"min({PICKUP}) AS first_pickup",
        f"max({PICKUP}) AS last_pickup",
    )


# Reference SQL (DuckDB) for the splits above.
REVENUE_BY_PAYMENT_TYPE_SQL = f"""WITH {CLEAN_TRIPS_SQL}
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month_start, payment_type, count(*) AS trips,
       {exact_sum_sql('total_amount')} AS revenue FROM clean_trips GROUP BY 1, 2"""

TIP_SHARE_BY_PAYMENT_SQL = f"""WITH {CLEAN_TRIPS_SQL},
s AS (SELECT payment_type, count(*) AS trips, {exact_sum_sql('tip_amount')} AS tip_total,
             {exact_sum_sql('fare_amount')} AS fare_total, {exact_sum_sql('tip_amount', False)} AS tip_raw,
             {exact_sum_sql('fare_amount', False)} AS fare_raw FROM clean_trips GROUP BY 1)
SELECT payment_type, trips, tip_total, fare_total,
       CASE WHEN fare_raw IS NULL OR fare_raw = 0 THEN NULL ELSE tip_raw / fare_raw END AS tip_share FROM s"""

VENDOR_DAILY_SHARE_SQL = f"""WITH {CLEAN_TRIPS_SQL},
c AS (SELECT pickup_date, VendorID, count(*) AS trips FROM clean_trips GROUP BY 1, 2)
SELECT pickup_date, VendorID, trips, trips / sum(trips) OVER (PARTITION BY pickup_date) AS share FROM c"""

PASSENGER_COUNT_MIX_SQL = f"""WITH {CLEAN_TRIPS_SQL},
c AS (SELECT passenger_count, count(*) AS trips FROM clean_trips GROUP BY 1)
SELECT passenger_count, trips, trips / sum(trips) OVER () AS share FROM c"""

REFUND_DAYS_SQL = f"""WITH {CLEAN_TRIPS_SQL}
SELECT pickup_date, count(*) AS refund_trips, {exact_sum_sql('total_amount')} AS refund_amount
FROM clean_trips WHERE total_amount < 0 GROUP BY 1"""

DISTANCE_BANDS_SQL = f"""WITH {CLEAN_TRIPS_SQL},
b AS (SELECT {distance_band().replace("isnan(trip_distance)", isnan_sql("trip_distance"))} AS band, fare_amount, trip_duration_min FROM clean_trips)
SELECT band, count(*) AS trips, {exact_mean_sql('fare_amount')} AS avg_fare,
       {exact_mean_sql('trip_duration_min')} AS avg_duration FROM b GROUP BY 1"""

LATE_ARRIVALS_SQL = f"""WITH {CLEAN_TRIPS_SQL}
SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM clean_trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> source_month GROUP BY 1, 2"""

AVG_SPEED_BY_HOUR_SQL = f"""WITH {CLEAN_TRIPS_SQL}
SELECT pickup_hour, count(*) AS trips,
       round(CAST(sum(CAST(trip_distance AS DECIMAL(18,6))) AS DOUBLE) * 60 / CAST(sum(CAST(trip_duration_min AS DECIMAL(18,6))) AS DOUBLE), 2) AS avg_mph
FROM clean_trips WHERE NOT {isnan_sql('trip_distance')} GROUP BY 1"""
