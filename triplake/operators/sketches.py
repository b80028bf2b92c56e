"""Quantiles, distinct counts and heavy hitters over clean trips.

* Approximate per-day quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``): each task keeps a bounded summary per day, so memory
  does not grow with the trips of a busy day.
* Distinct zone pairs per day use HyperLogLog++ (``approx_count_distinct``),
  whose registers are merged across tasks.
* Heavy pickup zones are counted exactly: the state is one counter per zone
  (a few hundred), which is cheaper than any sketch and has no error.
* The exact monthly median never gathers a month's fares in one place: fares
  are first counted per (month, value), then a running count over the distinct
  values finds the middle rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.functions.duck import isnan_sql
from triplake.functions.sql import aggregate
from triplake.functions.times import month_start
from triplake.operators.cleaning import CLEAN_TRIPS_SQL

QUANTILE_ACCURACY = 10_000  # relative rank error about 1 / accuracy
DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.04


def approx_daily_fare_quantiles(silver: DataFrame) -> DataFrame:
    """Per day: exact trip count and approximate median and 90th-percentile fare."""
    q = aggregate(
        silver.groupBy("pickup_date"),
        "count(1) AS trips",
        "percentile_approx(CASE WHEN NOT isnan(fare_amount) THEN fare_amount END, "
        f"array(0.5, 0.9), {QUANTILE_ACCURACY}) AS q",
    )
    return q.selectExpr("pickup_date", "trips", "q[0] AS p50_fare", "q[1] AS p90_fare")


def approx_distinct_zone_pairs(silver: DataFrame) -> DataFrame:
    """Per day: exact trips and an estimate of distinct (pickup, drop-off) pairs.

    The null flags make a missing code a value of its own in the hashed key.
    """
    key = "struct(PULocationID, DOLocationID, PULocationID IS NULL, DOLocationID IS NULL)"
    return aggregate(
        silver.groupBy("pickup_date"),
        "count(1) AS trips",
        f"approx_count_distinct({key}, {DISTINCT_RSD}) AS distinct_pairs",
    )


def approx_top_pickup_zones(silver: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Pickup zones holding at least ``min_share`` of all clean trips, with shares."""
    counts = aggregate(silver.groupBy("PULocationID"), "count(1) AS trips")
    # One row per zone: the grand total is a window over the zone counts.
    shares = counts.selectExpr("PULocationID", "trips / sum(trips) OVER () AS est_share")
    return shares.where(f"est_share >= {float(min_share)}")


def median_fare_monthly(silver: DataFrame) -> DataFrame:
    """Per pickup month: trips and the exact median fare (rank ceil(n/2) of non-NaN fares)."""
    hist = aggregate(
        silver.selectExpr(f"{month_start('pickup_date')} AS month_start", "fare_amount").groupBy("month_start", "fare_amount"),
        "count(1) AS trips",
        "count_if(fare_amount IS NOT NULL AND NOT isnan(fare_amount)) AS c",
    )
    # Nulls sort first and NaN last, and neither adds to the running count.
    ranked = hist.selectExpr(
        "*",
        "sum(c) OVER (PARTITION BY month_start ORDER BY fare_amount ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto",
        "sum(c) OVER (PARTITION BY month_start) AS n",
    )
    return aggregate(
        ranked.groupBy("month_start"),
        "CAST(sum(trips) AS BIGINT) AS trips",
        "min(CASE WHEN c > 0 AND upto >= ceil(n / 2.0) THEN fare_amount END) AS median_fare",
    )


# Reference SQL (DuckDB): the exact median fare per pickup month.
MEDIAN_FARE_MONTHLY_SQL = f"""WITH {CLEAN_TRIPS_SQL},
m AS (SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month_start, fare_amount FROM clean_trips),
r AS (SELECT month_start, fare_amount, row_number() OVER (PARTITION BY month_start ORDER BY fare_amount) AS rk,
             count(*) OVER (PARTITION BY month_start) AS n FROM m WHERE NOT {isnan_sql('fare_amount')})
SELECT t.month_start, t.trips, r.fare_amount AS median_fare
FROM (SELECT month_start, count(*) AS trips FROM m GROUP BY 1) t
LEFT JOIN r ON r.month_start = t.month_start AND r.rk = CAST(ceil(r.n / 2.0) AS BIGINT)"""

# Reference SQL (DuckDB): exact pickup-zone shares of at least 0.04.
APPROX_TOP_PICKUP_ZONES_SQL = f"""WITH {CLEAN_TRIPS_SQL},
c AS (SELECT PULocationID, count(*) AS trips FROM clean_trips GROUP BY 1)
SELECT PULocationID, trips / sum(trips) OVER () AS est_share FROM c QUALIFY est_share >= 0.04"""
