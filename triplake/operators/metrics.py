"""Daily demand and revenue metrics (gold) and the state to maintain them.

Gold has one row per pickup date: trips, revenue, and mean fare, distance and
duration. All five aggregates run in one pass as a partial (map-side) and a
final hash aggregate, so the shuffle carries about one row per date per task
whatever the trip volume. A trip counts wholly on its pickup date.

``daily_partials`` keeps unrounded exact sums and counts per source month and
pickup date; merging them reproduces ``daily_metrics`` exactly, which lets gold
be refreshed one reloaded month at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.functions.duck import exact_mean_sql, exact_sum_sql
from triplake.functions.exact import exact_mean, exact_sum, finish_mean, finish_sum, loose_sum, partial_sum
from triplake.functions.sql import aggregate
from triplake.operators.cleaning import CLEAN_TRIPS_SQL, IS_CLEAN
from triplake.schema import GOLD_COLUMNS, PICKUP

# Gold metric -> silver column it averages (revenue is a sum).
_MEANS = {
    "avg_fare_amount": "fare_amount",
    "avg_trip_distance": "trip_distance",
    "avg_trip_duration_min": "trip_duration_min",
}

# Partial-state prefix -> silver column.
PARTIAL_COLUMNS = {
    "revenue": "total_amount",
    "fare": "fare_amount",
    "distance": "trip_distance",
    "duration": "trip_duration_min",
}


def daily_metrics(silver: DataFrame) -> DataFrame:
    """One row per pickup date with the five gold metrics, in gold column order."""
    return aggregate(
        silver.groupBy("pickup_date"),
        "count(1) AS total_trips",
        f"{exact_sum('total_amount')} AS total_revenue",
        *[f"{exact_mean(src)} AS {name}" for name, src in _MEANS.items()],
    ).select(*GOLD_COLUMNS)


def sort_daily(daily: DataFrame) -> DataFrame:
    """Gold in ascending date order (sorted after aggregating: one row per date)."""
    return daily.orderBy("pickup_date")


def first_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest dates, earliest first (planned as a top-k, no full sort)."""
    return daily.orderBy("pickup_date").limit(n)


def hourly_metrics(silver: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean duration per pickup date and hour."""
    return aggregate(
        silver.groupBy("pickup_date", "pickup_hour"),
        "count(1) AS trips",
        f"{exact_sum('total_amount')} AS revenue",
        f"{exact_mean('fare_amount')} AS avg_fare",
        f"{exact_mean('trip_duration_min')} AS avg_duration",
    )


def daily_partials(silver: DataFrame, keys: tuple[str, ...] = ("source_month", "pickup_date")) -> DataFrame:
    """Mergeable state per key: trips, and per measure an exact decimal sum, the
    non-null count, and the double sum of the values a decimal cannot hold."""
    aggs = ["count(1) AS trips"]
    for prefix, src in PARTIAL_COLUMNS.items():
        aggs += [
            f"{partial_sum(src)} AS {prefix}_dec",
            f"{loose_sum(src)} AS {prefix}_loose",
            f"count({src}) AS {prefix}_n",
        ]
    return aggregate(silver.groupBy(*keys), *aggs)


def partials_view(partials: DataFrame) -> DataFrame:
    """Public form of the partial state: unrounded sums (NaN if any value was) and counts."""
    cols = ["source_month", "pickup_date", "trips"]
    for prefix in PARTIAL_COLUMNS:
        cols += [
            f"{finish_sum(f'{prefix}_dec', f'{prefix}_loose', None)} AS {prefix}_sum",
            f"{prefix}_n",
        ]
    return partials.selectExpr(*cols)


def merge_partials(partials: DataFrame) -> DataFrame:
    """Fold partial state over source months into gold, equal to a full rebuild."""
    aggs = ["sum(trips) AS trips"]
    for prefix in PARTIAL_COLUMNS:
        aggs += [f"sum({prefix}_{part}) AS {prefix}_{part}" for part in ("dec", "loose", "n")]
    merged = aggregate(partials.groupBy("pickup_date"), *aggs)

    def mean(prefix: str) -> str:
        return finish_mean(f"{prefix}_dec", f"{prefix}_loose", f"{prefix}_n")

    return merged.selectExpr(
        "pickup_date",
        "CAST(trips AS BIGINT) AS total_trips",
        f"{finish_sum('revenue_dec', 'revenue_loose')} AS total_revenue",
        f"{mean('fare')} AS avg_fare_amount",
        f"{mean('distance')} AS avg_trip_distance",
        f"{mean('duration')} AS avg_trip_duration_min",
    )


def layer_counts(rows: DataFrame) -> DataFrame:
    """Row counts of bronze (current rows), silver (clean trips) and gold (dates).

    One scan of the current rows: the cleaning rules are evaluated inline, so
    the three counts come from a single aggregate instead of three jobs.
    """
    counts = aggregate(
        rows,
        "count(1) AS bronze",
        f"count_if({IS_CLEAN}) AS silver",
        f"count(DISTINCT CASE WHEN {IS_CLEAN} THEN to_date({PICKUP}) END) AS gold",
    )
    return counts.selectExpr("stack(3, 'bronze', bronze, 'silver', silver, 'gold', CAST(gold AS BIGINT)) AS (layer, rows)")


def gold_reconciliation(silver: DataFrame) -> DataFrame:
    """Silver rows against the sum of gold's daily trips; balanced when equal."""
    gold = aggregate(
        daily_metrics(silver), "count(1) AS gold_days", "CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS gold_trips"
    )
    rows = aggregate(silver, "count(1) AS silver_rows")
    both = aggregate(
        rows.unionByName(gold, allowMissingColumns=True),
        "max(silver_rows) AS silver_rows",
        "max(gold_days) AS gold_days",
        "max(gold_trips) AS gold_trips",
    )
    return both.selectExpr("*", "gold_trips = silver_rows AS is_balanced")


# Reference SQL (DuckDB): the daily metrics over the clean trips.
DAILY_METRICS_SQL = f"""WITH {CLEAN_TRIPS_SQL}
SELECT pickup_date, count(*) AS total_trips,
       {exact_sum_sql('total_amount')} AS total_revenue,
       {exact_mean_sql('fare_amount')} AS avg_fare_amount,
       {exact_mean_sql('trip_distance')} AS avg_trip_distance,
       {exact_mean_sql('trip_duration_min')} AS avg_trip_duration_min
FROM clean_trips GROUP BY pickup_date"""
