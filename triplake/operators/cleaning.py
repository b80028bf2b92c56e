"""Cleaning rules and the silver enrichment.

A trip is clean when both times are present, distance and fare are not
negative, and its wall-clock duration is positive. Zero distance and zero fare
are kept; a null in either drops the row; NaN passes (Spark orders NaN above
every number). ``total_amount`` is never checked, so refunds lower revenue.

The four rules on stored columns are pushed into the Parquet scan; the duration
rule compares whole seconds in the same whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.functions.sql import aggregate
from triplake.functions.times import duration_minutes, is_later, pickup_calendar
from triplake.schema import DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_FIELDS, require_columns
from triplake.sources.current import CURRENT_ROWS_SQL

# Rule names, in the order a row's rejection reasons are listed.
RULES = ["pickup_null", "dropoff_null", "distance_invalid", "fare_invalid", "duration_not_positive"]

DURATION = duration_minutes(PICKUP, DROPOFF)

# The four rules on stored columns, in a form the Parquet scan accepts.
STORED_RULES = (
    f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL AND trip_distance >= 0 AND fare_amount >= 0"
)

# True (never null) when a row passes every rule.
IS_CLEAN = f"coalesce({STORED_RULES} AND {is_later()}, FALSE)"

# Per rule, a never-null condition that is true when the rule rejects the row.
RULE_FAILURES = {
    "pickup_null": f"{PICKUP} IS NULL",
    "dropoff_null": f"{DROPOFF} IS NULL",
    "distance_invalid": "NOT coalesce(trip_distance >= 0, FALSE)",
    "fare_invalid": "NOT coalesce(fare_amount >= 0, FALSE)",
    "duration_not_positive": f"NOT coalesce({is_later()}, FALSE)",
}


def _sql_type(t) -> str:
    return t.simpleString()


def silver_exprs(carry: list[str] | tuple[str, ...] = ()) -> list[str]:
    """Projection from raw rows to silver columns (plus carried columns)."""
    pickup = f"CAST({PICKUP} AS TIMESTAMP_NTZ)"
    dropoff = f"CAST({DROPOFF} AS TIMESTAMP_NTZ)"
    return [
        *[f"CAST(`{n}` AS {_sql_type(t)}) AS `{n}`" for n, t in TRIP_FIELDS],
        f"{duration_minutes(pickup, dropoff)} AS trip_duration_min",
        *[f"{e} AS {n}" for n, e in pickup_calendar(pickup).items()],
        *[f"`{c}`" for c in carry],
    ]


def pickup_calendar_exprs() -> list[str]:
    return [f"{e} AS {n}" for n, e in pickup_calendar(PICKUP).items()]


def refine(rows: DataFrame, carry: tuple[str, ...] = ("source_month",)) -> DataFrame:
    """Raw rows to silver rows: project, clean, enrich, in silver column order.

    ``carry`` lists extra input columns kept after the silver columns (the
    month of the copy, and the file id for streamed silver). Built as one
    filter and one projection, which Catalyst fuses into a single codegen stage
    over the scan; the stored-column rules reach the Parquet reader as pushed
    filters, and durations are computed for clean rows only.
    """
    require_columns(rows, TRIP_COLUMNS)
    keep = [c for c in carry if c in rows.columns]
    return rows.where(f"{STORED_RULES} AND {is_later()}").selectExpr(*silver_exprs(keep))


def reasons() -> str:
    """Every failed rule of a row, in rule order; empty for a clean row."""
    return "array_compact(array(" + ", ".join(
        f"CASE WHEN {RULE_FAILURES[r]} THEN '{r}' END" for r in RULES
    ) + "))"


def quarantine(rows: DataFrame) -> DataFrame:
    """Rejected rows with the reasons they fail, repeats kept."""
    return rows.where(f"NOT {IS_CLEAN}").selectExpr(
        "file_id", "source_month", PICKUP, DROPOFF, "trip_distance", "fare_amount", f"{reasons()} AS reasons"
    )


def reject_counts(rows: DataFrame, by: str = "source_month") -> DataFrame:
    """Per group: raw rows, rows each rule rejects on its own, and clean rows."""
    names = {
        "pickup_null": "fail_pickup",
        "dropoff_null": "fail_dropoff",
        "distance_invalid": "fail_distance",
        "fare_invalid": "fail_fare",
        "duration_not_positive": "fail_duration",
    }
    return aggregate(
        rows.groupBy(by),
        "count(1) AS raw_rows",
        *[f"count_if({RULE_FAILURES[r]}) AS {names[r]}" for r in RULES],
        f"count_if({IS_CLEAN}) AS clean_rows",
    )


def _secs_sql(ts: str) -> str:
    return f"((epoch_us({ts}) - ((epoch_us({ts}) % 1000000 + 1000000) % 1000000)) // 1000000)"


# Reference SQL (DuckDB): the duration of a trip in minutes, to 2 decimals.
DURATION_SQL = (
    f"round(CAST({_secs_sql('tpep_dropoff_datetime')} - {_secs_sql('tpep_pickup_datetime')} AS DOUBLE) / 60, 2)"
)

# Reference SQL (DuckDB): clean trips of the current rows, in silver column order.
CLEAN_TRIPS_SQL = (
    CURRENT_ROWS_SQL
    + f"""
, clean_trips AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count,
           trip_distance, fare_amount, tip_amount, total_amount, payment_type, PULocationID, DOLocationID,
           {DURATION_SQL} AS trip_duration_min,
           CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
           CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
           CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           source_month
    FROM current_rows
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND trip_distance >= 0 AND fare_amount >= 0 AND {DURATION_SQL} > 0
)"""
)

CLEAN_TRIPS_RESULT_SQL = f"WITH {CLEAN_TRIPS_SQL} SELECT * FROM clean_trips"
