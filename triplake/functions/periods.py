"""Run periods: which month a run request is about, and where its files live.

A request names a month explicitly, or leaves it blank and means "the run date
less a fixed lag" (the replayed feed is about three years behind its run
dates). A month is only accepted as a real ``YYYY-MM`` because it names a
folder that a job will overwrite.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from triplake.functions.sql import literal

DEFAULT_LAG_MONTHS = 37
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def strip(x: str) -> str:
    """Remove surrounding white space of any kind."""
    return f"regexp_replace({x}, '^\\\\s+|\\\\s+$', '')"


def shifted_month(run_date: str, lag_months: int = DEFAULT_LAG_MONTHS) -> str:
    """'YYYY-MM' of the run date moved back by ``lag_months`` whole months."""
    return f"date_format(add_months({run_date}, {-int(lag_months)}), 'yyyy-MM')"


def requested_month(
    year_month: str = "year_month", run_date: str = "run_date", lag_months: int = DEFAULT_LAG_MONTHS
) -> str:
    """The explicit month when given (trimmed), otherwise the lagged run date."""
    ym = strip(year_month)
    return f"CASE WHEN {ym} IS NULL OR {ym} = '' THEN {shifted_month(run_date, lag_months)} ELSE {ym} END"


def is_valid_month(month: str) -> str:
    return f"coalesce({month} RLIKE '{MONTH_PATTERN}', FALSE)"


def resolve_requests(requests: DataFrame, lag_months: int = DEFAULT_LAG_MONTHS) -> DataFrame:
    """One row per request: request_id, source_month (null if invalid), is_valid."""
    return requests.selectExpr("request_id", f"{requested_month(lag_months=lag_months)} AS _m").selectExpr(
        "request_id",
        f"CASE WHEN {is_valid_month('_m')} THEN _m END AS source_month",
        f"{is_valid_month('_m')} AS is_valid",
    )


def requested_months(requests: DataFrame, lag_months: int = DEFAULT_LAG_MONTHS) -> DataFrame:
    """The distinct valid months the requests ask for."""
    return resolve_requests(requests, lag_months).where("is_valid").select("source_month").distinct()


def file_name(month: str) -> str:
    return f"concat('yellow_tripdata_', {month}, '.parquet')"


def bronze_path(lake: str, month: str) -> str:
    return f"{lake}/bronze/yellow_tripdata_{month}.parquet"


def silver_path(lake: str, month: str) -> str:
    return f"{lake}/silver/source_month={month}"


def check_month(month: str) -> str:
    """Validate a month argument before it is used to name a folder."""
    if not isinstance(month, str) or re.fullmatch(MONTH_PATTERN, month) is None:
        raise ValueError(f"not a valid YYYY-MM month: {month!r}")
    return month


def month_manifest(requests: DataFrame, lake: str, lag_months: int = DEFAULT_LAG_MONTHS) -> DataFrame:
    """Distinct valid requested months with their file name and lake paths."""
    root = literal(lake)
    return requested_months(requests, lag_months).selectExpr(
        "source_month",
        f"{file_name('source_month')} AS file_name",
        f"concat({root}, '/bronze/', {file_name('source_month')}) AS bronze_path",
        f"concat({root}, '/silver/source_month=', source_month) AS silver_path",
    )


# Reference SQL (DuckDB): each request's month, before validation.
REQUESTED_MONTH_SQL = f"""CASE WHEN trim(year_month) IS NULL OR trim(year_month) = ''
     THEN strftime(run_date - INTERVAL {DEFAULT_LAG_MONTHS} MONTH, '%Y-%m') ELSE trim(year_month) END"""

# Reference SQL (DuckDB): each request resolved to a valid month or null.
SELECT_PERIOD_SQL = f"""WITH r AS (SELECT request_id, {REQUESTED_MONTH_SQL} AS m FROM run_requests)
SELECT request_id, CASE WHEN regexp_full_match(m, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN m END AS source_month,
       coalesce(regexp_full_match(m, '[0-9]{{4}}-(0[1-9]|1[0-2])'), FALSE) AS is_valid
FROM r"""

# Reference SQL (DuckDB): the distinct valid requested months with paths under 's3a://lake'.
MONTH_MANIFEST_SQL = f"""WITH p AS ({SELECT_PERIOD_SQL})
SELECT DISTINCT source_month, 'yellow_tripdata_' || source_month || '.parquet' AS file_name,
       's3a://lake/bronze/yellow_tripdata_' || source_month || '.parquet' AS bronze_path,
       's3a://lake/silver/source_month=' || source_month AS silver_path
FROM p WHERE is_valid"""
