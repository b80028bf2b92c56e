"""DuckDB spellings of the exact aggregates, for reference SQL in tests.

DuckDB divides decimals in double precision, so an exact mean is written in
integer micro-units: ``floor((2 S + n 10^4) / (2 n 10^4)) / 100`` rounds the
mean ``S / (n 10^6)`` half away from zero to cents for non-negative values.
"""

from __future__ import annotations


def isnan_sql(x: str) -> str:
    """NaN test that survives DuckDB's range statistics after a ``>= 0`` filter."""
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan')"


def exact_sum_sql(x: str, rounded: bool = True) -> str:
    dec = f"sum(TRY_CAST({x} AS DECIMAL(18,6)))"
    if rounded:
        dec = f"round({dec}, 2)"
    return f"(CASE WHEN count(*) FILTER (WHERE {isnan_sql(x)}) > 0 THEN 'NaN'::DOUBLE ELSE CAST({dec} AS DOUBLE) END)"


def exact_mean_sql(x: str) -> str:
    s = f"sum(TRY_CAST(round({x} * 1000000) AS HUGEINT))"
    n = f"count({x})"
    return (
        f"(CASE WHEN count(*) FILTER (WHERE {isnan_sql(x)}) > 0 THEN 'NaN'::DOUBLE "
        f"WHEN {n} = 0 THEN NULL "
        f"ELSE CAST((2 * {s} + {n} * 10000) // (2 * {n} * 10000) AS DOUBLE) / 100 END)"
    )
