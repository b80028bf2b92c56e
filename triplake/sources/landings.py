"""File copies in the landing area: which pass the audit and which is current.

A monthly file can arrive several times (re-deliveries, retries after a failed
fetch). A copy *passes* when it is at least four bytes long and ends in the
Parquet magic ``PAR1``. A month's *current* copy is its latest-landed passing
copy (ties: the larger file id); only its rows count downstream.

``file_landings`` has one row per copy, a few per month, so the windows here
run over a table whose size is fixed by the calendar, not by trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.functions.periods import SELECT_PERIOD_SQL, requested_months

STATUS_OK = "ok"
STATUS_MISSING = "missing"
STATUS_EMPTY = "empty"
STATUS_TRUNCATED = "truncated"
STATUS_BAD_MAGIC = "bad_magic"

# The last four bytes of a Parquet file ('PAR1'), as a binary literal.
PARQUET_MAGIC_SQL = "X'50415231'"


def has_magic(trailer: str = "trailer") -> str:
    return f"coalesce({trailer} = {PARQUET_MAGIC_SQL}, FALSE)"


def copy_status(size_bytes: str = "size_bytes", trailer: str = "trailer") -> str:
    """Audit status of one copy from its size and its last four bytes."""
    return (
        f"CASE WHEN {size_bytes} = 0 THEN '{STATUS_EMPTY}' "
        f"WHEN {size_bytes} BETWEEN 1 AND 3 THEN '{STATUS_TRUNCATED}' "
        f"WHEN NOT {has_magic(trailer)} THEN '{STATUS_BAD_MAGIC}' "
        f"ELSE '{STATUS_OK}' END"
    )


def is_passing(size_bytes: str = "size_bytes", trailer: str = "trailer") -> str:
    return f"({size_bytes} >= 4 AND {has_magic(trailer)})"


def passing_copies(landings: DataFrame) -> DataFrame:
    """Copies that pass the audit, with their landing order within the month.

    ``apply_order`` is 1 for the first copy applied (earliest landed_at, then
    smaller file_id); ``is_current`` marks the last one applied.
    """
    return landings.where(is_passing()).selectExpr(
        "file_id",
        "source_month",
        "landed_at",
        "size_bytes",
        "row_number() OVER (PARTITION BY source_month ORDER BY landed_at, file_id) AS apply_order",
        "row_number() OVER (PARTITION BY source_month ORDER BY landed_at DESC, file_id DESC) = 1 AS is_current",
    )


def current_copies(landings: DataFrame) -> DataFrame:
    """One row per month with a passing copy: file_id and source_month of the current copy."""
    return passing_copies(landings).where("is_current").select("file_id", "source_month")


def audit_landings(landings: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Audit status of every landed copy, plus 'missing' for requested months with none.

    Columns: source_month, file_id, size_bytes, status.
    """
    copies = landings.selectExpr("source_month", "file_id", "size_bytes", f"{copy_status()} AS status")
    if requests is None:
        return copies
    missing = requested_months(requests).join(
        landings.select("source_month").distinct(), "source_month", "left_anti"
    ).selectExpr(
        "source_month",
        "CAST(NULL AS BIGINT) AS file_id",
        "CAST(NULL AS BIGINT) AS size_bytes",
        f"'{STATUS_MISSING}' AS status",
    )
    return copies.unionByName(missing)


# Reference SQL (DuckDB): the audit status of every copy and of unlanded requested months.
AUDIT_FILES_SQL = f"""WITH p AS ({SELECT_PERIOD_SQL})
SELECT source_month, file_id, size_bytes,
       CASE WHEN size_bytes = 0 THEN 'empty' WHEN size_bytes BETWEEN 1 AND 3 THEN 'truncated'
            WHEN trailer IS NULL OR trailer <> 'PAR1'::BLOB THEN 'bad_magic' ELSE 'ok' END AS status
FROM file_landings
UNION ALL
SELECT DISTINCT source_month, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), 'missing'
FROM p WHERE is_valid AND source_month NOT IN (SELECT source_month FROM file_landings)"""
