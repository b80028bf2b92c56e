"""Small helpers for handing SQL expression text to the DataFrame API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def exprs(*sql: str) -> list[Column]:
    """Parse each SQL expression once on the JVM side."""
    return [F.expr(s) for s in sql]


def aggregate(df: DataFrame | GroupedData, *sql: str) -> DataFrame:
    """``agg`` over SQL aggregate expressions (each may carry an ``AS name``)."""
    return df.agg(*exprs(*sql))


def literal(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def beside_previous(rows: DataFrame, key: str, following: str, values: list[str], by: list[str] | None = None) -> DataFrame:
    """``rows``, one per ``key`` (and ``by``), each with the ``values`` of the period before as ``prev_...``.

    ``following`` is the period after ``key``. Each row is sent to its own period and to
    the next one, and the two are grouped: a self-join would compute ``rows`` twice.
    """
    by = by or []
    own = ", ".join([f"{key} AS {key}", *by, "TRUE AS own", *values, *(f"NULL AS prev_{v}" for v in values)])
    later = ", ".join([f"{following} AS {key}", *by, "FALSE AS own", *(f"NULL AS {v}" for v in values), *(f"{v} AS prev_{v}" for v in values)])
    sent = rows.selectExpr(f"inline(array(struct({own}), struct({later})))")
    columns = [f"max({c}) AS {c}" for v in values for c in (v, f"prev_{v}")]
    return aggregate(sent.groupBy(key, *by), "max(own) AS own", *columns).where("own").drop("own")
