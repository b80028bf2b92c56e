"""Landing of monthly trip files, several deliveries of a month among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.periods import check_month
from triplake.plans.jobs import for_each_month
from triplake.schema import DELIVERED_FIELDS, project_delivered
from triplake.session import stored
from triplake.sources import lake as lake_io
from triplake.sources.footers import audit_footers
from triplake.sources.landings import STATUS_OK


def land_deliveries(spark: SparkSession, files: DataFrame, lake: str) -> DataFrame:
    """Audits monthly files and lands, for each month, the last one that passes.

    ``files`` has source_month, file_id, landed_at and path. Taken in order (landed_at, then
    file_id), each good file replaces its month's bronze data and others change nothing, so
    only a month's last good file is written. Every file is audited before any write, and a
    good one that lacks a required column stops the job there. Numbers of other types and
    columns in another order or letter case are brought to the canonical ones.

    Returns source_month, file_id, status, file_rows and in_bronze.
    """
    audited = stored(audit_footers(files.select("source_month", "file_id", "landed_at", "path")), "audit").selectExpr(
        "*", f"status = '{STATUS_OK}' AND 1 = row_number() OVER (PARTITION BY source_month, status = '{STATUS_OK}' ORDER BY landed_at DESC, file_id DESC) AS in_bronze"
    )
    required = ", ".join(f"'{name.lower()}'" for name, _ in DELIVERED_FIELDS)
    lacking = audited.where(f"status = '{STATUS_OK}'").selectExpr(
        "path", f"array_except(array({required}), transform(map_keys(columns), name -> lower(name))) AS missing"
    ).where("size(missing) > 0").first()
    if lacking:
        raise ValueError(f"missing required trip columns in {lacking['path']}: {', '.join(lacking['missing'])}")
    # One row for each month.
    last = {check_month(r["source_month"]): r["path"] for r in audited.where("in_bronze").select("source_month", "path").collect()}
    for_each_month(sorted(last), lambda month: lake_io.write_bronze_month(project_delivered(spark.read.parquet(last[month])), lake, month))
    return audited.select("source_month", "file_id", "status", "file_rows", "in_bronze")
