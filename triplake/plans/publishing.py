"""Publishes only the days whose metrics changed, and logs every restatement.

The serving table has a partition for each day. A version of gold is compared with it,
the difference is logged under ``lake/changes/version=N``, and then applied: changed days
are replaced, days that left gold are dropped, all others keep their files. A table
property names the version being applied, so that a run that stopped part-way is taken up
again, and a version that was published before changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.metrics import merge_partials
from triplake.plans import incremental
from triplake.schema import GOLD_COLUMNS, GOLD_FIELDS
from triplake.sources import lake as lake_io
from triplake.sources.landings import passing_copies

PENDING = "triplake.pending"

_GOLD_ROW = f"struct({', '.join(GOLD_COLUMNS)})"
_ROW_TYPE = "struct<" + ", ".join(f"{name}: {t.simpleString()}" for name, t in GOLD_FIELDS) + ">"
CHANGE_SCHEMA = f"pickup_date date, change string, old {_ROW_TYPE}, new {_ROW_TYPE}"


def daily_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The days on which two versions of gold differ: pickup_date, change, and both rows.

    Null equals null and NaN equals NaN. ``change`` is 'added', 'changed' or 'removed'.
    """
    both = old.selectExpr("pickup_date", f"{_GOLD_ROW} AS old").join(new.selectExpr("pickup_date", f"{_GOLD_ROW} AS new"), "pickup_date", "full")
    return both.where("NOT old <=> new").selectExpr(
        "pickup_date", "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change", "old", "new"
    )


def create_table(spark: SparkSession, table: str) -> None:
    """An empty serving table, unless it exists. Spark keeps its files, so that dropped days leave none behind."""
    columns = ", ".join(f"{name} {t.simpleString()}" for name, t in GOLD_FIELDS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (pickup_date)")


def _pending(spark: SparkSession, table: str) -> str:
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return found.get(PENDING, "")


def _log_path(lake: str, version: int) -> str:
    return f"{lake}/changes/version={int(version)}"


def is_published(spark: SparkSession, lake: str, table: str, version: int) -> bool:
    return lake_io.exists(spark, f"{_log_path(lake, version)}/_SUCCESS") and _pending(spark, table) != str(version)


def _apply(spark: SparkSession, lake: str, table: str, version: int) -> None:
    # Replacing single partitions is a setting of the session, so it is made in one of its own.
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    log = session.read.schema(CHANGE_SCHEMA).parquet(_log_path(lake, version))
    days = [name for name in GOLD_COLUMNS if name != "pickup_date"]
    changed = log.where("new IS NOT NULL").selectExpr(*[f"new.{name}" for name in days], "pickup_date")
    changed.repartition("pickup_date").write.mode("overwrite").insertInto(table)
    gone = [r["pickup_date"] for r in log.where("new IS NULL").select("pickup_date").collect()]
    if gone:
        session.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION (pickup_date = DATE'{day}')" for day in gone))
    spark.catalog.refreshTable(table)


def publish_changes(spark: SparkSession, gold: DataFrame, lake: str, table: str, version: int) -> None:
    """Brings the serving table up to ``gold`` and logs what changed under ``version``.

    Does nothing if that version was published before.
    """
    create_table(spark, table)
    if is_published(spark, lake, table, version):
        return
    if _pending(spark, table) != str(version) or not lake_io.exists(spark, f"{_log_path(lake, version)}/_SUCCESS"):
        # Marked first: once the log is whole, an unmarked version counts as published.
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PENDING}' = '{int(version)}')")
        lake_io.write_folder(daily_changes(spark.table(table), gold).coalesce(1), _log_path(lake, version))
    _apply(spark, lake, table, version)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PENDING}' = '')")


def read_changes(spark: SparkSession, lake: str) -> DataFrame:
    """The log of all published changes: file_id, pickup_date, change, and trips and revenue before and after."""
    log = spark.read.schema(f"{CHANGE_SCHEMA}, version bigint").option("basePath", f"{lake}/changes").parquet(f"{lake}/changes")
    return log.selectExpr(
        "version AS file_id", "pickup_date", "change",
        "old.total_trips AS old_trips", "new.total_trips AS new_trips", "old.total_revenue AS old_revenue", "new.total_revenue AS new_revenue",
    )


def publish_copies(spark: SparkSession, trips: DataFrame, landings: DataFrame, lake: str, table: str) -> DataFrame:
    """Takes each passing copy in landing order into gold and publishes the days that it changes; returns the log.

    Copies published by an earlier run are passed over, and their trips are not read.
    """
    create_table(spark, table)
    order = passing_copies(landings.coalesce(1)).orderBy("landed_at", "file_id").select("file_id", "source_month").collect()
    waiting = [r for r in order if not is_published(spark, lake, table, r["file_id"])]
    if waiting:
        copies = spark.createDataFrame([(r["file_id"],) for r in waiting], "file_id bigint")
        state = incremental.copy_partials(trips, copies)
        for r in waiting:
            incremental.update_month(state, r["file_id"], lake, r["source_month"])
            publish_changes(spark, merge_partials(incremental.read_partials(spark, lake)), lake, table, r["file_id"])
    return read_changes(spark, lake)
