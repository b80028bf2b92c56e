"""The lake: bronze, silver and gold folders under one root URI.

Layout (``lake`` is any Hadoop URI):

* ``lake/bronze/yellow_tripdata_YYYY-MM.parquet/`` one month's landed copy,
  all stored columns, replaced whole when a newer passing copy lands;
* ``lake/silver/source_month=YYYY-MM/`` one month's clean trips; partitioned
  by the month of the *file*, so a stray trip dated in another month can never
  overwrite that month's data;
* ``lake/gold/`` the daily metrics, rebuilt in full and written sorted;
* ``lake/partials/source_month=YYYY-MM/`` mergeable daily state per month;
* ``lake/quarantine/`` and ``lake/quality/`` rejected rows and rule counts.

Every write of a month replaces that month's folder (a static overwrite of the
folder itself, so an empty rerun clears it) and nothing else. A job that dies
mid-write is repaired by running it again: the month is rewritten whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.periods import bronze_path, check_month, silver_path
from triplake.schema import GOLD_COLUMNS, GOLD_SCHEMA, RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA


def write_folder(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_bronze_month(df: DataFrame, lake: str, month: str) -> None:
    write_folder(df, bronze_path(lake, check_month(month)))


def read_bronze_month(spark: SparkSession, lake: str, month: str) -> DataFrame:
    """One month's bronze copy with its stored schema; fails if the month was never landed."""
    path = bronze_path(lake, check_month(month))
    if not exists(spark, path):
        raise FileNotFoundError(f"no bronze copy for {month} at {path}")
    return spark.read.parquet(path)


def read_bronze(spark: SparkSession, lake: str) -> DataFrame:
    """All landed months with ``source_month`` taken from each folder's name."""
    root = f"{lake}/bronze"
    if not exists(spark, root):
        return spark.createDataFrame([], RAW_SCHEMA).selectExpr("*", "CAST(NULL AS STRING) AS source_month")
    return (
        spark.read.schema(RAW_SCHEMA)
        .parquet(f"{root}/yellow_tripdata_*.parquet")
        .selectExpr("*", "regexp_extract(_metadata.file_path, 'yellow_tripdata_([0-9]{4}-[0-9]{2})\\\\.parquet', 1) AS source_month")
    )


def write_silver_month(df: DataFrame, lake: str, month: str) -> None:
    """Replace one silver month; ``df`` holds silver columns without source_month."""
    write_folder(df, silver_path(lake, check_month(month)))


def read_silver(spark: SparkSession, lake: str) -> DataFrame:
    """Every silver month as one table; ``source_month`` comes from the folder names.

    The schema is given, so partition values are never type-inferred and the
    scan lists files once.
    """
    root = f"{lake}/silver"
    if not exists(spark, root):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).option("basePath", root).parquet(root).select(*SILVER_COLUMNS)


def write_gold(daily: DataFrame, lake: str) -> None:
    """Replace all of gold with the daily rows, written in ascending date order."""
    write_folder(daily.orderBy("pickup_date"), f"{lake}/gold")


def read_gold(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(GOLD_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(f"{lake}/gold").select(
        *GOLD_COLUMNS
    )


def publish_table(spark: SparkSession, lake: str, table: str, partition_by_day: bool = True) -> DataFrame:
    """Load gold's Parquet files into a serving table, replacing all its contents.

    Only ``*.parquet`` files of the gold folder are read (markers and stray
    files are ignored). The table is partitioned by pickup date and stored
    under ``lake/serving/<table>``; an overwrite drops partitions of dates that
    left gold. Returns the table read back in gold's column order.
    """
    gold = read_gold(spark, lake)
    writer = gold.write.mode("overwrite").option("path", f"{lake}/serving/{table}")
    if partition_by_day:
        writer = writer.partitionBy("pickup_date")
    writer.saveAsTable(table)
    return spark.table(table).select(*GOLD_COLUMNS)
