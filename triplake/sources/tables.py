"""Reading the landing-area tables.

The landing area under a root folder holds one Parquet table per name:
``trip_records`` (every delivered trip row, tagged with the file copy it came
in), ``file_landings`` (one row per delivered copy of a monthly file),
``run_requests`` (which months a run should process) and ``zone_lookup``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
FILE_LANDINGS = "file_landings"
RUN_REQUESTS = "run_requests"
ZONE_LOOKUP = "zone_lookup"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the schema stored in its footers."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRIP_RECORDS)


def file_landings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FILE_LANDINGS)


def run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUN_REQUESTS)


def zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ZONE_LOOKUP)
