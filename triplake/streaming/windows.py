"""Trips per one-hour pickup window, counted as silver files stream in.

Event time is the pickup time on its wall clock (windows are whole clock
hours whatever the session time zone). A two-hour watermark bounds the state: a window
is emitted once the watermark passes its end, and rows arriving later than the
watermark are dropped. Output mode is append, so each window is written once.

A few pickups carry dates long after the month they were delivered for. One of them
would move the watermark past all later months, so they do not enter the windows;
``stray_pickups`` counts them.

Windows are counted for each copy of a month's file, and ``current_windows`` adds up those
of current copies, so a month that is delivered again does not count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.times import event_time, wall_clock
from triplake.schema import PICKUP
from triplake.sources.landings import current_copies

WINDOW = "1 hour"
LATENESS = "2 hours"
IS_STRAY = "pickup_date > last_day(CAST(concat(source_month, '-01') AS DATE))"


def hourly_windows(stream: DataFrame) -> DataFrame:
    clean = stream.where(f"NOT {IS_STRAY}").selectExpr("file_id", f"{event_time(PICKUP)} AS event_time")
    counted = clean.withWatermark("event_time", LATENESS).groupBy("file_id", F.window("event_time", WINDOW)).count()
    return counted.selectExpr(
        "file_id",
        f"{wall_clock('unix_seconds(window.start)')} AS window_start",
        f"{wall_clock('unix_seconds(window.end)')} AS window_end",
        "`count` AS trips",
    )


def stray_pickups(silver: DataFrame) -> DataFrame:
    """How many trips of each month were left out of the windows for a pickup after the month's end."""
    return silver.where(IS_STRAY).groupBy("source_month").count()


def current_windows(spark: SparkSession, out_dir: str, landings: DataFrame) -> DataFrame:
    """Trips of each closed window, from the current copy of each month."""
    windows = spark.read.parquet(out_dir).join(current_copies(landings), "file_id", "left_semi")
    return windows.groupBy("window_start", "window_end").agg(F.sum("trips").alias("trips"))


def start(
    spark: SparkSession, silver_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Counts the clean trips that the refining stream writes to ``silver_dir``."""
    writer = (
        hourly_windows(spark.readStream.schema(spark.read.parquet(silver_dir).schema).parquet(silver_dir))
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
