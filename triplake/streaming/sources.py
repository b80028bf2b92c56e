"""Streaming reads of landed trip files.

Monthly copies land as Parquet files in a landing folder; a file-stream source
picks them up in arrival order. The schema is fixed up front (streams cannot
infer it), and each row carries its ``file_id``, so a later copy of a month can
supersede an earlier one downstream without the stream knowing about re-deliveries.

A micro-batch is bounded by its bytes. Each batch has a fixed cost, and a single file
keeps few cores busy, so small files are taken many at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.schema import RAW_SCHEMA

BATCH_BYTES = 1 << 30


def landed_trips(spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing_dir)
    )

