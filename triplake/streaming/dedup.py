"""Exact duplicate removal on a stream of trip rows.

Clean rows are deduplicated on all twenty stored columns with Spark's
streaming deduplication: the first occurrence of a row is emitted, later
copies are dropped. The set of seen rows lives in the state store and is
checkpointed, so a restart remembers it. The RocksDB state store keeps that
set on local disk of each executor instead of in the JVM heap, which is what
lets the seen-row state grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triplake.operators import cleaning
from triplake.schema import RAW_COLUMNS
from triplake.session import settings
from triplake.streaming.sources import landed_trips

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Each batch stores what it changed instead of the whole set, and rows are not looked up again to count them.
STATE_STORE = {
    PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def distinct_clean_rows(stream: DataFrame) -> DataFrame:
    clean = stream.where(cleaning.IS_CLEAN)
    return clean.dropDuplicates(RAW_COLUMNS)


def start(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        distinct_clean_rows(landed_trips(spark, landing_dir))
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query keeps the settings it starts with, so the session gets its own back at once.
    with settings(spark, STATE_STORE):
        return writer.start()
