"""Continuous refinement: clean rows of every landed copy appended to silver.

Each micro-batch is written to its own folder with an overwrite, so a batch that
is replayed after a stop neither loses nor repeats rows. Every row keeps the
``file_id`` of its copy, so readers choose current copies by file id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triplake.operators import cleaning
from triplake.streaming.sources import landed_trips


def _refine_batch(landings: Callable[[], DataFrame], silver_dir: str):
    def refine(batch: DataFrame, batch_id: int) -> None:
        copies = landings().select("file_id", "source_month")
        missing = batch.select("file_id").distinct().join(copies, "file_id", "left_anti")
        if not missing.isEmpty():
            raise LookupError("a copy has landed that the landing list does not name yet; the batch will be tried again")
        clean = cleaning.refine(batch.join(copies, "file_id"), carry=("source_month", "file_id"))
        clean.write.mode("overwrite").parquet(f"{silver_dir}/batch_id={int(batch_id)}")

    return refine


def start(
    spark: SparkSession, landing_dir: str, landings: Callable[[], DataFrame], silver_dir: str, checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Refines copies as they land. ``landings`` reads the landing list anew for each batch.

    A copy that the list does not name yet stops the query before anything of its
    batch is written; the next start takes the same batch up again.
    """
    writer = (
        landed_trips(spark, landing_dir)
        .writeStream.foreachBatch(_refine_batch(landings, silver_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The clean rows written so far."""
    return spark.read.parquet(silver_dir).drop("batch_id")
