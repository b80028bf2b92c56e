"""Daily metrics kept up to date as copies stream in.

Each micro-batch is folded into exact partial state per (file_id, pickup_date)
and written under ``state/days/batch_id=N`` with an overwrite, so replaying a batch
after a restart rewrites the same folder instead of counting it twice. Rows that
are not clean are folded without a date: they tell that their copy has landed. Reading
the metrics merges the state of each month's current copy only: a re-delivered
month supersedes its earlier copy as soon as the newer copy's rows arrive.
The state grows with copies x dates, not with trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triplake.operators import cleaning, metrics
from triplake.sources.landings import current_copies
from triplake.streaming.sources import landed_trips


def _measures(trips: DataFrame) -> DataFrame:
    """Copy, pickup date and measures of each row; the date is null where the trip is not clean.

    A micro-batch gets all columns that its stream has, so the stream keeps only these.
    """
    silver = trips.selectExpr(f"{cleaning.IS_CLEAN} AS is_clean", *cleaning.silver_exprs(("file_id",)))
    return silver.selectExpr("file_id", "CASE WHEN is_clean THEN pickup_date END AS pickup_date", *metrics.PARTIAL_COLUMNS.values())


def _fold_batch(state_dir: str):
    def fold(batch: DataFrame, batch_id: int) -> None:
        partial = metrics.daily_partials(batch, keys=("file_id", "pickup_date"))
        partial.write.mode("overwrite").parquet(f"{state_dir}/days/batch_id={int(batch_id)}")

    return fold


def start(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        _measures(landed_trips(spark, landing_dir))
        .writeStream.foreachBatch(_fold_batch(state_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_metrics(spark: SparkSession, state_dir: str, landings: DataFrame) -> DataFrame:
    """Daily metrics from the partial state of each month's latest passing copy among those streamed so far."""
    state = spark.read.parquet(f"{state_dir}/days")
    copies = current_copies(landings.join(state, "file_id", "left_semi"))
    return metrics.merge_partials(state.where("pickup_date IS NOT NULL").join(copies, "file_id", "left_semi").drop("batch_id"))
