"""Incremental gold: per-month partial state, replaced on reload, merged on read.

Gold's five metrics are sums and counts underneath. Keeping them unrounded and
exact (decimal sums, non-null counts and a count of NaN-like values) per source
month and pickup date makes gold a fold over months: reloading a month replaces
only that month's partials, and merging all partials equals a full rebuild
exactly, at the cost of one small aggregate over the partials instead of a scan
of all silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.periods import check_month
from triplake.operators import cleaning, metrics
from triplake.plans.jobs import for_each_month
from triplake.session import fresh_folder
from triplake.sources import lake as lake_io
from triplake.sources.landings import passing_copies


def partials_path(lake: str, month: str) -> str:
    return f"{lake}/partials/source_month={check_month(month)}"


def copy_partials(trips: DataFrame, copies: DataFrame) -> DataFrame:
    """Partial state per (file_id, pickup_date) of the given copies, from one read of the trips.

    Stored by file_id in the shared work folder, so that taking one copy's state reads only its folder.
    """
    spark = trips.sparkSession
    rows = trips.join(copies.select("file_id"), "file_id", "left_semi")
    state = metrics.daily_partials(cleaning.refine(rows, carry=("file_id",)), keys=("file_id", "pickup_date"))
    folder = fresh_folder(spark, "partials")
    state.write.partitionBy("file_id").parquet(folder)
    return spark.read.schema(state.schema).parquet(folder)


def update_month(state: DataFrame, file_id: int, lake: str, month: str) -> None:
    """Replace one month's partial state with that of a newly landed copy."""
    lake_io.write_folder(state.where(f"file_id = {int(file_id)}").drop("file_id"), partials_path(lake, month))


def read_partials(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.option("basePath", f"{lake}/partials").parquet(f"{lake}/partials")


def merged_gold(spark: SparkSession, lake: str) -> DataFrame:
    """Gold from the partial state of every month."""
    return metrics.merge_partials(read_partials(spark, lake)).orderBy("pickup_date")


def replay_copies(spark: SparkSession, trips: DataFrame, landings: DataFrame, lake: str) -> DataFrame:
    """Apply every passing copy in landing order, each replacing its month's
    partials, then merge into gold.

    Copies of one month are applied in order; different months proceed
    concurrently since they touch different folders.
    """
    copies = passing_copies(landings.coalesce(1))
    state = copy_partials(trips, copies)
    order = copies.select("source_month", "file_id", "apply_order").collect()
    by_month: dict[str, list[tuple[int, int]]] = {}
    for r in order:
        by_month.setdefault(r["source_month"], []).append((r["apply_order"], int(r["file_id"])))

    def apply_month(month: str) -> None:
        for _, file_id in sorted(by_month[month]):
            update_month(state, file_id, lake, month)

    for_each_month(sorted(by_month), apply_month)
    return merged_gold(spark, lake)
