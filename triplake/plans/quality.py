"""Quality checks: every current row judged against the five cleaning rules.

Rejected rows go to a quarantine table with the list of rules they fail, rule
failure counts are written per month, and clean rows continue to silver
unchanged. The counts are taken from the stored quarantine, which names every
failed rule, so the trips are read only for the quarantine and for silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.sql import aggregate
from triplake.operators import cleaning, quality
from triplake.sources import lake as lake_io


def run_checks(spark: SparkSession, current: DataFrame, copies: DataFrame, lake: str) -> DataFrame:
    """Write quarantine, per-month rule counts and silver; return the quarantine."""
    lake_io.write_folder(cleaning.quarantine(current), f"{lake}/quarantine")
    rejected = spark.read.parquet(f"{lake}/quarantine")
    failed = aggregate(rejected.groupBy("source_month"), *[f"count_if(array_contains(reasons, '{r}')) AS {r}" for r in cleaning.RULES])
    rules = ", ".join(f"'{r}', {r}" for r in cleaning.RULES)
    lake_io.write_folder(
        quality.for_every_month(failed, copies).selectExpr("source_month", f"stack({len(cleaning.RULES)}, {rules}) AS (rule, failed_rows)"),
        f"{lake}/quality",
    )
    clean = cleaning.refine(current)
    clean.write.mode("overwrite").partitionBy("source_month").parquet(f"{lake}/silver")
    return rejected
