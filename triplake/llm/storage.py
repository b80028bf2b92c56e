"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.session import fresh_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read back from Parquet under ``spark.checkpoint.dir``.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    and iterative jobs do not plan their earlier steps again.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
