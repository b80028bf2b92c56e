"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that must cut lineage or stage output write under the folder that
``spark.checkpoint.dir`` names. Driver and executors must all reach it, so it is
read from the session and never made up.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "triplake", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local-mode session sized for tests and single-machine runs.

    Jobs need ``checkpoint_dir`` unless Spark's configuration names the folder already.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TRIPLAKE_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Changes settings of the session for a while; afterwards it has its own again."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session names."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return current.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df`` computed once and read back from a new folder there.

    Unlike a cached table this survives lost executors and needs no memory.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
