"""Audit of real files in a landing folder: exists, non-empty, ends in PAR1.

Files are looked up through Hadoop's file systems, so every address and every
credential that Spark can read with works here too. Only a file's size and its last
four bytes are read. Status is 'ok', 'missing', 'empty', 'truncated' (1 to 3 bytes)
or 'bad_magic'. The check is shallow: a file that ends in PAR1 but is not Parquet
passes here and fails when its schema is bound.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from triplake.sources.landings import copy_status

PROBES = 16


def _probe(spark: SparkSession, path: str) -> tuple[str, int | None, bytes | None]:
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(found) or not fs.getFileStatus(found).isFile():
        return path, None, None
    size = fs.getFileStatus(found).getLen()
    stream = fs.open(found)
    try:
        stream.seek(max(0, size - 4))
        return path, size, bytes(stream.read() for _ in range(min(4, size))) or None
    finally:
        stream.close()


def inspect_files(manifest: DataFrame) -> DataFrame:
    """``manifest`` lists files by ``path``, one a month (other columns are kept); adds
    size_bytes, trailer and status. A null path is 'missing'."""
    spark = manifest.sparkSession
    paths = [r["path"] for r in manifest.select("path").distinct().collect() if r["path"]]
    with ThreadPoolExecutor(PROBES) as pool:
        probed = list(pool.map(lambda path: _probe(spark, path), paths))
    return manifest.join(spark.createDataFrame(probed, "path string, size_bytes bigint, trailer binary"), "path", "left").selectExpr(
        "*", f"CASE WHEN size_bytes IS NULL THEN 'missing' ELSE {copy_status()} END AS status"
    )
