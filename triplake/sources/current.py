"""Selecting the current rows of the trip table.

``trip_records`` holds the rows of every delivered copy; superseded and failed
copies must not count. The current copies are joined to the trips by ``file_id``.
There is one per month, so Spark broadcasts them and the trips are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.session import fresh_folder, settings
from triplake.sources.landings import current_copies

# Files that a task writes side by side; rows of further copies are sorted.
OPEN_FILES = 64


def current_rows(trips: DataFrame, landings: DataFrame, tag_month: bool = True) -> DataFrame:
    """Rows of each month's current copy, optionally tagged with ``source_month``."""
    copies = current_copies(landings.coalesce(1))
    rows = trips.join(copies, "file_id")
    return rows.select(*trips.columns, *(["source_month"] if tag_month else []))


def write_copies(rows: DataFrame, folder: str, by: str = "file_id") -> None:
    """Adds ``rows`` to ``folder``, with a subfolder for each value of ``by``, one for each copy.

    A task keeps the files of its copies open side by side. It would otherwise sort all its
    rows by copy in memory first.
    """
    with settings(rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        rows.write.mode("append").partitionBy(by).parquet(folder)


def staged_copies(trips: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of ``copies`` (file_id), stored by file_id in the shared work folder.

    Jobs that write each month on its own read the trip table once, here, and then
    only the folder of the copy they need (``where("file_id = ...")`` prunes the rest).
    """
    spark = trips.sparkSession
    folder = fresh_folder(spark, "copies")
    rows = trips.join(copies.select("file_id"), "file_id", "left_semi").select(trips.columns)
    write_copies(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder).select(trips.columns)


# Reference SQL (DuckDB) for the current rows, used to test the selection above.
CURRENT_ROWS_SQL = """
current_copies AS (
    SELECT file_id, source_month FROM (
        SELECT file_id, source_month,
               row_number() OVER (PARTITION BY source_month ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM file_landings
        WHERE size_bytes >= 4 AND trailer IS NOT NULL AND trailer = 'PAR1'::BLOB
    ) WHERE rn = 1
),
current_rows AS (
    SELECT t.*, c.source_month FROM trip_records t JOIN current_copies c USING (file_id)
)"""
