"""Audit of monthly trip files by their own footers, before anything is loaded.

A Parquet footer names the columns and counts the rows of its file, so a few kilobytes tell
what a file of any size holds, and whether it is one at all. Executors read the footers,
many files at a time; the driver sees neither files nor footers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from triplake.sources.landings import STATUS_BAD_MAGIC, STATUS_EMPTY, STATUS_MISSING, STATUS_OK, STATUS_TRUNCATED

STATUS_BAD_FOOTER = "bad_footer"

#: What an audit adds to each file.
FOUND = "status string, size_bytes long, file_rows long, columns map<string, string>"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an address as Spark writes it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    scheme, rest = path.split("://", 1)
    return fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{rest}")


def audit_file(path: str | None) -> tuple[str, int | None, int | None, list[tuple[str, str]] | None]:
    """Status, size, rows, and columns with their types; rows and columns only where the status is ok."""
    if not path:
        return STATUS_MISSING, None, None, None
    system, name = _located(path)
    info = system.get_file_info(name)
    if info.type != fs.FileType.File:
        return STATUS_MISSING, None, None, None
    if info.size < 4:
        return STATUS_TRUNCATED if info.size else STATUS_EMPTY, info.size, None, None
    with system.open_input_file(name) as file:
        if file.read_at(4, info.size - 4) != b"PAR1":
            return STATUS_BAD_MAGIC, info.size, None, None
        try:
            footer = pq.read_metadata(file)
            columns = [(field.name, str(field.type)) for field in footer.schema.to_arrow_schema()]
        except (pa.ArrowException, OSError, ValueError):
            return STATUS_BAD_FOOTER, info.size, None, None
    return STATUS_OK, info.size, footer.num_rows, columns


def audit_footers(files: DataFrame) -> DataFrame:
    """``files`` with the audit of the file that ``path`` names: status, size_bytes, file_rows, columns.

    ``path`` is a local path or an address that Arrow opens (file, hdfs, s3, gs, abfs); any
    other columns are kept. Status is 'ok', 'missing' (also for a null path), 'empty',
    'truncated' (under four bytes), 'bad_magic' (does not end like a Parquet file) or
    'bad_footer' (ends like one but is none). ``columns`` maps names to types.
    """
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(audit_file(path) for path in batch.column("path").to_pylist()))
            columns = [pa.array(own, kind) for own, kind in zip(found, kinds)] or [pa.nulls(0, kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("file"), *columns], names=["file", "status", "size_bytes", "file_rows", "columns"])

    dealt = files.selectExpr("struct(*) AS file", "path").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInArrow(run, f"file {files.schema.simpleString()}, {FOUND}").select("file.*", "status", "size_bytes", "file_rows", "columns")


def column_changes(audited: DataFrame) -> DataFrame:
    """The audit with ``changed_columns``: names added, gone or of another type since the previous good file.

    Files follow each other by landed_at, then file_id. The first good file has none, and
    files that are not good have null. There is one row for each file, not for each trip.
    """
    good = audited.where(f"status = '{STATUS_OK}'").selectExpr("*", "lag(columns) OVER (ORDER BY landed_at, file_id) AS earlier")
    compared = good.selectExpr(
        *[f"`{c}`" for c in audited.columns],
        """CASE WHEN earlier IS NULL THEN CAST(array() AS ARRAY<STRING>) ELSE array_sort(filter(
            array_union(map_keys(columns), map_keys(earlier)),
            name -> NOT try_element_at(columns, name) <=> try_element_at(earlier, name))) END AS changed_columns""",
    )
    others = audited.where(f"status <> '{STATUS_OK}'").selectExpr("*", "CAST(NULL AS ARRAY<STRING>) AS changed_columns")
    return compared.unionByName(others)
