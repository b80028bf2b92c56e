"""Data-quality measures of the delivered copies.

* Exact repeated rows within each month's current copy: rows are counted per
  distinct value of all twenty columns (partial aggregation collapses repeats
  inside each task), then folded per month.
* Re-delivery differences: the last two passing copies of a month are compared
  as multisets in one aggregate (rows of both copies grouped by their
  nineteen value columns, counted per side) instead of a join, so a value that
  repeats many times never multiplies into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.functions.sql import aggregate
from triplake.operators.cleaning import CURRENT_ROWS_SQL
from triplake.schema import RAW_COLUMNS
from triplake.sources.landings import passing_copies

VALUE_COLUMNS = [c for c in RAW_COLUMNS if c != "file_id"]


def duplicate_trip_rows(rows: DataFrame) -> DataFrame:
    """Per month: current rows, distinct rows that repeat, and the surplus copies."""
    keys = ["source_month", *RAW_COLUMNS]
    groups = aggregate(rows.groupBy(*keys), "count(1) AS c")
    return aggregate(
        groups.groupBy("source_month"),
        "CAST(sum(c) AS BIGINT) AS rows",
        "count_if(c > 1) AS dup_groups",
        "CAST(sum(c - 1) AS BIGINT) AS extra_rows",
    )


def for_every_month(counts: DataFrame, copies: DataFrame) -> DataFrame:
    """Counts per source_month with a row of zeros for months whose current copy has no rows."""
    names = [c for c in counts.columns if c != "source_month"]
    return copies.select("source_month").join(counts, "source_month", "left").na.fill(0, names)


def last_two_copies(landings: DataFrame) -> DataFrame:
    """For months with two or more passing copies: the previous and the last applied."""
    ranked = passing_copies(landings.coalesce(1)).selectExpr(
        "source_month",
        "file_id",
        "row_number() OVER (PARTITION BY source_month ORDER BY landed_at DESC, file_id DESC) AS back",
    )
    pairs = aggregate(
        ranked.where("back <= 2").groupBy("source_month"),
        "max_by(file_id, -back) AS new_file_id",
        "max_by(file_id, back) AS old_file_id",
        "count(1) AS copies",
    )
    return pairs.where("copies = 2").select("source_month", "old_file_id", "new_file_id")


def redelivery_diff(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """Rows kept, removed and added between the last two passing copies of a month."""
    pairs = last_two_copies(landings)
    sides = pairs.selectExpr("source_month", "explode(array(old_file_id, new_file_id)) AS file_id", "old_file_id")
    tagged = trips.join(sides, "file_id").selectExpr("source_month", "file_id = old_file_id AS is_old", *VALUE_COLUMNS)
    counted = aggregate(
        tagged.groupBy("source_month", *VALUE_COLUMNS),
        "count_if(is_old) AS o",
        "count_if(NOT is_old) AS n",
    )
    diff = aggregate(
        counted.groupBy("source_month"),
        "CAST(sum(least(o, n)) AS BIGINT) AS kept_rows",
        "CAST(sum(o - least(o, n)) AS BIGINT) AS removed_rows",
        "CAST(sum(n - least(o, n)) AS BIGINT) AS added_rows",
    )
    return pairs.join(diff, "source_month", "left").selectExpr(
        "source_month",
        "old_file_id",
        "new_file_id",
        "coalesce(kept_rows, 0) AS kept_rows",
        "coalesce(removed_rows, 0) AS removed_rows",
        "coalesce(added_rows, 0) AS added_rows",
    )


_ALL = ", ".join(RAW_COLUMNS)
_VALUES = ", ".join(VALUE_COLUMNS)

# Reference SQL (DuckDB): repeated rows within each month's current copy.
DUPLICATE_TRIP_ROWS_SQL = f"""WITH {CURRENT_ROWS_SQL},
g AS (SELECT source_month, count(*) AS c FROM current_rows GROUP BY source_month, {_ALL})
SELECT source_month, CAST(sum(c) AS BIGINT) AS rows, count(*) FILTER (WHERE c > 1) AS dup_groups,
       CAST(sum(c - 1) AS BIGINT) AS extra_rows FROM g GROUP BY 1"""

# Reference SQL (DuckDB): multiset difference of the last two passing copies per month.
REDELIVERY_DIFF_SQL = f"""WITH p AS (
  SELECT file_id, source_month,
         row_number() OVER (PARTITION BY source_month ORDER BY landed_at DESC, file_id DESC) AS back
  FROM file_landings WHERE size_bytes >= 4 AND trailer = 'PAR1'::BLOB),
pairs AS (SELECT source_month, max(file_id) FILTER (WHERE back = 2) AS old_file_id,
                 max(file_id) FILTER (WHERE back = 1) AS new_file_id
          FROM p WHERE back <= 2 GROUP BY 1 HAVING count(*) = 2),
t AS (SELECT pairs.source_month, tr.file_id = pairs.old_file_id AS is_old, {', '.join('tr.' + c for c in VALUE_COLUMNS)}
      FROM trip_records tr JOIN pairs ON tr.file_id IN (pairs.old_file_id, pairs.new_file_id)),
c AS (SELECT source_month, count(*) FILTER (WHERE is_old) AS o, count(*) FILTER (WHERE NOT is_old) AS n
      FROM t GROUP BY source_month, {_VALUES}),
d AS (SELECT source_month, CAST(sum(least(o, n)) AS BIGINT) AS kept_rows, CAST(sum(o - least(o, n)) AS BIGINT) AS removed_rows,
             CAST(sum(n - least(o, n)) AS BIGINT) AS added_rows FROM c GROUP BY 1)
SELECT pairs.source_month, old_file_id, new_file_id, coalesce(kept_rows, 0) AS kept_rows,
       coalesce(removed_rows, 0) AS removed_rows, coalesce(added_rows, 0) AS added_rows
FROM pairs LEFT JOIN d USING (source_month)"""
