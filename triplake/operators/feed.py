"""Changes in the delivered feed: corrected trips, and columns whose values drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from triplake.functions.sql import aggregate
from triplake.operators.quality import VALUE_COLUMNS, last_two_copies
from triplake.schema import PICKUP, RAW_FIELDS

#: The columns that a correction may amend; a trip is known by all others.
AMOUNTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]
IDENTITY = [c for c in VALUE_COLUMNS if c not in AMOUNTS]

NUMBERS = [name for name, kind in RAW_FIELDS if isinstance(kind, (T.LongType, T.DoubleType)) and name != "file_id"]


def trace_corrections(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """Every trip that the last delivery of a month amended, removed or added.

    Trips have no identifier. Equal rows of the last two copies cancel one for one. Of the
    rest, rows that differ only in amounts are versions of one trip; where several could
    pair, both sides pair in order of total, then fare. Equal rows are counted before anything
    is sorted, so what is sorted are the differences only.
    """
    sides = last_two_copies(landings).selectExpr("source_month", "inline(array(struct(old_file_id AS file_id, -1L AS side), struct(new_file_id AS file_id, 1L AS side)))")
    tagged = trips.join(sides, "file_id").select("source_month", "side", *VALUE_COLUMNS)
    left = aggregate(tagged.groupBy("source_month", *VALUE_COLUMNS), "sum(side) AS net").where("net <> 0")
    keys = ["source_month", *IDENTITY]
    single = left.selectExpr(*keys, "total_amount", "fare_amount", "net > 0 AS is_new", "explode(sequence(1L, abs(net))) AS copy").selectExpr(
        "*", f"row_number() OVER (PARTITION BY {', '.join(keys)}, is_new ORDER BY total_amount, fare_amount) AS place"
    )
    value = "max(CASE WHEN {}is_new THEN {} END) AS {}"
    pairs = aggregate(
        single.groupBy(*keys, "place"),
        "bool_or(is_new) AS has_new", "bool_or(NOT is_new) AS has_old",
        value.format("NOT ", "fare_amount", "old_fare"), value.format("", "fare_amount", "new_fare"),
        value.format("NOT ", "total_amount", "old_total"), value.format("", "total_amount", "new_total"),
    )
    return pairs.selectExpr(
        "source_month", "CASE WHEN has_new AND has_old THEN 'amended' WHEN has_new THEN 'added' ELSE 'removed' END AS change",
        PICKUP, "PULocationID", "old_fare", "new_fare", "old_total", "new_total",
    )


def month_profile(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Counts, range, median and drift of every numeric column of each month.

    ``rows`` are the current rows with source_month, ``copies`` the months that have a current
    copy. ``drift`` is the largest difference between this month's and the previous month's
    share of numbers up to any value (0 to 1). The rows are first counted by value; each
    column's distinct values of a month are then sorted once, not its rows.
    """
    cells = ", ".join(f"struct('{c}' AS column_name, CAST({c} AS DOUBLE) AS value)" for c in NUMBERS)
    values = aggregate(rows.selectExpr("source_month", f"inline(array({cells}))").groupBy("source_month", "column_name", "value"), "count(1) AS n")
    counted = values.selectExpr("*", "value IS NOT NULL AND NOT isnan(value) AS is_number")
    totals = aggregate(
        counted.groupBy("source_month", "column_name"),
        "sum(n) AS total_rows", "coalesce(sum(n) FILTER (WHERE value IS NULL), 0L) AS null_rows", "coalesce(sum(n) FILTER (WHERE isnan(value)), 0L) AS nan_rows",
        "count_if(is_number) AS distinct_values", "min(value) FILTER (WHERE is_number) AS min_value", "max(value) FILTER (WHERE is_number) AS max_value",
    )
    numbers = counted.where("is_number").selectExpr("source_month", "column_name", "value", "n", "sum(n) OVER (PARTITION BY source_month, column_name) AS size")
    ranked = numbers.selectExpr("*", "sum(n) OVER (PARTITION BY source_month, column_name ORDER BY value) AS upto")
    middle = aggregate(
        ranked.groupBy("source_month", "column_name"),
        "(min(value) FILTER (WHERE upto >= (size + 1) div 2) + min(value) FILTER (WHERE upto >= size div 2 + 1)) / 2 AS median_value",
    )
    following = "date_format(add_months(to_date(source_month, 'yyyy-MM'), 1), 'yyyy-MM')"
    both = numbers.selectExpr(f"""inline(array(
        struct(source_month, column_name, value, n AS own, size AS own_size, 0L AS earlier, CAST(NULL AS BIGINT) AS earlier_size),
        struct({following} AS source_month, column_name, value, 0L AS own, CAST(NULL AS BIGINT) AS own_size, n AS earlier, size AS earlier_size)))""")
    merged = aggregate(both.groupBy("source_month", "column_name", "value"), "sum(own) AS own", "sum(earlier) AS earlier", "max(own_size) AS own_size", "max(earlier_size) AS earlier_size")
    running = merged.selectExpr(
        "source_month", "column_name",
        *[f"sum({c}) OVER (PARTITION BY source_month, column_name ORDER BY value) / max({c}_size) OVER (PARTITION BY source_month, column_name) AS {c}_share" for c in ("own", "earlier")],
    )
    drift = aggregate(running.groupBy("source_month", "column_name"), "max(abs(own_share - earlier_share)) AS drift")
    names = ", ".join(f"'{c}'" for c in NUMBERS)
    months = copies.selectExpr("source_month", f"explode(array({names})) AS column_name")
    found = months
    for part in (totals, middle, drift):
        found = found.join(part, ["source_month", "column_name"], "left")
    return found.na.fill(0, ["total_rows", "null_rows", "nan_rows", "distinct_values"]).select(
        "source_month", "column_name", "total_rows", "null_rows", "nan_rows", "distinct_values", "min_value", "median_value", "max_value", "drift"
    )
