"""Where the cabs are: trips under way at one moment, and cabs gathering in or leaving zones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.functions.sql import aggregate
from triplake.functions.times import weekday
from triplake.operators.cleaning import CLEAN_TRIPS_SQL
from triplake.schema import DROPOFF, PICKUP


def peak_trips_under_way(silver: DataFrame) -> DataFrame:
    """Each date's highest number of trips under way at one moment, and the earliest such moment.

    A trip is under way from its pickup up to, but not at, its drop-off, on every date it
    touches. Starts and ends are summed by moment, then run up within each minute, across the
    minutes of a day, and across days. So no task sorts more than a minute's moments, a
    day's minutes, or the calendar, however many trips there are.
    """
    events = silver.selectExpr(f"inline(array(struct({PICKUP} AS at, 1L AS change), struct({DROPOFF} AS at, -1L AS change)))")
    moments = aggregate(events.groupBy("at"), "sum(change) AS change").selectExpr(
        "*", "to_date(at) AS day", "hour(at) * 60 + minute(at) AS minute"
    )
    running = moments.selectExpr("*", "sum(change) OVER (PARTITION BY day, minute ORDER BY at) AS level")
    # The least struct has the highest level, and of equal ones the earliest moment.
    minutes = aggregate(
        running.groupBy("day", "minute"),
        "sum(change) AS change",
        "min(struct(-level AS low, at)) AS peak",
        "sum(CASE WHEN at = CAST(day AS TIMESTAMP_NTZ) THEN change ELSE 0 END) AS midnight",
    ).selectExpr(
        "*", "coalesce(sum(change) OVER (PARTITION BY day ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before"
    )
    days = aggregate(
        minutes.groupBy("day"),
        "sum(change) AS change", "min(struct(peak.low - before AS low, peak.at AS at)) AS peak", "sum(midnight) AS midnight",
    ).selectExpr(
        "day", "peak", "midnight",
        "coalesce(sum(change) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before",
        "sum(change) OVER (ORDER BY day) AS after",
        "lead(day) OVER (ORDER BY day) AS next",
    )
    found = days.selectExpr(
        """inline(concat(
            array(struct(day, before + greatest(midnight, -peak.low) AS peak_trips,
                         CASE WHEN midnight >= -peak.low THEN CAST(day AS TIMESTAMP_NTZ) ELSE peak.at END AS peak_at)),
            transform(CASE WHEN after > 0 AND next > date_add(day, 1) THEN sequence(date_add(day, 1), date_sub(next, 1)) ELSE array() END,
                      d -> struct(d AS day, after AS peak_trips, CAST(d AS TIMESTAMP_NTZ) AS peak_at))))"""
    )
    return found.where("peak_trips > 0")


def zone_cab_balance(silver: DataFrame) -> DataFrame:
    """Trips that start and end in each zone by weekday (Monday 0) and hour; the surplus is cabs left free there.

    A null zone drops only its end of the trip.
    """
    events = silver.selectExpr(
        f"inline(array(struct(PULocationID AS zone, {PICKUP} AS at, 1L AS starts, 0L AS ends), struct(DOLocationID AS zone, {DROPOFF} AS at, 0L AS starts, 1L AS ends)))"
    ).where("zone IS NOT NULL")
    cells = events.selectExpr("zone", f"CAST({weekday('at')} AS INT) AS weekday", "CAST(hour(at) AS INT) AS hour", "starts", "ends")
    return aggregate(
        cells.groupBy("zone", "weekday", "hour"), "sum(starts) AS starts", "sum(ends) AS ends", "sum(ends) - sum(starts) AS surplus"
    )


# Reference SQL (DuckDB): trips that start and end in each zone by weekday and hour.
ZONE_CAB_BALANCE_SQL = f"""WITH {CLEAN_TRIPS_SQL}
, e AS (
    SELECT PULocationID AS zone, tpep_pickup_datetime AS at, 1 AS s FROM clean_trips
    UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, 0 FROM clean_trips
)
SELECT zone, CAST(isodow(at) - 1 AS INTEGER) AS weekday, CAST(hour(at) AS INTEGER) AS hour,
       CAST(sum(s) AS BIGINT) AS starts, CAST(sum(1 - s) AS BIGINT) AS ends, CAST(sum(1 - 2 * s) AS BIGINT) AS surplus
FROM e WHERE zone IS NOT NULL GROUP BY ALL"""
