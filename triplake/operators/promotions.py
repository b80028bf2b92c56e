"""Whether promotions are worth while: why revenue changed, and what a promotion achieved."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.functions.exact import loose_sum, partial_sum, ratio
from triplake.functions.sql import aggregate
from triplake.functions.times import month_start
from triplake.operators.reports import YEAR_END, YEAR_START, pickup_between


def revenue_change_drivers(silver: DataFrame, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Each zone's revenue change from the previous month, split into fewer trips and less revenue per trip.

    ``price_effect`` is the revenue above what the month's trips would have brought at the
    previous month's revenue per trip, ``volume_effect`` the rest. One row for each month after
    the first of the period and zone with trips in it or the month before. Sums are exact,
    nulls count as 0 and a NaN shows. Each month is sent to the next one too, so the trips are
    read and summed once.
    """
    months = aggregate(
        silver.where(pickup_between(start, end)).selectExpr(f"{month_start('pickup_date')} AS month_start", "PULocationID", "total_amount").groupBy("month_start", "PULocationID"),
        "count(1) AS n", f"coalesce({partial_sum('total_amount')}, 0) AS v", f"{loose_sum('total_amount')} AS odd",
    )
    nothing = "0L AS {0}, CAST(0 AS DECIMAL(38, 6)) AS {1}, CAST(NULL AS DOUBLE) AS {2}"
    own = f"struct(month_start, PULocationID, n, v, odd, {nothing.format('n0', 'v0', 'odd0')})"
    later = f"struct(add_months(month_start, 1) AS month_start, PULocationID, {nothing.format('n', 'v', 'odd')}, n AS n0, v AS v0, odd AS odd0)"
    pairs = aggregate(
        months.selectExpr(f"inline(array({own}, {later}))").groupBy("month_start", "PULocationID"),
        *[f"CAST(sum({c}) AS BIGINT) AS {c}" for c in ("n", "n0")], *[f"CAST(sum({c}) AS DECIMAL(38, 6)) AS {c}" for c in ("v", "v0")], *[f"sum({c}) AS {c}" for c in ("odd", "odd0")],
    ).where(f"month_start > DATE'{start}' AND month_start <= DATE'{end}'")
    now, before = (f"(CAST({v} AS DOUBLE) + coalesce({odd}, 0D))" for v, odd in (("v", "odd"), ("v0", "odd0")))
    exact = "odd IS NULL AND odd0 IS NULL"
    effects = pairs.selectExpr(
        "month_start", "PULocationID",
        f"CASE WHEN {exact} THEN CAST(round(v - v0, 2) AS DOUBLE) ELSE {now} - {before} END AS revenue_change",
        f"CASE WHEN n0 = 0 THEN 0D WHEN {exact} THEN CAST({ratio('v * n0 - v0 * n', 'n0')} AS DOUBLE) ELSE {now} - n * {before} / n0 END AS price_effect",
    )
    return effects.selectExpr("*", "round(revenue_change - price_effect, 2) AS volume_effect")


def promotion_uplift(
    silver: DataFrame, zones: DataFrame, promoted: str = "LocationID % 10 = 0", first: str = "2023-06-05", last: str = "2023-07-02"
) -> DataFrame:
    """What a promotion between two dates did to the trips of each promoted zone.

    ``promoted`` is a condition on LocationID; all other listed zones are controls. Without
    the promotion a zone's trips would have grown from the equally long period before as those of
    all controls did. ``chance`` is the share of controls that surpass their own expectation
    by as many standard deviations or more. Null where a division by zero would be needed.
    """
    length = f"(datediff(DATE'{last}', DATE'{first}') + 1)"
    base = silver.sparkSession.sql(f"SELECT CAST(date_sub(DATE'{first}', {length}) AS STRING)").first()[0]
    counted = aggregate(
        silver.where(pickup_between(base, last)).groupBy("PULocationID"),
        f"count_if(pickup_date < DATE'{first}') AS base_trips", f"count_if(pickup_date >= DATE'{first}') AS trips",
    )
    listed = zones.selectExpr("LocationID", f"coalesce({promoted}, FALSE) AS promoted").join(counted.withColumnRenamed("PULocationID", "LocationID"), "LocationID", "left")
    # From here on there is one row for each listed zone.
    known = listed.selectExpr("LocationID", "promoted", "coalesce(base_trips, 0L) AS base_trips", "coalesce(trips, 0L) AS trips")
    expected = known.selectExpr(
        "*", "base_trips * (sum(CASE WHEN promoted THEN 0 ELSE trips END) OVER () / nullif(sum(CASE WHEN promoted THEN 0 ELSE base_trips END) OVER (), 0)) AS expected_trips"
    ).selectExpr("*", "(trips - expected_trips) / nullif(sqrt(expected_trips), 0) AS score")
    placed = expected.selectExpr(
        "*",
        "count_if(NOT promoted AND score IS NOT NULL) OVER (ORDER BY score DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS above",
        "count_if(NOT promoted AND score IS NOT NULL) OVER () AS controls",
    )
    return placed.where("promoted").selectExpr(
        "LocationID", "base_trips", "trips", "expected_trips", "CASE WHEN score IS NOT NULL THEN above / nullif(controls, 0) END AS chance"
    )
