"""Demand and revenue reports over the daily metrics and clean trips.

These answer the questions the lake exists for: which days and hours have low
demand, how revenue trends day to day and month to month, and which weekdays
or weekday-hours are openings for promotions.

Design for scale: reports read the trips once and aggregate them first (partial
aggregation, one row per date or cell per task), then work on calendar-sized
tables. Comparisons with an earlier period and trailing windows send each day to
the days it contributes to, so no step sorts all dates into a single partition.

Reports by day also take the daily metrics themselves, so that a dashboard can
refresh them from gold without reading any trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.functions.duck import exact_sum_sql
from triplake.functions.exact import exact_sum
from triplake.functions.sql import aggregate, beside_previous
from triplake.functions.times import month_start, week_start, weekday
from triplake.operators.cleaning import CLEAN_TRIPS_SQL
from triplake.schema import PICKUP

YEAR_START = "2023-01-01"
YEAR_END = "2023-12-31"


def pickup_between(start: str | None, end: str | None) -> str:
    """Inclusive pickup-date bounds written on the stored pickup time.

    ``to_date(pickup) BETWEEN a AND b`` cannot reach the Parquet reader; the
    same bounds on the timestamp column can (``PushedFilters``).
    """
    parts = []
    if start is not None:
        parts.append(f"{PICKUP} >= CAST(DATE'{start}' AS TIMESTAMP_NTZ)")
    if end is not None:
        parts.append(f"{PICKUP} < CAST(date_add(DATE'{end}', 1) AS TIMESTAMP_NTZ)")
    return " AND ".join(parts) if parts else "TRUE"


def daily_trips_revenue(trips: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per pickup date between ``start`` and ``end``: total_trips and exact total_revenue.

    ``trips`` are clean trips, or the daily metrics, which have both columns already.
    """
    if "total_trips" in trips.columns:
        bounds = [f"pickup_date {op} DATE'{day}'" for op, day in ((">=", start), ("<=", end)) if day]
        return trips.where(" AND ".join(bounds) or "TRUE").select("pickup_date", "total_trips", "total_revenue")
    return aggregate(
        trips.where(pickup_between(start, end)).groupBy("pickup_date"),
        "count(1) AS total_trips",
        f"{exact_sum('total_amount')} AS total_revenue",
    )


def low_demand_days(trips: DataFrame, k: int = 10, start: str | None = YEAR_START, end: str | None = YEAR_END) -> DataFrame:
    """The k dates with the fewest trips, earliest first on ties, ranked 1..k."""
    top = daily_trips_revenue(trips, start, end).orderBy("total_trips", "pickup_date").limit(k)
    return top.selectExpr(
        "pickup_date",
        "total_trips",
        "total_revenue",
        "CAST(row_number() OVER (ORDER BY total_trips, pickup_date) AS INT) AS demand_rank",
    )


def revenue_trend_daily(trips: DataFrame) -> DataFrame:
    """Each date's revenue and its change from the previous calendar day."""
    days = beside_previous(daily_trips_revenue(trips), "pickup_date", "date_add(pickup_date, 1)", ["total_revenue"])
    return days.selectExpr("pickup_date", "total_revenue", "round(total_revenue - prev_total_revenue, 2) AS revenue_change")


def revenue_trend_monthly(trips: DataFrame) -> DataFrame:
    """Each month's trips and revenue (summed from the daily rows) and the change
    from the previous calendar month."""
    monthly = aggregate(
        daily_trips_revenue(trips)
        .selectExpr(f"{month_start('pickup_date')} AS month_start", "total_trips", "total_revenue")
        .groupBy("month_start"),
        "CAST(sum(total_trips) AS BIGINT) AS total_trips",
        f"{exact_sum('total_revenue')} AS total_revenue",
    )
    return beside_previous(monthly, "month_start", "add_months(month_start, 1)", ["total_trips", "total_revenue"]).selectExpr(
        "month_start", "total_trips", "total_revenue", "round(total_revenue - prev_total_revenue, 2) AS revenue_change"
    )


def promotion_weekdays(trips: DataFrame, start: str | None = YEAR_START, end: str | None = YEAR_END) -> DataFrame:
    """Mean trips per observed day for each weekday, flagged when below the mean
    over all observed days."""
    daily = daily_trips_revenue(trips, start, end)
    per_weekday = aggregate(
        daily.selectExpr(f"{weekday('pickup_date')} AS weekday", "total_trips AS trips").groupBy("weekday"),
        "count(1) AS days",
        "sum(trips) AS trips",
    )
    # Seven rows at most: the overall mean is a window over them.
    return per_weekday.selectExpr(
        "CAST(weekday AS INT) AS weekday",
        "days",
        "trips / days AS avg_trips",
        "trips / days < sum(trips) OVER () / sum(days) OVER () AS is_candidate",
    )


def weekday_hour_cells(silver: DataFrame, start: str | None = YEAR_START, end: str | None = YEAR_END) -> DataFrame:
    """Per (weekday, pickup_hour) cell: trips, days of that weekday with any trip, mean."""
    hours = aggregate(silver.where(pickup_between(start, end)).groupBy("pickup_date", "pickup_hour"), "count(1) AS trips")
    # Each date counts once for its weekday, in the first hour that has trips.
    marked = hours.selectExpr(
        f"{weekday('pickup_date')} AS weekday", "pickup_hour", "trips",
        "CAST(pickup_hour = min(pickup_hour) OVER (PARTITION BY pickup_date) AS INT) AS day",
    )
    cells = aggregate(marked.groupBy("weekday", "pickup_hour"), "CAST(sum(trips) AS BIGINT) AS trips", "sum(day) AS day")
    return cells.selectExpr("*", "CAST(sum(day) OVER (PARTITION BY weekday) AS BIGINT) AS days").selectExpr(
        "CAST(weekday AS INT) AS weekday", "CAST(pickup_hour AS INT) AS pickup_hour", "trips", "days",
        "trips / days AS avg_trips",
    )


def hourly_demand_profile(silver: DataFrame) -> DataFrame:
    return weekday_hour_cells(silver)


def promotion_hours(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k weekday-hour cells with the lowest mean trips per observed day."""
    top = weekday_hour_cells(silver).orderBy("avg_trips", "weekday", "pickup_hour").limit(k)
    return top.selectExpr(
        "weekday",
        "pickup_hour",
        "avg_trips",
        "CAST(row_number() OVER (ORDER BY avg_trips, weekday, pickup_hour) AS INT) AS slot_rank",
    )


def rolling_7day_demand(trips: DataFrame) -> DataFrame:
    """Trips per date and over the trailing seven calendar days (missing days add 0).

    Each date's count is sent to itself and the six following days, then summed per
    target date: a distributed aggregate instead of one sorted partition of all dates.
    """
    sent = daily_trips_revenue(trips).selectExpr("pickup_date", "total_trips", "explode(sequence(0, 6)) AS ahead")
    window = aggregate(
        sent.selectExpr("date_add(pickup_date, ahead) AS pickup_date", "total_trips", "ahead").groupBy("pickup_date"),
        "max(CASE WHEN ahead = 0 THEN total_trips END) AS trips",
        "CAST(sum(total_trips) AS BIGINT) AS trips_7d",
    )
    return window.where("trips IS NOT NULL").selectExpr("*", "CAST(trips_7d AS DOUBLE) / 7 AS avg_trips_7d")


def weekly_trend(trips: DataFrame) -> DataFrame:
    """Trips and revenue per week (Monday start) and the change from the week before."""
    weekly = aggregate(
        trips.selectExpr(f"{week_start('pickup_date')} AS week_start", "total_amount").groupBy("week_start"),
        "count(1) AS trips",
        f"{exact_sum('total_amount')} AS revenue",
    )
    return beside_previous(weekly, "week_start", "date_add(week_start, 7)", ["trips", "revenue"]).selectExpr(
        "week_start",
        "trips",
        "revenue",
        "trips - prev_trips AS trips_change",
        "round(revenue - prev_revenue, 2) AS revenue_change",
    )


def revenue_anomaly_days(
    trips: DataFrame,
    baseline_days: int = 28,
    min_baseline: int = 14,
    threshold: float = 3.0,
    start: str | None = YEAR_START,
    end: str | None = YEAR_END,
) -> DataFrame:
    """Days whose revenue is more than ``threshold`` sample standard deviations away
    from the mean of the previous ``baseline_days`` calendar days."""
    daily = daily_trips_revenue(trips).where("total_revenue IS NOT NULL")
    sent = daily.selectExpr("pickup_date", "total_revenue", f"explode(sequence(0, {int(baseline_days)})) AS ahead").selectExpr(
        "date_add(pickup_date, ahead) AS pickup_date",
        "CASE WHEN ahead = 0 THEN total_revenue END AS total_revenue",
        "CASE WHEN ahead > 0 THEN total_revenue END AS base",
    )
    scored = aggregate(
        sent.groupBy("pickup_date"),
        "max(total_revenue) AS total_revenue",
        "count(base) AS baseline_days",
        "avg(base) AS base_mean",
        "stddev_samp(base) AS base_sd",
    )
    lo = f"DATE'{start}'" if start else "DATE'0001-01-01'"
    hi = f"DATE'{end}'" if end else "DATE'9999-12-31'"
    return (
        scored.where(f"pickup_date BETWEEN {lo} AND {hi} AND baseline_days >= {int(min_baseline)} AND base_sd > 0")
        .selectExpr("pickup_date", "total_revenue", "baseline_days", "(total_revenue - base_mean) / base_sd AS z")
        .where(f"abs(z) > {float(threshold)} AND NOT isnan(z)")
    )


def day_gaps(silver: DataFrame, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Calendar days in [start, end] on which no clean trip was picked up."""
    seen = silver.where(pickup_between(start, end)).select("pickup_date").distinct()
    calendar = silver.sparkSession.range(1).selectExpr(
        f"explode(sequence(DATE'{start}', DATE'{end}')) AS pickup_date"
    )
    return calendar.join(seen, "pickup_date", "left_anti")


_IN_2023 = f"pickup_date BETWEEN DATE'{YEAR_START}' AND DATE'{YEAR_END}'"

# Reference SQL (DuckDB): the ten lowest-demand days of 2023.
LOW_DEMAND_DAYS_SQL = f"""WITH {CLEAN_TRIPS_SQL},
d AS (SELECT pickup_date, count(*) AS total_trips, {exact_sum_sql('total_amount')} AS total_revenue
      FROM clean_trips WHERE {_IN_2023} GROUP BY 1)
SELECT pickup_date, total_trips, total_revenue,
       CAST(row_number() OVER (ORDER BY total_trips, pickup_date) AS INTEGER) AS demand_rank
FROM d ORDER BY total_trips, pickup_date LIMIT 10"""

# Reference SQL (DuckDB): daily revenue and its change from the previous calendar day.
REVENUE_TREND_DAILY_SQL = f"""WITH {CLEAN_TRIPS_SQL},
d AS (SELECT pickup_date, {exact_sum_sql('total_amount')} AS total_revenue FROM clean_trips GROUP BY 1)
SELECT d.pickup_date, d.total_revenue, round(d.total_revenue - p.total_revenue, 2) AS revenue_change
FROM d LEFT JOIN d p ON p.pickup_date = d.pickup_date - INTERVAL 1 DAY"""

# Reference SQL (DuckDB): monthly trips and revenue and the change from the previous month.
REVENUE_TREND_MONTHLY_SQL = f"""WITH {CLEAN_TRIPS_SQL},
d AS (SELECT pickup_date, count(*) AS total_trips, {exact_sum_sql('total_amount')} AS total_revenue FROM clean_trips GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month_start, CAST(sum(total_trips) AS BIGINT) AS total_trips,
             {exact_sum_sql('total_revenue')} AS total_revenue FROM d GROUP BY 1)
SELECT m.month_start, m.total_trips, m.total_revenue, round(m.total_revenue - p.total_revenue, 2) AS revenue_change
FROM m LEFT JOIN m p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)"""

# Reference SQL (DuckDB): mean daily trips per weekday in 2023 and the promotion flag.
PROMOTION_WEEKDAYS_SQL = f"""WITH {CLEAN_TRIPS_SQL},
d AS (SELECT pickup_date, count(*) AS trips FROM clean_trips WHERE {_IN_2023} GROUP BY 1),
w AS (SELECT CAST(isodow(pickup_date) - 1 AS INTEGER) AS weekday, count(*) AS days, sum(trips) AS trips FROM d GROUP BY 1)
SELECT weekday, days, trips / days AS avg_trips,
       trips / days < (SELECT avg(trips) FROM d) AS is_candidate FROM w"""

_CELLS_SQL = f"""c AS (SELECT CAST(isodow(pickup_date) - 1 AS INTEGER) AS weekday, pickup_hour, count(*) AS trips
      FROM clean_trips WHERE {_IN_2023} GROUP BY 1, 2),
dd AS (SELECT CAST(isodow(pickup_date) - 1 AS INTEGER) AS weekday, count(DISTINCT pickup_date) AS days
       FROM clean_trips WHERE {_IN_2023} GROUP BY 1),
cells AS (SELECT c.weekday, c.pickup_hour, c.trips, dd.days, c.trips / dd.days AS avg_trips FROM c JOIN dd USING (weekday))"""

# Reference SQL (DuckDB): mean trips per observed day in each weekday-hour cell of 2023.
HOURLY_DEMAND_PROFILE_SQL = f"WITH {CLEAN_TRIPS_SQL}, {_CELLS_SQL} SELECT * FROM cells"

# Reference SQL (DuckDB): the ten weekday-hour cells with the lowest mean trips.
PROMOTION_HOURS_SQL = f"""WITH {CLEAN_TRIPS_SQL}, {_CELLS_SQL}
SELECT weekday, pickup_hour, avg_trips,
       CAST(row_number() OVER (ORDER BY avg_trips, weekday, pickup_hour) AS INTEGER) AS slot_rank
FROM cells ORDER BY avg_trips, weekday, pickup_hour LIMIT 10"""

# Reference SQL (DuckDB): trailing seven-calendar-day trips.
ROLLING_7DAY_DEMAND_SQL = f"""WITH {CLEAN_TRIPS_SQL},
d AS (SELECT pickup_date, count(*) AS trips FROM clean_trips GROUP BY 1)
SELECT a.pickup_date, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d, sum(b.trips) / 7.0 AS avg_trips_7d
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date, a.trips"""

# Reference SQL (DuckDB): weekly trips and revenue and the change from the previous week.
WEEKLY_TREND_SQL = f"""WITH {CLEAN_TRIPS_SQL},
w AS (SELECT CAST(date_trunc('week', pickup_date) AS DATE) AS week_start, count(*) AS trips,
             {exact_sum_sql('total_amount')} AS revenue FROM clean_trips GROUP BY 1)
SELECT w.week_start, w.trips, w.revenue, w.trips - p.trips AS trips_change, round(w.revenue - p.revenue, 2) AS revenue_change
FROM w LEFT JOIN w p ON p.week_start = CAST(w.week_start - INTERVAL 7 DAY AS DATE)"""

# Reference SQL (DuckDB): days of 2023 without any clean trip.
DAY_GAPS_SQL = f"""WITH {CLEAN_TRIPS_SQL}
SELECT CAST(g.d AS DATE) AS pickup_date FROM generate_series(DATE'{YEAR_START}', DATE'{YEAR_END}', INTERVAL 1 DAY) AS g(d)
WHERE CAST(g.d AS DATE) NOT IN (SELECT pickup_date FROM clean_trips)"""

# Reference SQL (DuckDB): 2023 revenue outliers against the previous 28 days.
REVENUE_ANOMALY_DAYS_SQL = f"""WITH {CLEAN_TRIPS_SQL},
d AS (SELECT pickup_date, {exact_sum_sql('total_amount')} AS total_revenue FROM clean_trips GROUP BY 1 HAVING total_revenue IS NOT NULL),
s AS (SELECT a.pickup_date, a.total_revenue, count(b.total_revenue) AS baseline_days,
             avg(b.total_revenue) AS m, stddev_samp(b.total_revenue) AS sd
      FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 28 DAY AND a.pickup_date - INTERVAL 1 DAY
      WHERE a.{_IN_2023} GROUP BY 1, 2)
SELECT pickup_date, total_revenue, baseline_days, (total_revenue - m) / sd AS z
FROM s WHERE baseline_days >= 14 AND sd > 0 AND abs((total_revenue - m) / sd) > 3"""
