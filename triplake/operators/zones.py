"""Zone-level demand: the trip flows between pickup and drop-off zones.

``zone_lookup`` is the fixed list of zone codes (a few hundred rows). Names are
cleaned once here: surrounding white space removed, a blank or missing borough
or service zone reads 'Unknown', case kept. The list is joined to the trips without a
hint: Spark broadcasts it as long as it is small, so no trip row is shuffled for the
lookup, and chooses another join beyond that.

Aggregates by zone rely on partial aggregation: even a zone holding a tenth of
all pickups becomes one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.duck import exact_mean_sql, exact_sum_sql
from triplake.functions.exact import exact_mean, exact_sum
from triplake.functions.sql import aggregate, beside_previous
from triplake.functions.times import month_start
from triplake.operators.cleaning import CLEAN_TRIPS_SQL, CURRENT_ROWS_SQL
from triplake.operators.reports import YEAR_END, YEAR_START, pickup_between

UNKNOWN = "Unknown"


def _clean_name(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^\\\\s+|\\\\s+$', '')"
    return f"CASE WHEN {trimmed} IS NULL OR {trimmed} = '' THEN '{UNKNOWN}' ELSE {trimmed} END"


def zones(zone_lookup: DataFrame) -> DataFrame:
    """Zone codes with cleaned borough and service zone."""
    return zone_lookup.selectExpr(
        "LocationID",
        "Zone",
        f"{_clean_name('Borough')} AS borough",
        f"{_clean_name('service_zone')} AS service_zone",
        "coalesce(regexp_replace(Zone, '^\\\\s+|\\\\s+$', '') <> '', FALSE) AS is_named",
    )


def _with_zone(trips: DataFrame, zone_list: DataFrame, key: str, prefix: str) -> DataFrame:
    z = zone_list.selectExpr(
        f"LocationID AS {prefix}_code", f"borough AS {prefix}_borough", f"service_zone AS {prefix}_service_zone"
    )
    joined = trips.join(z, trips[key] == z[f"{prefix}_code"], "left")
    return joined.selectExpr(
        *[f"`{c}`" for c in trips.columns],
        f"coalesce({prefix}_borough, '{UNKNOWN}') AS {prefix}_borough",
        f"coalesce({prefix}_service_zone, '{UNKNOWN}') AS {prefix}_service_zone",
    )


def zone_daily_demand(silver: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and pickup zone (any code, listed or not)."""
    return aggregate(
        silver.groupBy("pickup_date", "PULocationID"),
        "count(1) AS trips",
        f"{exact_sum('total_amount')} AS revenue",
    )


def borough_daily_demand(silver: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and pickup borough."""
    tagged = _with_zone(silver.select("pickup_date", "PULocationID", "total_amount"), zone_list, "PULocationID", "pu")
    return aggregate(
        tagged.groupBy("pickup_date", F.col("pu_borough").alias("borough")),
        "count(1) AS trips",
        f"{exact_sum('total_amount')} AS revenue",
    )


def borough_pair_flows(silver: DataFrame, zone_list: DataFrame) -> DataFrame:
    """2023 trips and revenue between pickup and drop-off boroughs."""
    rows = silver.where(pickup_between(YEAR_START, YEAR_END)).select("PULocationID", "DOLocationID", "total_amount")
    tagged = _with_zone(_with_zone(rows, zone_list, "PULocationID", "pu"), zone_list, "DOLocationID", "do")
    return aggregate(
        tagged.selectExpr("pu_borough AS pickup_borough", "do_borough AS dropoff_borough", "total_amount").groupBy(
            "pickup_borough", "dropoff_borough"
        ),
        "count(1) AS trips",
        f"{exact_sum('total_amount')} AS revenue",
    )


def service_zone_revenue(silver: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Monthly trips and revenue per pickup service zone."""
    rows = silver.selectExpr(f"{month_start('pickup_date')} AS month_start", "PULocationID", "total_amount")
    tagged = _with_zone(rows, zone_list, "PULocationID", "pu")
    return aggregate(
        tagged.selectExpr("month_start", "pu_service_zone AS service_zone", "total_amount").groupBy(
            "month_start", "service_zone"
        ),
        "count(1) AS trips",
        f"{exact_sum('total_amount')} AS revenue",
    )


def airport_trip_share(silver: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Daily trips and the share picked up in airport zones."""
    tagged = _with_zone(silver.select("pickup_date", "PULocationID"), zone_list, "PULocationID", "pu")
    counts = aggregate(
        tagged.groupBy("pickup_date"),
        "count(1) AS trips",
        "count_if(pu_service_zone = 'Airports') AS airport_trips",
    )
    return counts.selectExpr("pickup_date", "trips", "airport_trips", "airport_trips / trips AS share")


def unmatched_zones(rows: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Codes used by current rows that the zone list does not name, per role.

    Rows are counted per (role, code) first, so the anti join sees a few
    hundred rows, not the trips.
    """
    used = aggregate(
        rows.selectExpr("stack(2, 'pickup', PULocationID, 'dropoff', DOLocationID) AS (role, code)").groupBy(
            "role", "code"
        ),
        "count(1) AS rows",
    )
    named = zone_list.where("is_named").selectExpr("LocationID AS code")
    return used.join(named, "code", "left_anti").select("role", "code", "rows")


def low_demand_zones(silver: DataFrame, zone_lookup: DataFrame, k: int = 10) -> DataFrame:
    """The k listed zones with the fewest 2023 pickups (zero when none), ranked."""
    counts = aggregate(
        silver.where(pickup_between(YEAR_START, YEAR_END)).groupBy(F.col("PULocationID").alias("LocationID")),
        "count(1) AS trips",
    )
    listed = zone_lookup.select("LocationID", "Zone")
    joined = listed.join(counts, "LocationID", "left").selectExpr("LocationID", "Zone", "coalesce(trips, 0) AS trips")
    top = joined.orderBy("trips", "LocationID").limit(k)
    return top.selectExpr(
        "LocationID", "Zone", "trips", "CAST(row_number() OVER (ORDER BY trips, LocationID) AS INT) AS zone_rank"
    )


def top_zone_pairs(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (pickup, drop-off) zone pairs with their mean fare."""
    pairs = aggregate(
        silver.groupBy("PULocationID", "DOLocationID"),
        "count(1) AS trips",
        f"{exact_mean('fare_amount')} AS avg_fare",
    )
    top = pairs.orderBy(F.desc("trips"), "PULocationID", "DOLocationID").limit(k)
    return top.selectExpr(
        "PULocationID",
        "DOLocationID",
        "trips",
        "avg_fare",
        "CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INT) AS pair_rank",
    )


def zone_month_growth(silver: DataFrame) -> DataFrame:
    """Each zone's 2023 monthly pickups and the change from the previous month."""
    monthly = aggregate(
        silver.where(pickup_between(YEAR_START, YEAR_END))
        .selectExpr(f"{month_start('pickup_date')} AS month_start", "PULocationID")
        .groupBy("month_start", "PULocationID"),
        "count(1) AS trips",
    )
    return beside_previous(monthly, "month_start", "add_months(month_start, 1)", ["trips"], by=["PULocationID"]).selectExpr(
        "month_start",
        "PULocationID",
        "trips",
        "coalesce(prev_trips, 0) AS prev_trips",
        "(trips - prev_trips) / prev_trips AS growth",
    )


def monthly_zone_revenue_rank(silver: DataFrame, k: int = 5) -> DataFrame:
    """Top-k pickup zones by revenue within each 2023 month.

    The window is partitioned by month over per-(month, zone) aggregates, so
    each task ranks at most a few hundred rows.
    """
    per_zone = aggregate(
        silver.where(pickup_between(YEAR_START, YEAR_END))
        .selectExpr(f"{month_start('pickup_date')} AS month_start", "PULocationID", "total_amount")
        .groupBy("month_start", "PULocationID"),
        "count(1) AS trips",
        f"{exact_sum('total_amount')} AS revenue",
    )
    ranked = per_zone.selectExpr(
        "*",
        "CAST(row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC NULLS LAST, PULocationID) AS INT) AS revenue_rank",
    )
    return ranked.where(f"revenue_rank <= {int(k)}").select("month_start", "revenue_rank", "PULocationID", "trips", "revenue")


_IN_2023 = f"pickup_date BETWEEN DATE'{YEAR_START}' AND DATE'{YEAR_END}'"
_ZONES_SQL = """zones AS (SELECT LocationID,
    CASE WHEN trim(Borough) IS NULL OR trim(Borough) = '' THEN 'Unknown' ELSE trim(Borough) END AS borough,
    CASE WHEN trim(service_zone) IS NULL OR trim(service_zone) = '' THEN 'Unknown' ELSE trim(service_zone) END AS service_zone,
    coalesce(trim(Zone) <> '', FALSE) AS is_named
  FROM zone_lookup)"""

# Reference SQL (DuckDB): trips and revenue per pickup date and zone.
ZONE_DAILY_DEMAND_SQL = f"""WITH {CLEAN_TRIPS_SQL}
SELECT pickup_date, PULocationID, count(*) AS trips, {exact_sum_sql('total_amount')} AS revenue
FROM clean_trips GROUP BY 1, 2"""

# Reference SQL (DuckDB): trips and revenue per pickup date and borough.
BOROUGH_DAILY_DEMAND_SQL = f"""WITH {CLEAN_TRIPS_SQL}, {_ZONES_SQL}
SELECT pickup_date, coalesce(z.borough, 'Unknown') AS borough, count(*) AS trips, {exact_sum_sql('total_amount')} AS revenue
FROM clean_trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID GROUP BY 1, 2"""

# Reference SQL (DuckDB): 2023 trips and revenue between boroughs.
BOROUGH_PAIR_FLOWS_SQL = f"""WITH {CLEAN_TRIPS_SQL}, {_ZONES_SQL}
SELECT coalesce(p.borough, 'Unknown') AS pickup_borough, coalesce(d.borough, 'Unknown') AS dropoff_borough,
       count(*) AS trips, {exact_sum_sql('total_amount')} AS revenue
FROM clean_trips t LEFT JOIN zones p ON t.PULocationID = p.LocationID LEFT JOIN zones d ON t.DOLocationID = d.LocationID
WHERE {_IN_2023} GROUP BY 1, 2"""

# Reference SQL (DuckDB): monthly trips and revenue per service zone.
SERVICE_ZONE_REVENUE_SQL = f"""WITH {CLEAN_TRIPS_SQL}, {_ZONES_SQL}
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month_start, coalesce(z.service_zone, 'Unknown') AS service_zone,
       count(*) AS trips, {exact_sum_sql('total_amount')} AS revenue
FROM clean_trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID GROUP BY 1, 2"""

# Reference SQL (DuckDB): daily share of pickups in airport zones.
AIRPORT_TRIP_SHARE_SQL = f"""WITH {CLEAN_TRIPS_SQL}, {_ZONES_SQL}
SELECT pickup_date, count(*) AS trips, count(*) FILTER (WHERE z.service_zone = 'Airports') AS airport_trips,
       count(*) FILTER (WHERE z.service_zone = 'Airports') / count(*) AS share
FROM clean_trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID GROUP BY 1"""

# Reference SQL (DuckDB): codes used by current rows that the zone list does not name.
UNMATCHED_ZONES_SQL = f"""WITH {CURRENT_ROWS_SQL}, {_ZONES_SQL},
used AS (SELECT 'pickup' AS role, PULocationID AS code FROM current_rows
         UNION ALL SELECT 'dropoff', DOLocationID FROM current_rows)
SELECT role, code, count(*) AS rows FROM used
WHERE code IS NULL OR code NOT IN (SELECT LocationID FROM zones WHERE is_named)
GROUP BY 1, 2"""

# Reference SQL (DuckDB): the ten listed zones with the fewest 2023 pickups.
LOW_DEMAND_ZONES_SQL = f"""WITH {CLEAN_TRIPS_SQL},
c AS (SELECT PULocationID AS LocationID, count(*) AS trips FROM clean_trips WHERE {_IN_2023} GROUP BY 1),
j AS (SELECT z.LocationID, z.Zone, coalesce(c.trips, 0) AS trips FROM zone_lookup z LEFT JOIN c USING (LocationID))
SELECT LocationID, Zone, trips, CAST(row_number() OVER (ORDER BY trips, LocationID) AS INTEGER) AS zone_rank
FROM j ORDER BY trips, LocationID LIMIT 10"""

# Reference SQL (DuckDB): the twenty most frequent zone pairs.
TOP_ZONE_PAIRS_SQL = f"""WITH {CLEAN_TRIPS_SQL},
p AS (SELECT PULocationID, DOLocationID, count(*) AS trips, {exact_mean_sql('fare_amount')} AS avg_fare
      FROM clean_trips GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER) AS pair_rank
FROM p ORDER BY trips DESC, PULocationID, DOLocationID LIMIT 20"""

# Reference SQL (DuckDB): each zone's month-over-month change in 2023 pickups.
ZONE_MONTH_GROWTH_SQL = f"""WITH {CLEAN_TRIPS_SQL},
m AS (SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month_start, PULocationID, count(*) AS trips
      FROM clean_trips WHERE {_IN_2023} GROUP BY 1, 2)
SELECT a.month_start, a.PULocationID, a.trips, coalesce(b.trips, 0) AS prev_trips,
       CASE WHEN coalesce(b.trips, 0) = 0 THEN NULL ELSE (a.trips - b.trips) / b.trips END AS growth
FROM m a LEFT JOIN m b ON b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
  AND b.PULocationID IS NOT DISTINCT FROM a.PULocationID"""

# Reference SQL (DuckDB): the five highest-revenue pickup zones of each 2023 month.
MONTHLY_ZONE_REVENUE_RANK_SQL = f"""WITH {CLEAN_TRIPS_SQL},
m AS (SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month_start, PULocationID, count(*) AS trips,
             {exact_sum_sql('total_amount')} AS revenue FROM clean_trips WHERE {_IN_2023} GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC NULLS LAST, PULocationID) AS INTEGER) AS revenue_rank FROM m)
SELECT month_start, revenue_rank, PULocationID, trips, revenue FROM r WHERE revenue_rank <= 5"""
