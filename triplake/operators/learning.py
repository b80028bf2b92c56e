"""Models over the lake: demand forecast, tip prediction and zone clusters.

All three train with Spark ML on features Spark derives from clean trips, so
training is distributed like the rest of the lake: the forecast learns from
the daily series, the tip model from all card-paid trips, and the clustering from
per-zone weekday-hour profiles. Each stores its features once, since training reads
them several times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.sql import aggregate
from triplake.functions.times import weekday
from triplake.operators.reports import YEAR_END, YEAR_START, pickup_between
from triplake.session import stored

SEED = 7


def _daily_trips(silver: DataFrame, start: str, end: str) -> DataFrame:
    return stored(aggregate(silver.where(pickup_between(start, end)).groupBy("pickup_date"), "count(1) AS trips"), "daily-trips")


def _daily_features(daily: DataFrame, origin: str) -> DataFrame:
    return daily.selectExpr(
        "*",
        f"CAST({weekday('pickup_date')} AS DOUBLE) AS weekday",
        f"CAST(datediff(pickup_date, DATE'{origin}') AS DOUBLE) AS t",
    )


def _forecast_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=False),
            VectorAssembler(inputCols=["weekday_vec", "t"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="trips", regParam=0.0, fitIntercept=False),
        ]
    )


def daily_demand_forecast(
    silver: DataFrame, horizon_days: int = 28, start: str = YEAR_START, end: str = YEAR_END
) -> DataFrame:
    """Forecast daily trips for the ``horizon_days`` after the last observed date.

    A weekday profile plus a linear trend, fitted on the daily counts between
    ``start`` and ``end``. Forecast days below the fitted mean daily demand are
    flagged as low-demand days to plan promotions for.
    """
    daily = _daily_trips(silver, start, end)
    train = _daily_features(daily, start)
    model = _forecast_pipeline().fit(train)
    last = aggregate(daily, "max(pickup_date) AS last", "avg(trips) AS mean_trips")
    future = last.selectExpr(
        f"explode(sequence(date_add(last, 1), date_add(last, {int(horizon_days)}))) AS pickup_date", "mean_trips"
    )
    scored = model.transform(_daily_features(future, start))
    return scored.selectExpr(
        "pickup_date AS forecast_date",
        "CAST(weekday AS INT) AS weekday",
        "round(prediction, 1) AS predicted_trips",
        "prediction < mean_trips AS is_low_demand",
    )


def forecast_holdout(silver: DataFrame, holdout_days: int = 28, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """The forecast beside a constant one on the last ``holdout_days`` observed days.

    Both learn from the earlier observed days between ``start`` and ``end``; the
    constant is their mean. Each row also has the two mean absolute errors.
    """
    daily = _daily_trips(silver, start, end)
    cut = aggregate(daily.orderBy("pickup_date", ascending=False).limit(int(holdout_days)), "min(pickup_date) AS cut").first()["cut"]
    feats = _daily_features(daily, start)
    train = feats.where(f"pickup_date < DATE'{cut}'")
    mean = aggregate(train, "avg(trips) AS m").first()["m"]
    scored = _forecast_pipeline().fit(train).transform(feats.where(f"pickup_date >= DATE'{cut}'"))
    return scored.selectExpr(
        "pickup_date",
        "trips AS total_trips",
        "prediction AS forecast_trips",
        f"{float(mean)!r}D AS baseline_trips",
        "avg(abs(prediction - trips)) OVER () AS model_mae",
        f"avg(abs({float(mean)!r}D - trips)) OVER () AS baseline_mae",
    )


TIP_FEATURES = ["fare_amount", "trip_distance", "trip_duration_min", "pickup_hour"]


def card_trips(silver: DataFrame) -> DataFrame:
    """Card-paid clean trips with finite numeric features (cash tips are not recorded)."""
    finite = " AND ".join(f"NOT isnan({c})" for c in ("fare_amount", "trip_distance", "tip_amount"))
    return silver.where(
        f"payment_type = 1 AND tip_amount IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND {finite}"
    ).selectExpr(
        "tip_amount",
        *[f"CAST({c} AS DOUBLE) AS {c}" for c in TIP_FEATURES],
        "CAST(PULocationID AS DOUBLE) AS pu",
        "CAST(DOLocationID AS DOUBLE) AS do",
    )


def tip_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=["pu", "do", "pickup_hour"], outputCols=["pu_vec", "do_vec", "hour_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["fare_amount", "trip_distance", "trip_duration_min", "hour_vec", "pu_vec", "do_vec"],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="tip_amount", regParam=0.01, elasticNetParam=0.0),
        ]
    )


def tip_amount_model(silver: DataFrame, test_percent: int = 20) -> DataFrame:
    """Train the tip model on most card trips and report its accuracy on them and on the rest.

    Trips are dealt by a hash of their features, so that repeated rows never lie on both
    sides. Rows: one per split ('train', 'test') with rows, rmse, mae and r2, plus the
    rmse of predicting the training mean for comparison.
    """
    dealt = card_trips(silver).selectExpr("*", f"CASE WHEN pmod(xxhash64(*), 100) < {int(test_percent)} THEN 'test' ELSE 'train' END AS split")
    data = stored(dealt, "card-trips")
    scored = tip_pipeline().fit(data.where("split = 'train'")).transform(data)
    measures = aggregate(
        scored.groupBy("split"),
        "count(1) AS rows",
        "avg(pow(tip_amount - prediction, 2)) AS mse",
        "avg(abs(tip_amount - prediction)) AS mae",
        "avg(tip_amount) AS mean",
        "var_pop(tip_amount) AS variance",
    )
    return measures.selectExpr("*", "max(CASE WHEN split = 'train' THEN mean END) OVER () AS guess").selectExpr(
        "split", "rows", "sqrt(mse) AS rmse", "mae", "1 - mse / nullif(variance, 0) AS r2", "sqrt(variance + pow(mean - guess, 2)) AS baseline_rmse"
    )


def zone_demand_clusters(silver: DataFrame, k: int = 4, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Cluster pickup zones by the shape of their weekday-hour demand.

    Each zone's 168 weekday-hour counts are divided by its total (a demand
    profile), standardised, and grouped with k-means. Rows: zone, cluster,
    trips.
    """
    cells = aggregate(
        silver.where(pickup_between(start, end)).where("PULocationID IS NOT NULL")
        .selectExpr("PULocationID AS zone", f"CAST({weekday('pickup_date')} * 24 + pickup_hour AS INT) AS cell")
        .groupBy("zone", "cell"),
        "count(1) AS n",
    )
    # A zone has 168 cells at most.
    zones = aggregate(cells.groupBy("zone"), "CAST(sum(n) AS BIGINT) AS trips", "map_from_entries(collect_list(struct(cell, n))) AS counts")
    profiles = stored(
        zones.selectExpr("zone", "trips", "transform(sequence(0, 167), cell -> coalesce(try_element_at(counts, cell), 0) / trips) AS profile"),
        "zone-profiles",
    )
    features = profiles.select("zone", "trips", array_to_vector(F.col("profile")).alias("raw"))
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(features).transform(features)
    model = KMeans(k=max(2, min(k, profiles.count())), seed=SEED, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).selectExpr("zone", "CAST(cluster AS INT) AS cluster", "trips")
