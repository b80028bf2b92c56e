"""Tips that a saved model expects, also for cash trips, whose tips nobody records."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from triplake.functions.sql import aggregate
from triplake.functions.times import weekday
from triplake.schema import DROPOFF, PICKUP

CARD, CASH = 1, 2

#: Measures of a trip and the value above which they say no more about the share of the fare that is tipped.
MEASURES = {"fare_amount": 200.0, "trip_distance": 50.0, "trip_duration_min": 180.0}

#: Amounts from here on are mistakes.
MOST = 1e9

#: Zone codes are known up to this one; others share the last place.
ZONES = 1023

PREDICTED = (PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", "payment_type", "fare_amount", "tip_amount")


def _features(usual_fare: float) -> str:
    """The model's inputs, finite for every trip: a missing measure is 0 and marked as missing."""
    columns = [f"CASE WHEN abs(fare_amount) < {MOST} THEN fare_amount ELSE {usual_fare!r}D END AS fare"]
    for name, most in MEASURES.items():
        known = f"coalesce(abs({name}) < {MOST}, FALSE)"
        columns += [f"CASE WHEN {known} THEN greatest(least({name}, {most}D), 0D) ELSE 0D END AS {name}_in", f"CAST(NOT {known} AS DOUBLE) AS {name}_gone"]
    for name in ("PULocationID", "DOLocationID"):
        columns.append(f"CAST(CASE WHEN {name} BETWEEN 0 AND {ZONES - 1} THEN {name} ELSE {ZONES} END AS DOUBLE) AS {name}_in")
    columns.append(f"CAST({weekday('pickup_date')} * 24 + pickup_hour AS DOUBLE) AS hour_in")
    return f"SELECT *, {', '.join(columns)} FROM __THIS__"


def train_tip_model(silver: DataFrame, path: str) -> None:
    """Learns tips from clean card trips and saves the model at ``path``.

    Passengers tip a share of the fare, and a few fares are a hundred times the usual one. So
    the model learns the share, which no single trip can distort. Everything from a stored
    trip to its tip is part of the saved model.
    """
    card = silver.where(f"payment_type = {CARD} AND abs(tip_amount) < {MOST} AND fare_amount > 0 AND fare_amount < {MOST}")
    usual = aggregate(card, "percentile_approx(fare_amount, 0.5)").first()[0]
    if usual is None:
        raise LookupError("no card trip to learn tips from")
    coded = ["PULocationID_in", "DOLocationID_in", "hour_in"]
    vectors = [f"{c}_vector" for c in coded]
    stages = [
        SQLTransformer(statement=_features(usual)),
        OneHotEncoder(inputCols=coded, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=[*(f"{m}_{kind}" for m in MEASURES for kind in ("in", "gone")), *vectors], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="share", predictionCol="expected_share", regParam=0.1, solver="l-bfgs", maxIter=50),
        SQLTransformer(statement="SELECT *, greatest(expected_share, 0D) * fare AS predicted_tip FROM __THIS__"),
    ]
    shares = card.selectExpr("*", "least(greatest(tip_amount / fare_amount, 0D), 1D) AS share")
    Pipeline(stages=stages).fit(shares).write().overwrite().save(path)


def predict_tips(silver: DataFrame, path: str) -> DataFrame:
    """The tip that the model saved at ``path`` expects of each card or cash trip, never below 0.

    Every trip gets a finite number, also with null or NaN inputs.
    """
    paid = silver.where(f"payment_type IN ({CARD}, {CASH})")
    return PipelineModel.load(path).transform(paid).select(*PREDICTED, "predicted_tip")
