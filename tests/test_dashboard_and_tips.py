"""Dashboard tables from stored metrics, and tips from a saved model, on made-up trips."""

import math
import random

import pytest

from made_up import silver
from triplake.operators import metrics, tips
from triplake.plans.dashboard import TABLES, read_dashboard, refresh_dashboard
from triplake.session import fresh_folder
from triplake.sources import lake as lake_io


def test_dashboard_is_replaced_from_gold_alone(spark):
    lake = fresh_folder(spark, "lake")
    # Three Mondays with two trips each, a Tuesday with one, and a day of another year.
    days = ["2023-01-02", "2023-01-02", "2023-01-09", "2023-01-09", "2023-01-16", "2023-01-16", "2023-01-10", "2022-12-31"]
    lake_io.write_gold(metrics.daily_metrics(silver(spark, [{"pickup": f"{d}T10:00:00"} for d in days])), lake)
    refresh_dashboard(spark, lake)
    lake_io.write_gold(metrics.daily_metrics(silver(spark, [{"pickup": f"{d}T10:00:00"} for d in days[2:]])), lake)
    found = {str(r.pickup_date): tuple(r)[1:] for r in refresh_dashboard(spark, lake).collect()}
    assert found == {
        "2023-01-09": (2, 24.0, None, True, False), "2023-01-16": (2, 24.0, None, True, False),
        "2023-01-10": (1, 12.0, -12.0, True, True), "2022-12-31": (1, 12.0, None, False, False),
    }
    assert {t: read_dashboard(spark, lake, t).count() for t in TABLES} == {
        "low_demand_days": 3, "revenue_trend_daily": 4, "revenue_trend_monthly": 2, "promotion_weekdays": 2,
    }


def test_saved_model_predicts_a_finite_tip_for_every_trip(spark):
    rng, path = random.Random(3), f"{fresh_folder(spark, 'models')}/tips"
    rows = []
    for _ in range(600):
        fare = rng.uniform(5, 60)
        rows.append({"fare_amount": fare, "tip_amount": 0.2 * fare + rng.uniform(-0.5, 0.5), "PULocationID": rng.randrange(9)})
    rows += [{"tip_amount": None}, {"tip_amount": math.nan}, {"tip_amount": 900.0, "payment_type": 2}]
    tips.train_tip_model(silver(spark, rows), path)
    odd = [{"fare_amount": math.nan}, {"trip_distance": math.inf}, {"PULocationID": None, "DOLocationID": 10**12}, {"payment_type": 2, "tip_amount": None}, {"payment_type": 4}]
    found = tips.predict_tips(silver(spark, [{"fare_amount": 40.0}, {"fare_amount": 10.0}, *odd]), path).collect()
    assert len(found) == 6 and all(math.isfinite(r.predicted_tip) and r.predicted_tip >= 0 for r in found)
    assert next(r.predicted_tip for r in found if r.fare_amount == 40) == pytest.approx(8, abs=0.5)
    with pytest.raises(LookupError):
        tips.train_tip_model(silver(spark, [{"payment_type": 2}]), path)
