import numpy as np

from trip_tables import data_dir
from triplake import catalog
from triplake.operators import learning


def test_zone_flow_rank_matches_a_direct_solve(spark, duck):
    folder = data_dir("sf0.001")
    got = {r.zone: r.score for r in catalog.zone_flow_rank(spark, folder).collect()}
    from triplake.operators.cleaning import CLEAN_TRIPS_SQL

    edges = duck(folder).execute(
        f"WITH {CLEAN_TRIPS_SQL} SELECT PULocationID, DOLocationID, count(*) FROM clean_trips "
        "WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_tip_model_beats_the_mean_on_held_out_trips(spark):
    rows = {r.split: r for r in catalog.tip_amount_model(spark, data_dir("sf0.01")).collect()}
    test = rows["test"]
    assert test.rows > 0 and test.rmse < test.baseline_rmse


def test_forecast_beats_a_constant_on_the_last_four_weeks(spark):
    silver = catalog.silver(spark, data_dir("sf0.01"))
    rows = learning.forecast_holdout(silver).collect()
    assert len({r.pickup_date for r in rows}) == len(rows) == 28
    assert rows[0].model_mae < rows[0].baseline_mae


def test_forecast_covers_the_four_weeks_after_the_landed_months(spark):
    rows = catalog.daily_demand_forecast(spark, data_dir("sf0.001")).collect()
    days = sorted(r.forecast_date.isoformat() for r in rows)
    assert (len(days), days[0], days[-1]) == (28, "2024-01-01", "2024-01-28")
    assert all(r.predicted_trips is not None for r in rows)


def test_zone_clusters_cover_every_pickup_zone_once(spark):
    root = data_dir("sf0.001")
    rows = catalog.zone_demand_clusters(spark, root).collect()
    trips = catalog.silver(spark, root).where("PULocationID is not null and pickup_year = 2023").groupBy("PULocationID").count().collect()
    assert {r.zone: r.trips for r in rows} == {r.PULocationID: r["count"] for r in trips}
    assert len(rows) == len(trips) and {r.cluster for r in rows} <= {0, 1, 2, 3}
