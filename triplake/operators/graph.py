"""Zone importance in the trip flow graph: a damped random walk (PageRank).

Nodes are zone codes seen in clean trips; edge weights are trip counts from
pickup to drop-off zone (self-loops included). Scores solve

    r(v) = (1 - d) / N + d * ( sum_u r(u) w(u, v) / out(u) + sum_{out(u) = 0} r(u) / N )

The jumps to any zone add the same to all scores. So the scores are, up to their sum, those of

    x(v) = 1 + d * sum_u x(u) w(u, v) / out(u)

which needs neither a total nor a list of dead ends in its steps. The trips are aggregated
once into stored edges, one row per zone pair. Edges and scores stay distributed: a step is
one join and one grouped sum, and every few steps the scores are stored, which cuts their lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from triplake.functions.sql import aggregate
from triplake.session import stored

#: Steps that Spark plans together.
TOGETHER = 8


def zone_flow_rank(silver: DataFrame, damping: float = 0.85, tolerance: float = 1e-11) -> DataFrame:
    """The share of each zone in an endless walk along trips: zone, score.

    Each step shrinks the error by ``damping``, so ``tolerance`` says how many are made. Trips
    without one of their zones are left out.
    """
    counted = aggregate(
        silver.where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL").groupBy("PULocationID", "DOLocationID"), "count(1) AS w"
    )
    edges = stored(
        counted.selectExpr("PULocationID AS zone", "DOLocationID AS next", f"{float(damping)}D * w / sum(w) OVER (PARTITION BY PULocationID) AS share"), "flow-edges"
    )
    ones = stored(edges.selectExpr("explode(array(zone, next)) AS zone").distinct().selectExpr("zone", "1D AS x"), "flow-zones")
    scores = ones
    for step in range(1, math.ceil(math.log(tolerance) / math.log(damping)) + 1):
        moved = edges.join(scores, "zone").selectExpr("next AS zone", "share * x AS x")
        scores = aggregate(moved.union(ones).groupBy("zone"), "sum(x) AS x")
        if step % TOGETHER == 0:
            scores = stored(scores, "flow-scores")
    scores = stored(scores, "flow-scores")
    total = aggregate(scores, "sum(x)").first()[0]
    return scores.selectExpr("zone", f"x / {total!r}D AS score") if total else scores.selectExpr("zone", "x AS score")
