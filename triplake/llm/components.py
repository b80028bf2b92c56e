"""Connected components of a graph held in a DataFrame, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps each node of ``edges`` (a, b: long) to the smallest node it reaches: node, root.

    In each step every node points to its smallest neighbour, two pointers are
    followed, and edges are redrawn between the nodes pointed at. Edges inside a
    group vanish, so later steps work on ever smaller tables, and no step holds a
    node's neighbours together. Null ends and loops are ignored; an empty input
    gives an empty result.
    """
    edges = written(edges.where("a < b or a > b").selectExpr("least(a, b) a", "greatest(a, b) b").distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.selectExpr("b a", "a b"))
        near = written(both.groupBy("a").agg({"b": "min"}).selectExpr("a node", "least(a, `min(b)`) root"), "nearest")
        further = near.where("node > root").selectExpr("node root", "root next")
        step = written(near.join(further, "root", "left").selectExpr("node", "coalesce(next, root) root"), "pointers")
        steps.append(step)
        edges = written(
            edges.join(step.selectExpr("node a", "root ra"), "a").join(step.selectExpr("node b", "root rb"), "b")
            .where("ra <> rb").selectExpr("least(ra, rb) a", "greatest(ra, rb) b").distinct(),
            "edges",
        )
    if not steps:
        return edges.selectExpr("a node", "b root")
    found = steps[0]
    for step in steps[1:]:
        found = found.join(step.selectExpr("node root", "root next"), "root", "left").selectExpr("node", "coalesce(next, root) root")
    return written(found, "components") if len(steps) > 1 else found

