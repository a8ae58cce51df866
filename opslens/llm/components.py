"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, least

from opslens.llm.frames import with_group_aggregates
from opslens.storage import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes a logarithmic number of steps and never
    increases the edge count. Each step is materialized to shared storage, and the edges of
    high-degree nodes are salted to avoid skew.
    """
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        large_star = _with_min_neighbour(symmetric_edges).filter("root > node")
        edges = _orient_edges(large_star.select("root", "least"))

        small_star = _with_min_neighbour(edges)
        edges = _orient_edges(
            small_star.select(explode(array("node", "root")), "least")
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("one", "other").filter("one != other")
    oriented = endpoints.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    return materialize(oriented.distinct(), "edges")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    edge_minimums = edges.withColumn("least", least("node", "root"))
    return with_group_aggregates(
        edge_minimums, "node", {"least": F.min}, spread_by="root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one and is not itself a root."""
    nodes = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, has_root)")
    degrees = nodes.groupBy("id").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").count() == 0
