"""Reachability in a directed graph."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from opslens.operators.joins import prepare_lookup_join
from opslens.storage import create_scratch_dir

HOPS_PER_PASS = 4


def shortest_hops(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``root`` to every other reachable ``node``.

    ``edges`` has ``source`` and ``target`` columns and is read many times, so it should be
    materialized. Breadth-first search runs from all roots at once, with no depth limit. Newly
    visited nodes are checkpointed to scratch storage every few hops, which truncates the lineage
    and survives executor loss.
    """
    spark = edges.sparkSession
    join_edges = prepare_lookup_join(
        edges.selectExpr("source AS node", "target"), "node"
    )
    scratch_dir = create_scratch_dir(spark, "reach")
    start_nodes = roots.distinct().select(
        "root", col("root").alias("node"), lit(0).alias("hops")
    )
    start_nodes.write.parquet(f"{scratch_dir}/0")
    reader = spark.read.schema(start_nodes.schema).option("recursiveFileLookup", "true")
    for depth in count(step=HOPS_PER_PASS):
        visited = reader.parquet(scratch_dir)
        frontier = reader.parquet(f"{scratch_dir}/{depth}").filter(col("hops") == depth)
        if frontier.isEmpty():
            break
        levels = []
        for _ in range(HOPS_PER_PASS):
            neighbors = join_edges(frontier, "inner", "root")
            frontier = neighbors.selectExpr(
                "root", "target AS node", "hops + 1 AS hops"
            ).distinct()
            levels.append(frontier)
        paths = reduce(DataFrame.union, levels)
        shortest_paths = paths.groupBy("root", "node").agg(F.min("hops").alias("hops"))
        newly_visited = shortest_paths.join(visited, ["root", "node"], "left_anti")
        newly_visited.write.parquet(f"{scratch_dir}/{depth + HOPS_PER_PASS}")
    return visited.filter(col("hops") > 0)
