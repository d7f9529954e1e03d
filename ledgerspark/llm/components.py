"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, long);
    a component is named by its smallest node.

    Union by contraction: each round points every node to its smallest
    neighbour, replaces nodes by what they point to, and keeps the edges that
    still join two nodes. Edges shrink from round to round, and no node's
    neighbours are ever gathered in one place. Each round is written to shared
    storage, so a lost executor costs no more than its own tasks.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        points = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "pointers")
        rounds.append(points)
        left = points.select(F.col("a"), F.col("to").alias("x"))
        right = points.select(F.col("a").alias("b"), F.col("to").alias("y"))
        moved = edges.join(left, "a").join(right, "b").where("x <> y")
        edges = stored(moved.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for points in rounds[1:]:
        next_ = points.select(F.col("a").alias("component"), "to")
        found = found.join(next_, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return found
