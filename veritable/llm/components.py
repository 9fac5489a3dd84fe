"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.llm.tables import keep


def connected(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every vertex that has an edge: ``left`` and ``root``.

    Each round merges every vertex into that one of its neighbourhood which
    comes first in an order drawn anew, so a constant share of the vertices
    disappears whatever the graph's shape.  The edges left shrink with them.
    """
    edges = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct()
    steps = []
    while not edges.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(len(steps))).alias("o"), F.col("b").alias("v"))
        own = F.struct(F.xxhash64("a", F.lit(len(steps))).alias("o"), F.col("a").alias("v"))
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = keep(both.groupBy("a").agg(F.min(order).alias("m")).select("a", F.least("m", own)["v"].alias("to")), "merged")
        steps.append(step)
        moved = edges.join(step.withColumnRenamed("to", "x"), "a").select("x", "b")
        moved = moved.join(step.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
        edges = keep(moved.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias(left), F.col("b").alias("root"))
    roots = steps[-1]
    for step in reversed(steps[:-1]):
        later = roots.select(F.col("a").alias("to"), F.col("to").alias("root"))
        roots = step.join(later, "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    return roots.select(F.col("a").alias(left), F.col("to").alias("root"))
