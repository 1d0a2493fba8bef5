"""Connected components of a large graph, as alternating joins.

Each round points the larger neighbours of every node to its smallest
neighbour, then does the same for the smaller ones (large-star, small-star).
Edges only ever shrink towards stars, so the number of rounds grows with the
logarithm of a component's diameter, and nothing but two totals per round
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """id, component (the smallest id reachable) for every id in an edge (a, b).

    Edges from a node to itself and repeated edges add nothing.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges, before = staged(edges.where("a != b").select(a, b).distinct()), None
    while True:
        around = edges.union(edges.select("b", "a"))
        smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = around.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = staged(
            small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).distinct()
        )
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if total == before:
            break
        before = total
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
