"""Breadth-first reachability over an edge table, one join per hop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.session import checkpoint_root


def reachable_within(edges: DataFrame, start: str, max_hops: int | None = None) -> DataFrame:
    """``node, hops``: every node reachable from ``start``, with the fewest edges to it.

    ``edges`` has columns ``src, dst``.  Each round joins the current frontier to the
    edges and removes nodes already reached; the loop ends when a round finds nothing
    new, so it runs once per distance level.  The frontier and the reached set are
    checkpointed each round to keep the plan short.  ``start`` itself is not returned.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select("src", "dst").distinct().checkpoint()
    reached = spark.createDataFrame([(start, 0)], "node string, hops int")
    frontier = reached
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        step = (
            frontier.join(e, frontier["node"] == e["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .withColumn("hops", F.lit(hops))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached.filter(F.col("hops") > 0)
