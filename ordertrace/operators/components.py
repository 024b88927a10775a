"""Connected components of a graph given as an edge table, in few rounds whatever its shape."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The smallest node that each node can reach, for every node with an edge.

    edges: a and b, of one orderable type; nulls and loops are ignored, directions and
    repeats don't matter. save(df, purpose) writes a step and reads it back, which cuts
    lineage. Returns node and component.

    Each round lets every node point at its smallest neighbour, follows the pointers to
    their ends by doubling, and goes on with the graph of those ends. At least half of the
    nodes that still have an edge merge in a round, and a chain of any length in one, so
    both loops grow with the logarithm of the graph.
    """
    links = save(edges.select("a", "b").filter("a <> b").distinct(), "component-edges")
    ends = None
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = save(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "component-pointers")
        while True:
            over = up.select(F.col("node").alias("root"), F.col("root").alias("next"))
            jumped = save(up.join(over, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "component-pointers")
            up = jumped.drop("moved")
            if jumped.filter("moved").isEmpty():
                break
        if ends is None:
            ends = up
        else:
            renamed = up.select(F.col("node").alias("root"), F.col("root").alias("new"))
            ends = save(ends.join(renamed, "root", "left").select("node", F.coalesce("new", "root").alias("root")), "components")
        a, b = up.select(F.col("node").alias("a"), F.col("root").alias("x")), up.select(F.col("node").alias("b"), F.col("root").alias("y"))
        links = save(links.join(a, "a").join(b, "b").filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "component-edges")
    if ends is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.select("node", F.col("root").alias("component"))
