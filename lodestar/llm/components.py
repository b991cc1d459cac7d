"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.staging import staged


def _to_smallest(edges: DataFrame, every_neighbour: bool) -> DataFrame:
    """Connect neighbours of each node to the smallest of them.

    With ``every_neighbour`` the larger neighbours of a node are reconnected,
    otherwise the node itself and its smaller neighbours.
    """
    if every_neighbour:
        around = edges.unionAll(edges.select("b", "a"))
        smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = around.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(smallest)
    return moved.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (two whole-number columns).

    ``root`` is the smallest node of the component. Edges are pulled towards
    smaller nodes in turns until each component is a star; the number of turns
    grows with the logarithm of the longest path. Every turn is written to the
    shared folder. Loops and repeated edges do no harm.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = staged(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct(),
                     "edges")
    mark = None
    while True:
        turned = staged(_to_smallest(_to_smallest(current, True), False), "edges")
        new = turned.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        current, mark = turned, new
    return turned.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        turned.select("b", "b").distinct())
