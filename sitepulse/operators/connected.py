"""Connected components of a graph of any size and shape.

Every node points to its smallest neighbour, pointers are shortened until they
end at a root, and each tree becomes one node of a smaller graph; this repeats
until no edge is left. A node with very many edges is only ever a key of partial
aggregations and of joins between stored tables, which adaptive execution can
split. Each step is stored once under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.storage import ScratchTables


def _follow(pointers: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace every ``root`` of ``pointers`` (node, root) by the root that ``targets`` gives it; ``moved`` marks changes."""
    after = targets.select(F.col("node").alias("_at"), F.col("root").alias("_next"))
    return pointers.select("node", "root").join(after, F.col("root") == F.col("_at"), "left").select(
        "node", F.coalesce("_next", "root").alias("root"), F.coalesce(F.col("_next") != F.col("root"), F.lit(False)).alias("moved")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); ``root`` is the smallest node of its component.

    Direction, repeats and loops do not matter. Edges with a null end are
    ignored. Nodes can be of any type that has an order.
    """
    tables = ScratchTables(edges.sparkSession, "components")
    given = tables.store(edges.select("a", "b").where("a is not null and b is not null"))
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    result = tables.store(nodes.select("node", F.col("node").alias("root")))
    edges = tables.store(given.where("a <> b").distinct())
    tables.drop(given)
    while not edges.isEmpty():
        smallest = edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_b"))
        pointers = tables.store(smallest.select("node", F.least("node", "_b").alias("root")))
        moving = True
        while moving:
            longer = tables.store(_follow(pointers, pointers))
            moving = not longer.where("moved").isEmpty()
            tables.drop(pointers)
            pointers = longer
        contracted = edges
        for end in ("a", "b"):
            roots = pointers.select(F.col("node").alias(end), F.col("root").alias("_root"))
            contracted = contracted.join(roots, end).withColumn(end, F.col("_root")).drop("_root")
        fewer = tables.store(contracted.select("a", "b").where("a <> b").distinct())
        nearer = tables.store(_follow(result, pointers).select("node", "root"))
        tables.drop(edges, pointers, result)
        edges, result = fewer, nearer
    tables.drop(edges)
    return result
