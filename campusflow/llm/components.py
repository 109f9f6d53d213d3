"""Connected components of a graph given as links, by label contraction.

Each round gives every node the smallest label among its neighbours and itself and then lets
labels follow each other to their own labels. Links inside a component disappear, and links
between components are carried over to their labels, so the graph shrinks quickly and a long
chain takes few rounds. Labels of one round are aggregates; no node's links are gathered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is connected to, itself included) for every
    id that occurs in ``links`` (``a``, ``b``). Links have no direction and may repeat."""
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    levels = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("parent"))
        parent = stored(parent, "parents")
        # Parents never have a larger id, so following them ends at a root.
        while True:
            above = parent.select(F.col("id").alias("parent"), F.col("parent").alias("grandparent"))
            doubled = stored(parent.join(above, "parent").select("id", F.col("grandparent").alias("parent"),
                                                                 (F.col("grandparent") != F.col("parent")).alias("moved")), "parents")
            parent = doubled.select("id", "parent")
            if doubled.where("moved").isEmpty():
                break
        levels.append(parent)
        a = parent.select(F.col("id").alias("a"), F.col("parent").alias("root_a"))
        b = parent.select(F.col("id").alias("b"), F.col("parent").alias("root_b"))
        links = stored(links.join(a, "a").join(b, "b").where("root_a <> root_b").select(
            F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links")
    if not levels:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    result = levels[0].withColumnRenamed("parent", "component")
    for level in levels[1:]:
        higher = level.select(F.col("id").alias("component"), F.col("parent").alias("_top"))
        result = result.join(higher, "component", "left").select("id", F.coalesce("_top", "component").alias("component"))
    return stored(result, "components")
