"""Flatten a parent-child forest: root, depth, ancestor path and pre-order rank per node.

Paths are built by pointer doubling. Every node keeps a path segment that ends at itself and an
ancestor pointer just above the segment's first node; each round joins a node to the state of
that ancestor, prepending its segment and jumping to its pointer. Segments double in length, so
a chain of depth d is done in about log2(d) rounds instead of d, and no recursion limit applies.
Nodes whose chain reaches a missing parent disappear with that parent; nodes on or below a
cycle are dropped once their segment repeats a node. Each round's climbing rows are stored in
the shared checkpoint folder, which cuts the plan's lineage and survives lost executors.

Pre-order ranks come from sorting. Every node carries its place: a text that holds, for each level
of its path, the node's number among its siblings, in a form that sorts like the number. A parent's
place begins the places of all below it, so sorting a tree by place is the pre-order walk. Numbers
and ranks use :func:`campusflow.operators.prefix.exclusive_running_sum`, so a parent with a huge
number of children, or a huge tree, is spread over many tasks, and paths are never expanded into
one row for each ancestor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .prefix import exclusive_running_sum


def ancestor_paths(nodes: DataFrame, id_col: str, parent_col: str, place_col: str, max_rounds: int = 64) -> DataFrame:
    """``(id, path, place)`` for every node whose parent chain ends at a root (null parent); ``place``
    is the text of ``place_col`` of all nodes on the path, joined from the root down.

    Each round stores only the rows still climbing; rows that reached a root stay where they
    were stored, so a finished path is written once rather than once per round.
    """
    first = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("anc"), F.array(F.col(id_col)).alias("seg"),
                         F.col(place_col).alias("place")).checkpoint(eager=True)
    finished = [first.where(F.col("anc").isNull())]
    active = first.where(F.col("anc").isNotNull())
    for _ in range(max_rounds):
        if active.isEmpty():
            break
        lookup = reduce(DataFrame.unionByName, finished + [active]).select(
            F.col("id").alias("_aid"), F.col("anc").alias("_aanc"), F.col("seg").alias("_aseg"), F.col("place").alias("_aplace"))
        stepped = active.join(lookup, active["anc"] == lookup["_aid"], "inner").select(
            "id", F.col("_aanc").alias("anc"), F.concat("_aseg", "seg").alias("seg"), F.concat("_aplace", "place").alias("place"))
        moved = stepped.where(F.size(F.array_distinct("seg")) == F.size("seg")).checkpoint(eager=True)
        finished.append(moved.where(F.col("anc").isNull()))
        active = moved.where(F.col("anc").isNotNull())
    else:
        raise RuntimeError("hierarchy deeper than 2**max_rounds levels")
    return reduce(DataFrame.unionByName, finished).select("id", F.col("seg").alias("path"), "place")


def sortable_number(number: Column) -> Column:
    """A whole number from 0 as text that sorts like the number: a letter for its length, then its digits."""
    digits = number.cast("string")
    return F.concat(F.char(F.length(digits) + 64), digits)


def flatten_forest(nodes: DataFrame, id_col: str, parent_col: str, sibling_order: list[Column]) -> DataFrame:
    """Root, depth, path and pre-order rank for every node that reaches a root.

    ``sibling_order`` orders children of one parent, for example position then id.
    """
    counted = nodes.withColumn("_one", F.lit(1))
    children = exclusive_running_sum(counted.where(F.col(parent_col).isNotNull()), parent_col, sibling_order, "_one", "_nth")
    placed = children.select(id_col, parent_col, sortable_number(F.col("_nth")).alias("_place")).unionByName(
        nodes.where(F.col(parent_col).isNull()).select(id_col, parent_col, F.lit("").alias("_place")))
    paths = ancestor_paths(placed, id_col, parent_col, "_place").withColumnRenamed("id", id_col)
    trees = paths.select(id_col, F.col("path")[0].alias("root_id"), "place", F.lit(1).alias("_one"))
    ranks = exclusive_running_sum(trees, "root_id", [F.col("place")], "_one", "preorder").select(id_col, "root_id", "preorder")
    return paths.join(ranks, id_col).select(
        id_col, "root_id", (F.size("path") - 1).cast("int").alias("depth"), "path", F.col("preorder").cast("bigint").alias("preorder"))


def smallest_on_cycles(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(id)`` of the smallest node on each cycle of ``links`` (``id`` unique, ``parent`` not null).

    Every node knows its ancestor some steps up and the smallest id on the way there; each round
    doubles the steps. Nodes whose chain ends drop out. Once no smallest id changes any more, each
    node on a cycle has seen the whole cycle, and the smallest is the one that met itself.
    """
    state = links.select("id", F.col("parent").alias("anc"), F.col("parent").alias("low")).checkpoint(eager=True)
    for _ in range(max_rounds):
        above = state.select(F.col("id").alias("anc"), F.col("anc").alias("_anc"), F.col("low").alias("_low"))
        state = state.join(above, "anc").select("id", F.col("_anc").alias("anc"), F.least("low", "_low").alias("low"),
                                                (F.col("_low") < F.col("low")).alias("changed")).checkpoint(eager=True)
        if not state.agg(F.max("changed")).first()[0]:
            return state.where("low = id").select("id")
    raise RuntimeError("hierarchy deeper than 2**max_rounds levels")
