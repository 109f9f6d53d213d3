"""Course category forest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators.hierarchy import flatten_forest, smallest_on_cycles
from ..operators.prefix import exclusive_running_sum
from ..session import unique_name


def flatten_categories(categories: DataFrame) -> DataFrame:
    """Root, depth, path and pre-order rank of each category that reaches a root; siblings go
    by position (nulls last), then id."""
    nodes = categories.select("cat_id", "parent_id", "position")
    return flatten_forest(nodes, "cat_id", "parent_id", [F.col("position").asc_nulls_last(), F.col("cat_id")])


def flatten_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_categories(tables.load(spark, folder, "categories"))


def category_parent_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each category with its parent's id and name, by SQL text over two registered views.

    A parent with very many children is a hot join key on the child side; adaptive execution
    splits that partition and replicates the parent's single row.
    """
    child, parent = unique_name("category_child"), unique_name("category_parent")
    cats = tables.load(spark, folder, "categories")
    cats.createOrReplaceTempView(child)
    cats.createOrReplaceTempView(parent)
    return spark.sql(f"""
        SELECT c.cat_id, c.name, c.parent_id, p.cat_id AS parent_cat_id, p.name AS parent_name
        FROM {child} c JOIN {parent} p ON c.parent_id = p.cat_id
    """)


def repair(categories: DataFrame) -> DataFrame:
    """``categories`` with every one under a root again, and the ``fault`` that was mended.

    A category whose parent does not exist becomes a root (``orphan``), and so does the smallest id
    of each cycle (``cycle``). Siblings, and all roots together, get positions from 0 without gaps, in
    order of their present position (nulls last), then id.
    """
    ids = categories.select(F.col("cat_id").alias("_id"))
    known = categories.join(ids, F.col("parent_id") == F.col("_id"), "left").checkpoint(eager=True)
    links = known.where("_id IS NOT NULL").select(F.col("cat_id").alias("id"), F.col("_id").alias("parent"))
    cut = smallest_on_cycles(links).select(F.col("id").alias("cat_id"), F.lit("cycle").alias("_cycle"))
    fault = F.coalesce("_cycle", F.when(F.col("parent_id").isNotNull() & F.col("_id").isNull(), F.lit("orphan")))
    mended = known.join(cut, "cat_id", "left").select(
        "cat_id", F.when(F.col("_cycle").isNull(), F.col("_id")).alias("parent_id"), F.col("position").alias("_given"), "name",
        fault.alias("fault"), F.lit(1).alias("_one"))
    siblings = mended.withColumn("_family", F.coalesce(F.col("parent_id").cast("string"), F.lit("roots")))
    order = [F.col("_given").asc_nulls_last(), F.col("cat_id")]
    return exclusive_running_sum(siblings, "_family", order, "_one", "_place").select(
        "cat_id", "parent_id", F.col("_place").cast("int").alias("position"), "name", "fault")


def category_tree_repair(spark: SparkSession, folder: str) -> DataFrame:
    return repair(tables.load(spark, folder, "categories"))
