"""Generic operators against straightforward formulations."""
from pyspark.sql import functions as F

from campusflow import tables
from campusflow.operators.joins import flagged_join, one_match_lookup


def test_flagged_joins_and_lookup(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "k string, x int")
    right = spark.createDataFrame([("a", 10, 0), ("a", 11, 1), ("c", 30, 0)], "k string, y int, p int")
    assert flagged_join(left, right, ["k"], "left").where(~F.col("matched")).count() == 2
    assert flagged_join(left, right, ["k"], "right").where(~F.col("matched")).count() == 1
    looked = one_match_lookup(left, right, ["k"], "p")
    assert looked.count() == left.count()
    assert looked.where(F.col("k") == "a").first().y == 11
