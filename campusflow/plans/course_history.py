"""The history of every course across the dated snapshots, one row per version.

A course is a url. Lines of one snapshot day are combined before anything is ordered, so what one
task orders for a course is bounded by the number of days, not of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables
from .courses import parse_snapshot_lines, valid_lines

STATE = ("types", "levels", "titles")


def versions(lines: DataFrame) -> DataFrame:
    """Versions of each course in valid snapshot ``lines``: the sets of its types, levels and titles,
    the first day on which they stood so, and the first day of the next version.

    Days without the course do not end a version. Lines without a url or a snapshot day are left out.
    """
    named = lines.where("snapshot_day IS NOT NULL AND url NOT IN ('', 'null')")
    days = named.groupBy("url", "snapshot_day").agg(
        *[F.array_sort(F.collect_set(column)).alias(state) for column, state in zip(("type", "level", "title"), STATE)])
    in_time = Window.partitionBy("url").orderBy("snapshot_day")
    state = F.struct(*STATE)
    changed = F.coalesce(state != F.lag(state).over(in_time), F.lit(True))
    numbered = days.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_time))
    found = numbered.groupBy("url", "version").agg(
        F.min("snapshot_day").alias("valid_from"), *[F.first(s).alias(s) for s in STATE], F.count("*").alias("snapshots"))
    return found.select("url", "valid_from", F.lead("valid_from").over(Window.partitionBy("url").orderBy("version")).alias("valid_to"),
                        *STATE, "snapshots")


def course_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions(valid_lines(parse_snapshot_lines(tables.load(spark, folder, "course_files"))))
