"""What users do over time: sessions of clicks, each user's busiest hour, and who comes back in later weeks.

All jobs first combine each task's events per user and stretch of time, so a user with a third of
all events sends a few rows per task, and what is ordered per user afterwards is bounded by
the time covered, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.messages import load_messages
from .clicks import click_messages, timed_events, week_start


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's timed ``events`` in sessions, which more than ``gap_minutes`` without one separate.

    Events of the same clock stretch of that length are never further apart, so they are
    combined first; then neighbouring stretches are joined where the gap between them is short.
    """
    gap = gap_minutes * 60_000
    stretches = events.groupBy("uid", F.floor(F.col("event_ms") / gap).alias("stretch")).agg(
        F.min("event_ms").alias("first"), F.max("event_ms").alias("last"), F.count("*").alias("events"), F.sum("click_count").alias("clicks"))
    in_time = Window.partitionBy("uid").orderBy("stretch")
    begins = F.coalesce((F.col("first") - F.lag("last").over(in_time) > gap).cast("int"), F.lit(1))
    numbered = stretches.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_time))
    return numbered.groupBy("uid", "session").agg(
        F.timestamp_millis(F.min("first")).alias("session_start"), F.timestamp_millis(F.max("last")).alias("session_end"),
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks")).drop("session")


def click_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    return sessions(timed_events(click_messages(load_messages(spark, folder))), gap_minutes)


def weekly_retention(events: DataFrame) -> DataFrame:
    """Users by the week of their first event (``cohort_week``) and by each ``week`` in which they have
    one. A user's active weeks are one small set, whose smallest member is the cohort."""
    users = events.groupBy("uid").agg(F.collect_set(week_start("day")).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy(
        "cohort_week", "week").agg(F.count("*").alias("users"))
    # All users of a cohort are active in its first week.
    cohorts = active.where("cohort_week = week").select("cohort_week", F.col("users").alias("cohort_users"))
    return active.join(cohorts, "cohort_week").select(
        "cohort_week", "week", "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("retention"))


def user_weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_retention(timed_events(click_messages(load_messages(spark, folder))))


def bursts(events: DataFrame, span_minutes: int = 60) -> DataFrame:
    """Each user's number of timed ``events`` and the most that lie within ``span_minutes`` from one of
    them (``peak_events``), with the first time at which such a burst begins.

    A user's time is cut into stretches of four spans. What lies within one span after a stretch is
    also counted from it, so every task orders a bounded time of one user only.
    """
    span = span_minutes * 60_000
    instants = events.groupBy("uid", "event_ms").agg(F.count("*").alias("n"))
    stretch = F.floor(F.col("event_ms") / (4 * span))
    own = F.struct(stretch.alias("stretch"), F.lit(True).alias("own"))
    before = F.struct((stretch - 1).alias("stretch"), F.lit(False).alias("own"))
    begins_stretch = F.pmod(F.col("event_ms"), F.lit(4 * span)) < span
    placed = instants.select("*", F.inline(F.when(begins_stretch, F.array(own, before)).otherwise(F.array(own))))
    following = Window.partitionBy("uid", "stretch").orderBy("event_ms").rangeBetween(0, span - 1)
    counted = placed.withColumn("within", F.sum("n").over(following)).where("own")
    peak = F.max(F.struct("within", (-F.col("event_ms")).alias("start")))
    return counted.groupBy("uid").agg(F.sum("n").alias("events"), peak.alias("peak")).select(
        "uid", "events", F.col("peak.within").alias("peak_events"), F.timestamp_millis(-F.col("peak.start")).alias("peak_start"))


def click_burst_report(spark: SparkSession, folder: str, span_minutes: int = 60) -> DataFrame:
    """Every user's busiest hour, to find those who click faster than people do."""
    return bursts(timed_events(click_messages(load_messages(spark, folder))), span_minutes)
