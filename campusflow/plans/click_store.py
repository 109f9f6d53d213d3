"""Daily merges of click totals into a keyed store of users.

A run totals the messages of some days and adds them to the users' stored rows. Days are UTC dates
of broker time. The store remembers which days it holds, and a run leaves those out, so a repeated
run changes nothing; a day is therefore merged when it is over. The order of days and their
grouping into runs do not matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import local_date
from ..session import new_work_dir
from ..sinks.keyed_store import KeyedStore
from ..sources.messages import load_messages
from .clicks import click_messages, valid_events

USER_SCHEMA = "uid string, click_count long, row_count long, first_day date, last_day date"


def user_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, ["uid"], USER_SCHEMA)


def _of_days(messages: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Messages of the given UTC dates, as ranges of ``ts`` that a scan can skip files by."""
    inside = F.lit(False)
    for begin in sorted(days):
        at = lambda d: F.timestamp_seconds(F.lit(int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())))
        inside |= (F.col("ts") >= at(begin)) & (F.col("ts") < at(begin + dt.timedelta(days=1)))
    return messages.where(inside)


def merge_days(store: KeyedStore, messages: DataFrame, days: Iterable[dt.date]) -> list[dt.date]:
    """Add the valid click messages of ``days`` to ``store``; returns the days that were new to it."""
    merged = store.manifest().runs
    new = [d for d in sorted(set(days)) if d.isoformat() not in merged]
    if not new:
        return []
    events = valid_events(click_messages(_of_days(messages, new))).withColumn("day", local_date("ts", "UTC"))
    added = events.groupBy("uid").agg(F.sum("click_count").alias("click_count"), F.count("*").alias("row_count"),
                                      F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    total = store.current().unionByName(added).groupBy("uid").agg(
        F.sum("click_count").alias("click_count"), F.sum("row_count").alias("row_count"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    store.replace(total, [*merged, *(d.isoformat() for d in new)])
    return new


def click_store_daily_merge(spark: SparkSession, folder: str, path: str | None = None, days_per_run: int = 7) -> DataFrame:
    """Merge all days of the message log into the store at ``path`` (a new one by default), some days
    a run, and return its rows."""
    messages, store = load_messages(spark, folder), user_store(spark, path or new_work_dir(spark, "click_store"))
    days = sorted(r["day"] for r in messages.select(local_date("ts", "UTC").alias("day")).distinct().collect())
    for k in range(0, len(days), days_per_run):
        merge_days(store, messages, days[k:k + days_per_run])
    return store.current()
