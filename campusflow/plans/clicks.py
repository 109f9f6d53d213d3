"""Click analytics over the ``user_events`` topic of the message log.

Every job starts from the same event table: messages of the topic, each log position once,
parsed into typed fields (see :mod:`campusflow.functions.clicks`). Invalid messages are kept
apart with a reason instead of failing the job. Days are UTC calendar days of the event time.

One user can carry a large share of all events. All per-user totals are hash aggregates with a
map-side partial step, so a hot user costs one partial row per task in the shuffle; distinct
counts use Spark's two-level distinct aggregation, which also combines before shuffling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.clicks import CLICK_TOPIC, parse_click_messages, rejected_click_messages, valid_click_events
from ..functions.timefmt import date_key, format_instant, local_date
from ..session import new_work_dir
from ..sources.messages import load_messages, topic_messages

EVENT_COLUMNS = ("partition", "offset", "ts", "uid", "event_time", "os_type", "click_count")


def click_messages(messages: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Messages of the click topic, once per position, parsed, with a ``reason`` for rejects."""
    return parse_click_messages(topic_messages(messages, topic).select("partition", "offset", "ts", "value"))


def valid_events(parsed: DataFrame) -> DataFrame:
    return valid_click_events(parsed)


def timed_events(parsed: DataFrame) -> DataFrame:
    """Valid events with a readable event time, and their UTC ``day``."""
    return valid_events(parsed).where(F.col("event_time").isNotNull()).withColumn(
        "day", local_date("event_time", "UTC"))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return click_messages(load_messages(spark, folder))


def click_event_parse(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed click events; invalid messages are written with position, value and reason."""
    parsed = _events(spark, folder)
    rejects = rejected_click_messages(parsed, ("partition", "offset", "value", "reason"))
    rejects.write.mode("overwrite").parquet(rejects_dir or new_work_dir(spark, "click_rejects"))
    return valid_events(parsed).select(*EVENT_COLUMNS)


def user_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("uid").agg(
        F.sum("click_count").cast("bigint").alias("click_count"), F.count(F.lit(1)).alias("row_count"))


def totals_map(totals: DataFrame) -> DataFrame:
    """Pack a user's totals into the string map a key-value store holds:
    ``{clickCount: ..., rowCount: ...}``."""
    return totals.select("uid", F.create_map(
        F.lit("clickCount"), F.col("click_count").cast("string"),
        F.lit("rowCount"), F.col("row_count").cast("string")).alias("counters"))


def counter(counters, name: str):
    """Read one counter back from a totals map; a missing entry reads as 0."""
    return F.coalesce(F.try_element_at(counters, F.lit(name)).try_cast("bigint"), F.lit(0).cast("bigint"))


def click_totals_map(spark: SparkSession, folder: str) -> DataFrame:
    return totals_map(user_totals(valid_events(_events(spark, folder))))


def publishable(parsed: DataFrame) -> DataFrame:
    """Valid events with a readable time, encoded as canonical JSON messages keyed by uid.

    The value always carries exactly uid, event_time (epoch milliseconds as digits text),
    os_type (null kept) and click_count (integer).
    """
    body = F.struct(
        F.col("uid"), F.col("event_ms").cast("string").alias("event_time"), F.col("os_type"), F.col("click_count"))
    return valid_events(parsed).where(F.col("event_time").isNotNull()).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        F.col("uid").alias("msg_key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish(messages: DataFrame, out_dir: str | None = None, bootstrap_servers: str | None = None,
            topic: str | None = None) -> None:
    """Send messages to a Kafka topic when a broker is given, else write them as JSON lines."""
    if bootstrap_servers:
        (messages.select(F.col("msg_key").alias("key"), "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
    else:
        messages.write.mode("overwrite").json(out_dir)


def click_event_publish(spark: SparkSession, folder: str, out_dir: str | None = None,
                        bootstrap_servers: str | None = None, topic: str | None = None) -> DataFrame:
    out = publishable(_events(spark, folder))
    publish(out, out_dir or new_work_dir(spark, "click_publish"), bootstrap_servers, topic)
    return out


def window_totals(events: DataFrame, width: str = "5 seconds") -> DataFrame:
    """Clicks and events per user in tumbling event-time windows aligned to the epoch.

    As a batch job every event, however late, counts in its own window.
    """
    return events.groupBy("uid", F.window("event_time", width).alias("w")).agg(
        F.sum("click_count").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("events")
    ).select("uid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clicks", "events")


def click_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    return window_totals(timed_events(_events(spark, folder)))


def daily_active_users_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct users per UTC day, estimated with HyperLogLog++ at relative error ``rsd``.

    The sketch is a fixed-size register array per day, merged map-side: the shuffle carries one
    sketch per day and task, whatever the number of users.
    """
    return timed_events(_events(spark, folder)).groupBy("day").agg(
        F.approx_count_distinct("uid", rsd).cast("bigint").alias("users"))


def click_count_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of click counts per operating system, from a
    Greenwald-Khanna summary with rank error at most 1/``accuracy`` of the group size."""
    q = F.percentile_approx("click_count", [0.5, 0.9, 0.99], accuracy)
    return valid_events(_events(spark, folder)).groupBy("os_type").agg(
        F.count(F.lit(1)).alias("events"), q.alias("q")
    ).select("os_type", "events", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def daily_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("day").agg(
        F.sum("click_count").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("events"),
        F.countDistinct("uid").alias("users"))


def click_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return daily_totals(timed_events(_events(spark, folder)))


def calendar_report(events: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Totals per (year, month, week of month) of the date dimension; events whose day has no
    calendar row are left out. The dimension has one row per day and is broadcast by the
    planner from its measured size."""
    keyed = events.withColumn("date", date_key("day"))
    cal = dim_date.select("date", "year", "month", "week")
    return keyed.join(cal, "date", "inner").groupBy("year", "month", "week").agg(
        F.sum("click_count").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("events"),
        F.countDistinct("uid").alias("users"))


def click_calendar_report(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_report(timed_events(_events(spark, folder)), tables.load(spark, folder, "dim_date"))


def activity_hours(events: DataFrame) -> DataFrame:
    """Per (uid, day): first and last event time of day (``HH:mm:ss``) and the hours between
    them, rounded half to even to two places on the exact value."""
    secs = F.floor(F.unix_millis("event_time") / 1000)
    day_secs = F.pmod(secs, F.lit(86400))
    spans = events.groupBy("uid", "day").agg(F.min(day_secs).alias("a"), F.max(day_secs).alias("b"))
    diff = F.col("b") - F.col("a")
    q, r = F.floor(diff / 36), F.pmod(diff, F.lit(36))
    hundredths = F.when(r > 18, q + 1).when(r < 18, q).otherwise(q + F.pmod(q, F.lit(2)))

    def clock(c):
        return F.format_string("%02d:%02d:%02d", (F.col(c) / 3600).cast("int"),
                               (F.pmod(F.col(c), F.lit(3600)) / 60).cast("int"), F.pmod(F.col(c), F.lit(60)).cast("int"))

    return spans.select("uid", "day", clock("a").alias("first_time"), clock("b").alias("last_time"),
                        (hundredths / 100.0).cast("double").alias("hours"))


def hours_between(spark: SparkSession, folder: str) -> DataFrame:
    return activity_hours(timed_events(_events(spark, folder)))


def day_slice(events: DataFrame, day) -> DataFrame:
    return events.where(F.col("day") == F.lit(day).cast("date")).select(
        "partition", "offset", "uid", "event_time", "click_count")


def previous_day_slice(spark: SparkSession, folder: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Events of the day before ``as_of``. Without ``as_of`` the run date is taken as the day
    after the latest event day in the data, so the job reads no clock and slices the last day."""
    events = timed_events(_events(spark, folder))
    if as_of is None:
        as_of = events.agg(F.date_add(F.max("day"), 1)).first()[0]
    return day_slice(events, F.date_sub(F.lit(as_of).cast("date"), 1))


def day_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("day").agg(F.count(F.lit(1)).alias("events"))


def week_start(day, rule: str = "iso"):
    """Monday of the week a day belongs to.

    ``iso``: the Monday on or before the day. ``sunday_first``: weeks are counted from Sunday
    but labelled Monday to Sunday, so a Sunday belongs to the Monday-to-Sunday week after it.
    """
    day = F.col(day) if isinstance(day, str) else day
    if rule == "iso":
        return F.date_trunc("week", day).cast("date")
    if rule == "sunday_first":
        return F.date_add(day, 2 - F.dayofweek(day))
    raise ValueError(f"unknown week rule: {rule}")


def week_bounds(spark: SparkSession, folder: str, rule: str = "iso") -> DataFrame:
    """The Monday and Sunday of each event day's week (ISO weeks by default)."""
    days = day_counts(timed_events(_events(spark, folder)))
    start = week_start("day", rule)
    return days.select("day", start.alias("week_start"), F.date_add(start, 6).alias("week_end"), "events")


def month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    days = day_counts(timed_events(_events(spark, folder)))
    return days.select("day", F.trunc("day", "month").alias("month_start"), F.last_day("day").alias("month_end"),
                       "events")


def epoch_to_date_time(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Event time as ``yyyy-MM-dd`` date and ``HH:mm:ss`` clock text in ``zone``."""
    events = timed_events(_events(spark, folder))
    second = F.timestamp_seconds(F.floor(F.col("event_ms") / 1000))
    return events.select("partition", "offset", format_instant(second, "yyyy-MM-dd", zone).alias("event_date"),
                         format_instant(second, "HH:mm:ss", zone).alias("event_clock"))


def user_profile(events: DataFrame) -> DataFrame:
    """Per user: clicks, events, first and last event time, active UTC days, distinct OS names."""
    day = local_date("event_time", "UTC")
    return events.groupBy("uid").agg(
        F.sum("click_count").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.countDistinct(day).alias("active_days"), F.countDistinct("os_type").alias("os_types"))


def user_click_profile(spark: SparkSession, folder: str) -> DataFrame:
    return user_profile(valid_events(_events(spark, folder)))


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Invalid click messages per UTC day of broker time and reason."""
    rejects = rejected_click_messages(parsed)
    return rejects.groupBy(local_date("ts", "UTC").alias("day"), "reason").agg(F.count(F.lit(1)).alias("messages"))


def click_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reject_summary(_events(spark, folder))
