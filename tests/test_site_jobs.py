"""Archive, calendar, sessions and catalog transfer beyond their expected results. All rows are made up for these tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from campusflow import tables
from campusflow.plans import calendar_build, click_users, course_history, course_search, message_archive

MESSAGES = "topic string, partition int, offset long, ts timestamp, value string"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_holds_each_message_once_and_replaces_single_days(spark, small_dir, scratch):
    messages = tables.load(spark, small_dir, "topic_messages")
    root = f"{scratch}/archive"
    message_archive.archive(messages, root)
    archived = message_archive.read_archive(spark, root)
    assert same(archived.select(*messages.columns), messages.distinct())
    report = message_archive.archive_report(messages, archived).groupBy("topic", "partition").agg(
        (F.sum("messages") + F.sum("missing") - F.max("last_offset") + F.min("first_offset")).alias("covered"))
    assert {r["covered"] for r in report.collect()} == {1}

    day = archived.where("topic = 'user_events'").first()["day"]
    before = archived.count()
    again = messages.where((F.col("topic") == "user_events") & (F.to_date("ts") == F.lit(day))).withColumn("value", F.lit("new"))
    message_archive.archive(again, root)
    now = message_archive.read_archive(spark, root)
    assert now.where("value = 'new'").count() == again.distinct().count() and now.count() == before
    plan = now.where(f"topic = 'user_events' AND day = '{day}' AND offset > 500")._jdf.queryExecution().toString()
    assert "GreaterThan(offset,500)" in plan and "PartitionFilters: [isnotnull(topic" in plan


def test_sessions_of_a_busy_user_send_few_rows(spark):
    rng = random.Random(3)
    times = sorted(rng.choice([0, 40, 70, 71, 200, 2000]) * 60_000 + rng.randrange(1_000_000) for _ in range(3000))
    events = spark.createDataFrame([("u", t, 1) for t in rng.sample(times, len(times))] + [("v", 1_800_000, 2), ("v", 3_600_000, 3), ("v", 5_400_001, 4)],
                                   "uid string, event_ms long, click_count long")
    expected, begin = [], 0
    for k in range(1, len(times) + 1):
        if k == len(times) or times[k] - times[k - 1] > 1_800_000:
            expected.append((times[begin], times[k - 1], k - begin))
            begin = k
    got = click_users.sessions(events).select("uid", F.unix_millis("session_start"), F.unix_millis("session_end"), "events", "clicks").collect()
    assert sorted(tuple(r)[1:4] for r in got if r[0] == "u") == expected and len(expected) > 2
    assert sorted(tuple(r)[1:] for r in got if r[0] == "v") == [(1_800_000, 3_600_000, 2, 5), (5_400_001, 5_400_001, 1, 4)]


def test_users_of_a_week_are_those_of_its_cohorts(spark, small_dir):
    from campusflow.plans.clicks import click_messages, timed_events, week_start
    events = timed_events(click_messages(tables.load(spark, small_dir, "topic_messages")))
    summed = {r["week"]: r["n"] for r in click_users.weekly_retention(events).groupBy("week").agg(F.sum("users").alias("n")).collect()}
    assert summed == {r["week"]: r["n"] for r in events.groupBy(week_start("day").alias("week")).agg(F.countDistinct("uid").alias("n")).collect()}


def test_calendar_rejects_and_gaps(spark):
    values = ["20200227,2020,02,27,4,1", " 20200302 ,2020, 3,2,1,1", "20200230,2020,02,30,5,1", "20200229,2020,02,29,5", "", "  ", "x,1,2,3,4,5", "20200302,2020,3,2,1,1,"]
    lines = calendar_build.calendar_lines(spark.createDataFrame([(v,) for v in values + values[:1]], "value string"))
    assert [r["reason"] for r in lines.collect()] == [None, None, "no_such_day", "field_count", "not_a_number", "field_count", None]
    table = spark.createDataFrame([(dt.date(2020, 2, 28),), (None,)], "known date")
    days = calendar_build.whole_calendar(table, lines.where("reason IS NULL").select("known")).orderBy("date").collect()
    assert [(r["date"], r["week"], r["source"]) for r in days] == [
        (20200227, 4, "text"), (20200228, 4, "table"), (20200229, 5, "filled"), (20200301, 1, "filled"), (20200302, 1, "text")]
    assert calendar_build.whole_calendar(table.limit(0), table.limit(0)).count() == 0


def test_bursts_are_found_wherever_they_start(spark):
    rng = random.Random(9)
    hour = 3_600_000
    times = {user: [rng.choice([rng.randrange(-2 * hour, 12 * hour), 4 * hour - 1, 4 * hour, 5 * hour - 1]) for _ in range(n)]
             for user, n in (("a", 500), ("b", 3), ("c", 1))}
    rows = [(user, t) for user, at in times.items() for t in at]
    got = click_users.bursts(spark.createDataFrame(rows, "uid string, event_ms long")).select("uid", "events", "peak_events", F.unix_millis("peak_start"))
    for user, events, peak, start in got.collect():
        counts = {t: sum(t <= other < t + hour for other in times[user]) for t in times[user]}
        assert (events, peak, start) == (len(times[user]), max(counts.values()), min(t for t, n in counts.items() if n == max(counts.values())))


def test_a_version_ends_when_the_state_changes_not_when_days_are_missing(spark):
    lines = [("u", "2020-01-01", "a", "x"), ("u", "2020-01-01", "b", "x"), ("u", "2020-01-05", "b", "x"), ("u", "2020-01-05", "a", "x"),
             ("u", "2020-01-05", "a", "x"), ("u", "2020-01-06", "a", "x"), ("u", "2020-01-09", "a", "x"), ("u", "2020-01-10", "b", "x"), ("u", "2020-01-10", "a", "x"),
             ("null", "2020-01-01", "a", "x"), ("", "2020-01-01", "a", "x"), ("v", None, "a", "x")]
    made = spark.createDataFrame(lines, "url string, day string, type string, level string").select(
        "url", F.to_date("day").alias("snapshot_day"), "type", "level", F.lit("t").alias("title"))
    got = [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["types"], r["snapshots"])
           for r in course_history.versions(made).orderBy("valid_from").collect()]
    assert got == [(1, 6, ["a", "b"], 2), (6, 10, ["a"], 2), (10, None, ["a", "b"], 1)]


def test_search_reads_only_its_terms(spark, small_dir, scratch):
    courses = tables.load(spark, small_dir, "courses").limit(0).select("url", "title", "introduction")
    made = spark.createDataFrame([("u1", "Big DATA", "data, data!"), ("u2", "big", None), ("u3", None, ""), (None, "data", "x"), ("u1", "Big DATA", "data, data!")], courses.schema)
    course_search.write_index(made, f"{scratch}/index")
    index = course_search.read_index(spark, f"{scratch}/index")
    assert [(r["url"], round(r["score"], 6)) for r in course_search.search(index, "Data big data").collect()] == [("u1", 3.701302), ("u2", 0.405465)]
    assert "PushedFilters: [In(term" in course_search.search(index, "data big")._jdf.queryExecution().toString()
