"""Estimating click jobs against exact answers, and the click helpers."""

import math

from pyspark.sql import functions as F

from campusflow.plans import clicks, clicks_sql

from .helpers import duck


def test_daily_users_within_bound(spark, mid_dir):
    got = {r.day.isoformat(): r.users for r in clicks.daily_active_users_approx(spark, mid_dir).collect()}
    exact = {d.isoformat(): n for d, n in duck(mid_dir).execute(clicks_sql.EXACT_DAILY_USERS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n), (day, got[day], n)


def test_quantiles_within_rank_bound(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        got = {r.os_type: r for r in clicks.click_count_quantiles_approx(spark, folder).collect()}
        groups = {}
        for os_type, count in duck(folder).execute(clicks_sql.EXACT_CLICK_COUNTS_SQL).fetchall():
            groups.setdefault(os_type, []).append(count)
        assert got.keys() == groups.keys()
        for os_type, values in groups.items():
            values.sort()
            n = len(values)
            row = got[os_type]
            assert row.events == n
            for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                lo = sum(1 for x in values if x < v) + 1
                hi = sum(1 for x in values if x <= v)
                assert v in values
                assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (os_type, q, v, lo, hi, n)


def test_totals_map_reads_back(spark, small_dir):
    m = clicks.click_totals_map(spark, small_dir)
    row = m.select("uid", clicks.counter("counters", "clickCount").alias("c"), clicks.counter("counters", "rowCount").alias("r"),
                   clicks.counter("counters", "missing").alias("z")).first()
    assert row.z == 0 and row.r >= 1
    assert m.select(F.size("counters")).distinct().collect()[0][0] == 2


def test_publish_values_parse_back(spark, small_dir, scratch):
    out = clicks.click_event_publish(spark, small_dir, scratch)
    schema = "uid string, event_time string, os_type string, click_count bigint"
    parsed = out.select("msg_key", F.from_json("value", schema).alias("v"), F.json_object_keys("value").alias("k"))
    assert parsed.where(F.col("v.uid") != F.col("msg_key")).count() == 0
    assert parsed.where(~F.col("v.event_time").rlike("^[0-9]+$")).count() == 0
    assert {tuple(sorted(r.k)) for r in parsed.select("k").collect()} == {("click_count", "event_time", "os_type", "uid")}
    assert spark.read.json(scratch).count() == out.count()


def test_hours_rounding(spark):
    df = spark.createDataFrame(
        [("u", 9 * 3600 * 1000), ("u", (9 * 3600 + 450) * 1000 + 999), ("v", 9 * 3600 * 1000), ("v", 63000 * 1000)],
        "uid string, ms long").select("uid", F.col("ms").cast("bigint").alias("event_ms"))
    events = df.withColumn("event_time", F.timestamp_millis("event_ms")).withColumn("click_count", F.lit(1)).withColumn(
        "day", F.to_date(F.lit("1970-01-01")))
    got = {r.uid: (r.first_time, r.last_time, r.hours) for r in clicks.activity_hours(events).collect()}
    assert got["u"] == ("09:00:00", "09:07:30", 0.12)
    assert got["v"] == ("09:00:00", "17:30:00", 8.5)
    assert math.isclose(got["v"][2], 8.5)


def test_week_rules(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2017, 1, 8),), (dt.date(2017, 1, 9),)], "day date")
    iso = [tuple(r) for r in df.select(clicks.week_start("day"), F.date_add(clicks.week_start("day"), 6)).collect()]
    alt = [r[0] for r in df.select(clicks.week_start("day", "sunday_first")).collect()]
    assert iso[0] == (dt.date(2017, 1, 2), dt.date(2017, 1, 8))
    assert alt == [dt.date(2017, 1, 9), dt.date(2017, 1, 9)]


def test_only_one_whole_json_object_is_an_event(spark):
    good = '{"uid":"a","click_count":1}'
    bad = [good + "] xyz", good + "]", good + "," + good, good + ',{"_end":"x"}]', "[" + good + "]", good + " x", "", "null", good + "],["]
    rows = spark.createDataFrame([(v,) for v in [good, f" {good}\n", *bad]], "value string")
    reasons = [r["reason"] for r in clicks.parse_click_messages(rows).collect()]
    assert reasons[:2] == [None, None] and None not in reasons[2:]
