"""Text that only looks like a number, a time or a JSON object is rejected."""

from campusflow.functions.clicks import parse_click_messages
from campusflow.functions.numbers import strict_int, strict_long
from campusflow.functions.timefmt import parse_day_or_time


def test_numbers_with_line_ends_are_not_numbers(spark):
    rows = spark.createDataFrame([("5",), ("5\r",), ("12\n",), ("-3",)], "s string")
    assert [tuple(r) for r in rows.select(strict_int("s"), strict_long("s")).collect()] == [
        (5, 5), (None, None), (None, None), (-3, -3)]


def test_seconds_above_59_and_line_ends_are_not_times(spark):
    rows = spark.createDataFrame([("2017-01-01 10:00:59",), ("2017-01-01 10:00:60",), ("2017-01-01\n",)], "s string")
    assert [r[0] is not None for r in rows.select(parse_day_or_time("s")).collect()] == [True, False, False]


def test_a_click_message_is_one_whole_json_object(spark):
    # Made up for this test.
    good = '{"uid":"u","click_count":2.9999999999}'
    bad = [good + " trailing", good + good, "{'uid':'u','click_count':1}", '{"uid":"u","click_count":"3\\n"}', f"{good},{good}"]
    rows = spark.createDataFrame([(v,) for v in [good, *bad]], "value string")
    parsed = parse_click_messages(rows).select("click_count", "reason").collect()
    assert (parsed[0]["click_count"], parsed[0]["reason"]) == (2, None)
    assert all(r["reason"] is not None for r in parsed[1:])
