"""Column expressions on small hand-made rows, including the odd cases."""

import csv
import datetime as dt
import io

from campusflow.functions.clicks import parse_click_messages
from campusflow.functions.numbers import strict_int, strict_long
from campusflow.functions.text import csv_line, split_like_jvm, split_lines_any_terminator
from campusflow.functions.timefmt import format_instant, local_date


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_split_like_jvm_empty_pieces(spark):
    rows = [("a  b  ",), (" a",), ("",), ("  ",), ("A a,",), (None,), ("x\ty",)]
    got = _one(spark, rows, "s string", split_like_jvm("s", " "))
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["A", "a,"], None, ["x\ty"]]


def test_split_like_jvm_commas(spark):
    rows = [("java,sql",), ("java,,sql,,",), (",",), (",a",)]
    got = _one(spark, rows, "s string", split_like_jvm("s", ","))
    assert got == [["java", "sql"], ["java", "", "sql"], [], ["", "a"]]


def test_lines_any_terminator(spark):
    rows = [("a\nb",), ("a\r\nb\r\n",), ("a\rb\r",), ("",), ("\n",), ("a\n\nb",)]
    got = _one(spark, rows, "s string", split_lines_any_terminator("s"))
    assert got == [["a", "b"], ["a", "b"], ["a", "b"], [], [""], ["a", "", "b"]]


def test_strict_numbers(spark):
    rows = [("12",), ("-7",), ("+3",), (" 4",), ("1.2k",), ("n/a",), ("99999999999",), ("9223372036854775808",), (None,)]
    longs = _one(spark, rows, "s string", strict_long("s"))
    ints = _one(spark, rows, "s string", strict_int("s"))
    assert longs == [12, -7, None, None, None, None, 99999999999, None, None]
    assert ints == [12, -7, 3, None, None, None, None, None, None]


def test_csv_line_round_trip(spark):
    # made-up values with the characters that need quoting
    values = ["plain", "a,b", 'say "hi"', "line\nbreak", "cr\rhere", None, ""]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"c{i} string" for i in range(len(values))))
    line = df.select(csv_line(df.columns).alias("l")).first()[0]
    parsed = next(csv.reader(io.StringIO(line, newline="")))
    assert parsed == ["plain", "a,b", 'say "hi"', "line\nbreak", "cr\rhere", "null", ""]


def test_zone_explicit_formatting(spark):
    ts = dt.datetime(2015, 7, 9, 16, 0, 3, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(format_instant("t", "yyyy-MM-dd HH:mm:ss", "UTC").alias("u"),
                    format_instant("t", "yyyy-MM-dd HH:mm:ss", "Asia/Shanghai").alias("s"),
                    local_date("t", "Asia/Shanghai").alias("d")).first()
    assert row.u == "2015-07-09 16:00:03"
    assert row.s == "2015-07-10 00:00:03"
    assert row.d == dt.date(2015, 7, 10)


def test_formatting_ignores_session_zone(spark):
    ts = dt.datetime(2015, 7, 9, 23, 30, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(format_instant("t", "yyyy-MM-dd HH:mm", "UTC").alias("u"), local_date("t").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.u == "2015-07-09 23:30"
    assert row.d == dt.date(2015, 7, 9)


def test_click_parsing_cases(spark):
    # made-up click messages covering each accepted and rejected form
    values = [
        '{"uid":"a","click_count":3,"event_time":"1436457603000","os_type":"Android"}',
        '{"click_count":"3","uid":"b", "extra": [1, 2]}',
        '{"uid":"c","click_count":3.0,"event_time":1436457603000}',
        '{"uid":"d","click_count":-2.7}',
        '{"uid":"e","click_count":"3.0"}',
        '{"uid":123,"click_count":1}',
        '{"uid":"","click_count":1}',
        '{"click_count":1}',
        '{"uid":"f","click_count":null}',
        '{"uid":"g","click_count":1',
        "uid=h clicks=1",
        "",
        None,
        '{"uid":"i","click_count":true}',
        '{"uid":"j","click_count":2,"os_type":7,"event_time":"17x"}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    rows = {r.offset: r for r in parse_click_messages(df).collect()}
    assert (rows[0].uid, rows[0].click_count, rows[0].event_ms, rows[0].os_type) == ("a", 3, 1436457603000, "Android")
    assert rows[1].click_count == 3 and rows[1].reason is None
    assert rows[2].click_count == 3 and rows[2].event_time is not None
    assert rows[3].click_count == -2
    assert [rows[i].reason for i in (4, 8, 13)] == ["bad_click_count"] * 3
    assert [rows[i].reason for i in (5, 6, 7, 9, 10, 11)] == ["missing_uid"] * 6
    assert rows[12].reason == "null_value"
    assert rows[14].reason is None and rows[14].os_type is None and rows[14].event_time is None


def test_no_python_udfs_in_click_plan(spark):
    df = spark.createDataFrame([(1, '{"uid":"a","click_count":1}')], "offset long, value string")
    plan = parse_click_messages(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _jvm_split_model(s, sep):
    """The splitting rule in plain Python: keep leading and inner empty pieces, drop trailing
    ones, an empty string is one empty piece."""
    if s is None:
        return None
    if s == "":
        return [""]
    pieces = s.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_split_matches_model_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.lists(st.text(alphabet=["a", "B", " ", ",", "é", "\t", "\n"], max_size=12), min_size=50, max_size=200)

    @settings(max_examples=5, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = df.select(split_like_jvm("s", " ").alias("sp"), split_like_jvm("s", ",").alias("cm")).collect()
        for v, row in zip(values, got):
            assert row.sp == _jvm_split_model(v, " "), v
            assert row.cm == _jvm_split_model(v, ","), v

    check()


def test_lines_match_model_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    def model(s):
        if s == "":
            return []
        lines = s.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        return lines[:-1] if s.endswith(("\n", "\r")) else lines

    texts = st.lists(st.text(alphabet=["x", "\r", "\n", " "], max_size=10), min_size=50, max_size=200)

    @settings(max_examples=5, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = df.select(split_lines_any_terminator("s").alias("l")).collect()
        for v, row in zip(values, got):
            assert row.l == model(v), repr(v)

    check()


def test_csv_lines_parse_back_on_generated_values(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    value = st.one_of(st.none(), st.text(alphabet=["a", ",", '"', "\r", "\n", " ", "ü"], max_size=8))
    rows = st.lists(st.tuples(*[value] * 4), min_size=30, max_size=100)

    @settings(max_examples=5, deadline=None)
    @given(rows)
    def check(generated):
        df = spark.createDataFrame(generated, "a string, b string, c string, d string")
        lines = [r[0] for r in df.select(csv_line(["a", "b", "c", "d"])).collect()]
        for original, line in zip(generated, lines):
            parsed = next(csv.reader(io.StringIO(line, newline="")))
            assert parsed == ["null" if v is None else v for v in original], (original, line)

    check()


def _click_model(value):
    """The click-event rules in plain Python, for generated messages."""
    import json
    import re

    def whole(v, pattern):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            n = int(v)
        elif isinstance(v, str) and re.fullmatch(pattern, v):
            n = int(v)
        else:
            return None
        return n if -2 ** 63 <= n < 2 ** 63 else None

    obj = json.loads(value)
    uid = obj.get("uid") if isinstance(obj.get("uid"), str) else None
    count = whole(obj.get("click_count"), r"-?[0-9]+")
    ms = whole(obj.get("event_time"), r"[0-9]+")
    os_type = obj.get("os_type") if isinstance(obj.get("os_type"), str) else None
    valid = bool(uid) and count is not None
    return valid, (uid, count, ms, os_type) if valid else None


def test_click_parsing_matches_model_on_generated_messages(spark):
    import json

    from hypothesis import given, settings
    from hypothesis import strategies as st

    missing = st.just("__missing__")
    uid = st.one_of(missing, st.none(), st.just(""), st.text(alphabet="ab1", min_size=1, max_size=4),
                    st.integers(-5, 5))
    number = st.one_of(st.integers(-1000, 1000), st.floats(-1000, 1000, allow_nan=False).map(lambda f: round(f, 3)))
    count = st.one_of(missing, st.none(), st.booleans(), number, number.map(str),
                      st.sampled_from(["3.0", "1.2k", "", " 4", "+5", "-7", "99999999999999999999"]))
    event = st.one_of(missing, st.integers(0, 2 * 10 ** 12), st.integers(0, 2 * 10 ** 12).map(str),
                      st.sampled_from(["17x", "-5", "1e3", ""]), st.floats(0, 2e12, allow_nan=False))
    os_type = st.one_of(missing, st.none(), st.sampled_from(["Android", "iOS", "android"]), st.integers(0, 3))
    message = st.fixed_dictionaries({"uid": uid, "click_count": count, "event_time": event, "os_type": os_type}).map(
        lambda d: json.dumps({k: v for k, v in d.items() if v != "__missing__"}))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(message, min_size=50, max_size=150))
    def check(values):
        df = spark.createDataFrame(list(enumerate(values)), "offset long, value string")
        got = {r.offset: r for r in parse_click_messages(df).collect()}
        for i, v in enumerate(values):
            valid, fields = _click_model(v)
            row = got[i]
            assert (row.reason is None) == valid, (v, row.reason)
            if valid:
                assert (row.uid, row.click_count, row.event_ms, row.os_type) == fields, (v, row)

    check()
