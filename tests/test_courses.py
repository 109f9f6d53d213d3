"""Course report jobs on hand-made snapshot files and their laws on the tables."""

import datetime as dt

from pyspark.sql import functions as F

from campusflow import tables
from campusflow.plans import courses


def _files(spark, items):
    rows = [(p, dt.datetime(2026, 11, 1), len(c), c) for p, c in items]
    return spark.createDataFrame(rows, "file_path string, modified timestamp, size long, content string")


def _sample(spark):
    # made-up snapshot lines: (type, level, student) as in a small catalog
    lines = ["java,basic,t,u,i,j,100,x,2017-01-01", "java,basic,t,u,i,j,50,x,2017-01-01",
             "java,advanced,t,u,i,j,30,x,2017-01-01", "sql,basic,t,u,i,j,20,x,2017-01-01",
             "sql,advanced,t,u,i,j,70,x,2017-01-01"]
    bad = ["java,basic,a, comma,u,i,j,5,x,2017-01-01", "short,line", "sql,basic,t,u,i,j,1.2k,x,2017-01-01", ""]
    content = "\r\n".join(lines + bad) + "\n"
    return _files(spark, [("/landing/courses/in_time=2017-01-01/part-00000", content),
                          ("/landing/courses/in_time=2017-01-01/_SUCCESS", ""),
                          ("/staging/other/part-00000", lines[0])])


def test_report_matches_worked_example(spark):
    files = _sample(spark)
    detail = courses.type_level_totals(courses.valid_lines(courses.parse_snapshot_lines(files)))
    levels = courses.levels_with_extras(spark, courses.level_totals(detail))
    joined = courses.level_join(detail, levels, "inner")
    got = sorted(tuple(r) for r in joined.collect())
    assert got == sorted([("sql", "advanced", 70, 1, 100, 2), ("sql", "basic", 20, 1, 170, 3),
                          ("java", "basic", 150, 2, 170, 3), ("java", "advanced", 30, 1, 100, 2)])
    right = courses.level_join(detail, levels, "right")
    assert right.count() == 6
    assert right.where(~F.col("matched")).count() == 2


def test_rejects_carry_reason_and_line(spark):
    parsed = courses.parse_snapshot_lines(_sample(spark))
    rejects = {(r.line_no, r.reason) for r in courses.rejected_lines(parsed).collect()}
    assert rejects == {(6, "too_many_fields"), (7, "too_few_fields"), (8, "bad_student")}
    assert parsed.where(F.col("raw").endswith("\r")).count() == 0


def test_lookup_never_multiplies_and_literal_wins(spark):
    detail = spark.createDataFrame([("java", "未知", 5, 1), ("sql", "basic", 3, 2), ("go", "gone", 1, 1)],
                                   courses.DETAIL_SCHEMA)
    levels = spark.createDataFrame([("未知", 9, 9), ("basic", 3, 2)], courses.LEVELS_SCHEMA)
    out = {r.type: r for r in courses.level_lookup(spark, detail, levels).collect()}
    assert len(out) == 3
    assert (out["java"].level_students, out["java"].matched) == (123, True)
    assert (out["go"].level_students, out["go"].matched) == (None, False)
    inner = courses.level_join(detail, courses.levels_with_extras(spark, levels), "inner")
    assert inner.where(F.col("level") == "未知").count() == 2


def test_level_totals_equal_direct_totals(spark, mid_dir):
    lines = courses.valid_lines(courses.parse_snapshot_lines(tables.load(spark, mid_dir, "course_files")))
    direct = lines.groupBy("level").agg(F.sum("student").alias("s"), F.count(F.lit(1)).alias("c"))
    rolled = courses.course_level_totals(spark, mid_dir)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, rolled.collect()))


def test_lookup_law_on_tables(spark, odd_dir):
    detail = courses.course_type_level_totals(spark, odd_dir)
    assert courses.course_level_lookup(spark, odd_dir).count() == detail.count()


def test_report_writes_outputs(spark, small_dir, scratch):
    courses.course_report(spark, small_dir, scratch).collect()
    for name in ("rejects", "type_level", "levels", "joined", "lookup"):
        parts = [p for p in spark.read.option("header", "true").csv(f"{scratch}/{name}").inputFiles()]
        assert len(parts) == 1, name
    ordered = spark.read.option("header", "true").csv(f"{scratch}/type_level").collect()
    keys = [(r.type, int(r.students)) for r in ordered]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1]), reverse=True) or len(keys) < 2


def test_strict_parse_fails_on_rejects(spark, small_dir, scratch):
    import pytest
    with pytest.raises(ValueError):
        courses.course_lines_parse(spark, small_dir, f"{scratch}/rejects", strict=True)
    assert spark.read.parquet(f"{scratch}/rejects").count() > 0
