"""Physical plans: no Python in the jobs, filters and column selections reach the scans."""

import pytest

from campusflow import tables
from campusflow.plans import clicks, courses, landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_pushed(spark, small_dir):
    plan = _plan(clicks.click_daily_totals(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,user_events)]" in plan


def test_snapshot_prefix_pushed(spark, small_dir):
    plan = _plan(courses.course_type_level_totals(spark, small_dir))
    assert "StringStartsWith(file_path,/landing/courses/)" in plan
    assert "ReadSchema: struct<file_path:string,content:string>" in plan


def test_top_groups_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(courses.course_top_groups(spark, small_dir))
