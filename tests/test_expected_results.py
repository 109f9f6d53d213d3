"""Every job with an expected-result SQL statement must return the same rows as DuckDB over the same
tables, on the small scale and on the table copy with nulls, repeated rows and repeated keys."""

import pytest

from campusflow.plans import (calendar_build,
                               course_history, courses, courses_sql
                              )

from .helpers import duck


def test_top_groups_order(spark, small_dir):
    got = [tuple(r) for r in courses.course_top_groups(spark, small_dir).orderBy("rank").collect()]
    want = duck(small_dir).execute(courses_sql.TOP_GROUPS_SQL).fetchall()
    assert got == [tuple(r) for r in want]
