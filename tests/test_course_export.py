"""Publishing export runs: the latest finished attempt counts once, and a later publication replaces a run."""

import datetime as dt

from campusflow.plans import course_export

LINE = "math,1,t,u,p,i,{},intro,2018-01-01\n"


def _export(spark, files):
    # made-up export files
    return spark.createDataFrame(
        [(f"/staging/course-export/{path}", dt.datetime(2026, 11, 1), len(text), text) for path, text in files],
        "file_path string, modified timestamp, size long, content string")


def _report(df):
    return {r["run"]: tuple(r)[1:] for r in df.collect()}


def test_only_the_latest_finished_attempt_counts(spark, scratch):
    files = _export(spark, [
        ("007/attempt-2/part-0", LINE.format(5) * 2), ("007/attempt-2/_SUCCESS", ""),
        ("007/attempt-10/part-0", LINE.format(7) + "\r\nbad,line\r\n" + LINE.format("x")), ("007/attempt-10/_SUCCESS", ""),
        ("007/attempt-10/notes", LINE.format(1)), ("007/attempt-11/part-0", LINE.format(9)),
        ("open/attempt-1/part-0", LINE.format(3)),
        ("empty/attempt-1/_SUCCESS", ""),
        ("deep/attempt-1/more/part-0", LINE.format(3)),
    ])
    assert _report(course_export.publish_runs(files, scratch)) == {
        "007": (10, 1, 1, 7, 2), "open": (None, 0, 0, 0, 0), "empty": (1, 0, 0, 0, 0)}
    assert [(r.run, r.type, r.student) for r in course_export.published_courses(spark, scratch).collect()] == [("007", "math", 7)]
    assert sorted((r.line_no, r.raw, r.reason) for r in course_export.published_rejects(spark, scratch).collect()) == [
        (3, "bad,line", "too_few_fields"), (4, LINE.format("x").strip(), "bad_student")]


def test_a_run_published_again_is_replaced_even_by_nothing(spark, scratch):
    first = _export(spark, [(f"{run}/attempt-1/{name}", text) for run in ("a", "b", "c")
                            for name, text in (("part-0", LINE.format(4) + "short\n"), ("_SUCCESS", ""))])
    course_export.publish_runs(first, scratch)
    again = _export(spark, [("a/attempt-1/part-0", "\n"), ("a/attempt-1/_SUCCESS", ""),
                            ("b/attempt-2/part-0", LINE.format(6)), ("b/attempt-2/_SUCCESS", "")])
    for _ in range(2):
        assert _report(course_export.publish_runs(again, scratch)) == {"a": (1, 1, 0, 0, 0), "b": (2, 1, 1, 6, 0)}
        assert sorted((r.run, r.student) for r in course_export.published_courses(spark, scratch).collect()) == [("b", 6), ("c", 4)]
        assert [r.run for r in course_export.published_rejects(spark, scratch).collect()] == ["c"]


def test_no_files(spark, scratch):
    assert course_export.publish_runs(_export(spark, []), scratch).collect() == []
