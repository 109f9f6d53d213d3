"""Incremental ingestion laws and path selection."""

import datetime as dt

from pyspark.sql import functions as F

from campusflow.plans import landing


def _files(spark):
    # made-up landing files with known modification times
    rows = [
        ("/in/a/part-0", dt.datetime(2026, 11, 1, 0, 0, 1), "x\ny\n"),
        ("/in/a/_SUCCESS", dt.datetime(2026, 11, 1, 0, 0, 1), ""),
        ("/in/b/part-0", dt.datetime(2026, 11, 2), "p\r\n\r\nq"),
        ("/in/c/part-0", dt.datetime(2026, 11, 3), "z\n"),
    ]
    return spark.createDataFrame([(p, m, len(c), c) for p, m, c in rows],
                                 "file_path string, modified timestamp, size long, content string")


def test_consecutive_runs_load_each_file_once(spark, scratch):
    files = _files(spark)
    target, progress = f"{scratch}/t", f"{scratch}/p"
    first = landing.ingest_increment(spark, files, target, progress, dt.datetime(2026, 11, 2))
    assert sorted((r.file_path, r.line_no, r.value) for r in first.collect()) == [
        ("/in/a/part-0", 1, "x"), ("/in/a/part-0", 2, "y"), ("/in/b/part-0", 1, "p"),
        ("/in/b/part-0", 2, ""), ("/in/b/part-0", 3, "q")]
    empty = landing.ingest_increment(spark, files, target, progress, dt.datetime(2026, 11, 2, 12))
    assert empty.count() == 0
    assert landing.last_high_mark(spark, progress) == dt.datetime(2026, 11, 2, 12)
    third = landing.ingest_increment(spark, files, target, progress)
    assert [r.file_path for r in third.collect()] == ["/in/c/part-0"]
    everything = spark.read.parquet(target)
    assert everything.count() == 6
    assert everything.groupBy("file_path", "line_no").count().where(F.col("count") > 1).count() == 0
    assert files.count() == 4


def test_token_selection(spark):
    got = landing.select_by_token(_files(spark), "/b/").collect()
    assert [r.file_path for r in got] == ["/in/b/part-0"]


def test_inventory_reads_no_content(spark, small_dir):
    plan = landing.file_inventory(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_consolidation_keeps_equal_names(spark):
    rows = [("/staging/course-export/run-1/attempt-1/part-0", "a\n"), ("/staging/course-export/run-2/attempt-1/part-0", "b\n"),
            ("/staging/course-export/run-2/attempt-1/_SUCCESS", "")]
    files = spark.createDataFrame([(p, dt.datetime(2026, 11, 1), len(c), c) for p, c in rows],
                                  "file_path string, modified timestamp, size long, content string")
    got = sorted((r.run, r.value, r.tag) for r in landing.consolidate(files, "t1").collect())
    assert got == [("run-1", "a", "t1"), ("run-2", "b", "t1")]


def test_a_run_repeated_after_a_lost_progress_row_loads_nothing_twice(spark, small_dir, scratch):
    files = landing.tables.load(spark, small_dir, "course_files")
    loaded = landing.ingest_increment(spark, files, f"{scratch}/lines", f"{scratch}/progress").count()
    # The second progress folder is empty, as if the first run had stopped before recording its progress.
    landing.ingest_increment(spark, files, f"{scratch}/lines", f"{scratch}/other_progress")
    assert spark.read.parquet(f"{scratch}/lines").count() == loaded > 0
