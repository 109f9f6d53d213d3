"""Readers and writers against real files written by the test."""

import datetime as dt
import os
import time

from campusflow.plans import landing
from campusflow.sources.files import data_files, file_lines, read_file_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def _tree(root):
    # made-up export files: CRLF and CR line ends, a blank line, a marker and a nested run
    _write(f"{root}/in_time=2017-01-01/part-00000", "java1,basic1\r\nsql1,basic1\r\n")
    _write(f"{root}/in_time=2017-01-01/_SUCCESS", "")
    _write(f"{root}/in_time=2017-01-02/part-00000", "a b  c\n\nA a,\n")
    _write(f"{root}/run-001-0001/attempt-1/part-00000", "x\ry")


def test_file_table_lines_and_time_selection(spark, scratch):
    _tree(scratch)
    old = time.time() - 3600
    os.utime(f"{scratch}/in_time=2017-01-01/part-00000", (old, old))
    files = read_file_table(spark, scratch)
    lines = {(r.file_path.split("/")[-2], r.line_no): r.value for r in file_lines(data_files(files), "file_path").collect()}
    assert lines[("in_time=2017-01-01", 1)] == "java1,basic1" and ("in_time=2017-01-01", 3) not in lines
    assert lines[("in_time=2017-01-02", 2)] == ""
    cutoff = dt.datetime.fromtimestamp(old + 60)
    recent = landing.select_by_time(files, cutoff, dt.datetime.now() + dt.timedelta(days=1))
    assert sorted(r.file_path.split("/")[-2] for r in recent.collect()) == ["attempt-1", "in_time=2017-01-02"]
    progress, target = f"{scratch}/../p-{os.path.basename(scratch)}", f"{scratch}/../t-{os.path.basename(scratch)}"
    first = landing.ingest_increment(spark, files, target, progress, cutoff)
    assert {r.file_path.split("/")[-2] for r in first.collect()} == {"in_time=2017-01-01"}
    second = landing.ingest_increment(spark, files, target, progress)
    assert {r.file_path.split("/")[-2] for r in second.collect()} == {"in_time=2017-01-02", "attempt-1"}
