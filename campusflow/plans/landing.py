"""Landing-area jobs: incremental and selective file ingestion, folder inventory and
consolidation of nested export runs.

Inputs are file tables (path, modification time, size, content). Sources are only read, never
moved or removed. Selections on path and time are column filters, so on a Parquet file table
they reach the scan, and on a directory they map to the file source's own path and time filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.text import file_name, parent_folder
from ..session import new_work_dir
from ..sources.files import data_files, file_lines

EXPORT_ROOT = "/staging/course-export/"
PROGRESS_SCHEMA = "run_id string, low timestamp, high timestamp, files bigint, lines bigint, finished_at timestamp"


def _read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def select_by_token(files: DataFrame, token: str) -> DataFrame:
    """Data files whose full path contains ``token`` (exact, case-sensitive substring)."""
    if not token:
        raise ValueError("token must be a non-empty string")
    return data_files(files).where(F.col("file_path").contains(token))


def ingest_by_path_token(spark: SparkSession, folder: str, token: str = "in_time=2018-") -> DataFrame:
    """Lines of the course data files whose path contains ``token``, such as a snapshot date."""
    return file_lines(select_by_token(tables.load(spark, folder, "course_files"), token), "file_path")


def select_by_time(files: DataFrame, low, high) -> DataFrame:
    """Data files with ``low < modified <= high``; no lower bound when ``low`` is None."""
    cond = F.col("modified") <= F.lit(high).cast("timestamp")
    if low is not None:
        cond = cond & (F.col("modified") > F.lit(low).cast("timestamp"))
    return data_files(files).where(cond)


def last_high_mark(spark: SparkSession, progress_dir: str):
    """The high mark of the last finished run, or None before the first run."""
    return _read_optional(spark, progress_dir, PROGRESS_SCHEMA).agg(F.max("high")).first()[0]


def ingest_increment(spark: SparkSession, files: DataFrame, target_dir: str, progress_dir: str,
                     high=None) -> DataFrame:
    """Load the data files that arrived since the last run and record the new high mark.

    ``high`` (inclusive) defaults to the newest modification time present, so a run takes
    everything there is without reading the clock. The loaded lines are written to
    ``target_dir`` in a ``run_id=`` folder of their own (so reading one run back prunes to it),
    numbered after the finished runs; only after that write succeeds is the run's progress row
    appended to ``progress_dir``. A run that failed in between is simply repeated: it writes the
    same folder again, so no line is loaded twice. A run with nothing new
    appends no lines and keeps its progress. Returns the lines this run wrote.
    """
    low = last_high_mark(spark, progress_dir)
    if high is None:
        high = data_files(files).agg(F.max("modified")).first()[0]
    if high is None or (low is not None and high <= low):
        high = low
    run_id = f"run-{_read_optional(spark, progress_dir, PROGRESS_SCHEMA).count():08d}"
    if high is None or (low is not None and high == low):
        loaded_files, loaded = 0, spark.createDataFrame([], "file_path string, line_no int, value string")
    else:
        picked = select_by_time(files, low, high)
        lines = file_lines(picked, "file_path").withColumn("run_id", F.lit(run_id))
        lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(target_dir)
        loaded = spark.read.parquet(target_dir).where(F.col("run_id") == run_id).select("file_path", "line_no", "value")
        loaded_files = picked.select("file_path").count()
    stats = loaded.agg(F.count(F.lit(1))).first()[0]
    progress = spark.createDataFrame(
        [(run_id, low, high, loaded_files, stats, dt.datetime.now(dt.timezone.utc))], PROGRESS_SCHEMA)
    progress.write.mode("append").parquet(progress_dir)
    return loaded


def ingest_incremental(spark: SparkSession, folder: str, target_dir: str | None = None,
                       progress_dir: str | None = None, high=None) -> DataFrame:
    base = new_work_dir(spark, "course_ingest")
    return ingest_increment(spark, tables.load(spark, folder, "course_files"), target_dir or f"{base}/lines",
                            progress_dir or f"{base}/progress", high)


def inventory(files: DataFrame) -> DataFrame:
    """Per folder: all files, data files, whether a ``_SUCCESS`` marker is present, bytes and the
    first and last modification time. Only path, size and time are read, never content."""
    listed = files.select("file_path", "size", "modified").withColumn("name", file_name("file_path"))
    return listed.groupBy(parent_folder("file_path").alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("name").startswith("part-")).alias("data_files"),
        F.bool_or(F.col("name") == "_SUCCESS").alias("has_marker"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.min("modified").alias("first_modified"), F.max("modified").alias("last_modified"))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory(tables.load(spark, folder, "course_files"))


def consolidate(files: DataFrame, tag: str, root: str = EXPORT_ROOT) -> DataFrame:
    """Lines of every data file under ``root`` at any depth, tagged with ``tag`` and the
    ``run-`` segment of the path. Files with equal names in different folders all stay."""
    lines = file_lines(data_files(files, root), "file_path")
    return lines.select(F.lit(tag).alias("tag"), F.regexp_extract("file_path", "/(run-[^/]*)", 1).alias("run"),
                        "file_path", "line_no", "value")


def consolidate_dataset(spark: SparkSession, folder: str, tag: str = "consolidated", target_dir: str | None = None) -> DataFrame:
    """Append the nested export runs' lines to one flat dataset and return the dataset."""
    target_dir = target_dir or new_work_dir(spark, "course_export_flat")
    consolidate(tables.load(spark, folder, "course_files"), tag).write.mode("append").parquet(target_dir)
    return spark.read.parquet(target_dir)
