"""Publishing the nested course export into one course table.

An export run writes its files to ``RUN/attempt-N/`` and starts a new attempt when one fails. An
attempt is finished when its folder holds a ``_SUCCESS`` marker. Only the latest finished attempt of a
run is published, so retries never count twice. Source folders are only read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.text import file_name
from ..operators.joins import join_short_table
from ..session import new_work_dir
from ..sinks.files import write_parquet
from .courses import COURSE_FIELDS, parse_snapshot_lines, rejected_lines, valid_lines
from .landing import EXPORT_ROOT

_LINE_OF = "file_path string, line_no int, attempt int"
COURSES_SCHEMA = f"{_LINE_OF}, " + ", ".join(f"{c} {'bigint' if c == 'student' else 'string'}" for c in COURSE_FIELDS) + ", run string"
REJECTS_SCHEMA = f"{_LINE_OF}, raw string, reason string, run string"


def _place(root: str) -> dict[str, Column]:
    """Run and attempt from a path ``root``/RUN/attempt-N/NAME; both null for any other path."""
    below_root = F.when(F.col("file_path").startswith(root), F.substr("file_path", F.lit(len(root) + 1)))
    run, attempt = (F.nullif(F.regexp_extract(below_root, r"^([^/]+)/attempt-([0-9]+)/[^/]+\z", i), F.lit("")) for i in (1, 2))
    return {"run": run, "attempt": attempt.try_cast("int")}


def latest_finished(exported: DataFrame) -> DataFrame:
    """Per run: its latest finished attempt and that attempt's number of data files, or nulls."""
    name = file_name("file_path")
    attempts = exported.groupBy("run", "attempt").agg(
        F.bool_or(name == "_SUCCESS").alias("finished"), F.count_if(name.startswith("part-")).alias("files"))
    latest = F.max(F.when(F.col("finished"), F.struct("attempt", "files")))
    return attempts.groupBy("run").agg(latest.alias("l")).select("run", "l.attempt", "l.files")


def _replace_runs(lines: DataFrame, published: DataFrame, schema: str, path: str) -> None:
    """Write ``lines`` into one folder per run. Each published run also gets a row without a file, so
    that its folder is replaced even when no line is left in it."""
    rows = lines.select(lines.sparkSession.createDataFrame([], schema).columns)
    rows = rows.unionByName(published.select("run"), allowMissingColumns=True)
    write_parquet(rows, path, "overwrite", ["run"], dynamic_overwrite=True)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).where("file_path IS NOT NULL")


def published_courses(spark: SparkSession, target_dir: str) -> DataFrame:
    """The course table: one row per valid line of every published run."""
    return _read(spark, f"{target_dir}/courses", COURSES_SCHEMA)


def published_rejects(spark: SparkSession, target_dir: str) -> DataFrame:
    """Lines of published runs that do not fit the course fields, with file, line number and reason."""
    return _read(spark, f"{target_dir}/rejects", REJECTS_SCHEMA)


def publish_runs(files: DataFrame, target_dir: str, root: str = EXPORT_ROOT) -> DataFrame:
    """Publish the runs found in ``files`` and report on each of them.

    A run that was published before is replaced, and runs that are not in ``files`` stay as they are, as
    do runs without a finished attempt. Publishing again after a failure gives the same tables.
    Returns run, attempt, files, courses (valid lines), students and rejects; a run without a finished
    attempt has a null attempt and zeros.
    """
    spark = files.sparkSession
    exported = files.withColumns(_place(root)).where("run IS NOT NULL AND attempt IS NOT NULL")
    runs = latest_finished(exported)
    published = runs.where("attempt IS NOT NULL").select("run", "attempt")
    parsed = parse_snapshot_lines(join_short_table(exported, published, ["run", "attempt"], spread_by="file_path"), root)
    _replace_runs(valid_lines(parsed).withColumns(_place(root)), published, COURSES_SCHEMA, f"{target_dir}/courses")
    _replace_runs(rejected_lines(parsed).withColumns(_place(root)), published, REJECTS_SCHEMA, f"{target_dir}/rejects")

    courses = published_courses(spark, target_dir).groupBy("run", "attempt").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("student").cast("bigint").alias("students"))
    rejects = published_rejects(spark, target_dir).groupBy("run", "attempt").agg(F.count(F.lit(1)).alias("rejects"))
    counted = runs.join(courses, ["run", "attempt"], "left").join(rejects, ["run", "attempt"], "left")
    return counted.select("run", "attempt", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                              for c in ("files", "courses", "students", "rejects")])


def course_export_publish(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Publish the export runs among the site's course files."""
    return publish_runs(tables.load(spark, folder, "course_files"), target_dir or new_work_dir(spark, "course_export"))
