"""Course report over the dated snapshot files.

The catalog is exported once a day as comma-separated text into ``in_time=yyyy-MM-dd`` folders
of a landing area. These jobs parse those files, total enrolled students and course lines per
course type and level, roll the totals up per level, attach the level totals to each detail row
by several join styles, and write the report.

A line is valid when it splits at every comma into exactly nine fields and its student field is
an integer within 64 bits. Fields are kept as exact text. Invalid lines go to a rejects output
with their file, line number and a reason; they never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.numbers import strict_long
from ..functions.timefmt import format_instant, parse_day_or_time
from ..operators.joins import flagged_join, one_match_lookup
from ..operators.rows import emit_where
from ..operators.windows import with_group_total, with_row_number
from ..operators.ordering import top_k
from ..session import new_work_dir
from ..sinks.files import write_csv
from ..sources.files import data_files, file_pieces

SNAPSHOT_ROOT = "/landing/courses/"
COURSE_FIELDS = ("type", "level", "title", "url", "image_path", "image_url", "student", "introduction", "in_time")

# Two fixed rows that the report always appends to the level totals: (level, students, courses).
# The level text means "unknown".
EXTRA_LEVELS = [("未知", 123, 456), ("未知1", 1231, 4561)]

# How the report's CSV files write a null; the snapshot text uses "null" as ordinary text.
REPORT_NULL = "\\N"

DETAIL_SCHEMA = "type string, level string, students bigint, courses bigint"
LEVELS_SCHEMA = "level string, level_students bigint, level_courses bigint"


def parse_snapshot_lines(files: DataFrame, root: str | None = SNAPSHOT_ROOT) -> DataFrame:
    """Parse the data files of the snapshot area into one row per non-empty line.

    Columns: file_path, line_no, raw, the nine fields as text, ``student`` as bigint,
    ``snapshot_day`` from the ``in_time=`` folder name, and ``reason`` (null when valid).
    """
    pieces = file_pieces(data_files(files, root), "file_path").where(F.col("line") != "")
    fields = pieces.withColumn("_f", F.split("line", ",", -1))
    n = F.size("_f")
    student_text = F.get(F.col("_f"), 6)
    student = strict_long(student_text)
    reason = (
        F.when(n < 9, F.lit("too_few_fields"))
        .when(n > 9, F.lit("too_many_fields"))
        .when(student.isNull(), F.lit("bad_student"))
    )
    day = F.regexp_extract("file_path", "/in_time=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*\\z", 1)
    return fields.select(
        "file_path",
        "line_no",
        F.col("line").alias("raw"),
        *[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(COURSE_FIELDS) if name != "student"],
        student.alias("student"),
        F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd").alias("snapshot_day"),
        reason.alias("reason"),
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines (each line is split and checked once; see :mod:`..operators.rows`)."""
    return emit_where(parsed, F.col("reason").isNull(), [c for c in parsed.columns if c != "reason"])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return emit_where(parsed, F.col("reason").isNotNull(), ["file_path", "line_no", "raw", "reason"])


def type_level_totals(lines: DataFrame) -> DataFrame:
    """Students (sum of student) and courses (valid lines) per (type, level).

    A hash aggregate with a map-side partial step, so a hot (type, level) costs one row per task
    in the shuffle.
    """
    return lines.groupBy("type", "level").agg(
        F.sum("student").cast("bigint").alias("students"), F.count(F.lit(1)).alias("courses")
    )


def daily_type_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("snapshot_day", "type", "level").agg(
        F.sum("student").cast("bigint").alias("students"), F.count(F.lit(1)).alias("courses")
    )


def type_daily_trend(lines: DataFrame) -> DataFrame:
    """Students and courses per base type (the type without digits at its end) and snapshot day, over all levels."""
    base_type = F.regexp_replace("type", "[0-9]+\\z", "").alias("base_type")
    return lines.groupBy(base_type, "snapshot_day").agg(
        F.sum("student").cast("bigint").alias("students"), F.count(F.lit(1)).alias("courses")
    )


def level_totals(detail: DataFrame) -> DataFrame:
    """Roll (type, level) totals up per level; course counts are summed, not recounted."""
    return detail.groupBy("level").agg(
        F.sum("students").cast("bigint").alias("level_students"),
        F.sum("courses").cast("bigint").alias("level_courses"),
    )


def extra_levels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EXTRA_LEVELS, LEVELS_SCHEMA)


def level_ranking(detail: DataFrame) -> DataFrame:
    """Types ranked by students within each level, with the level's total and the type's share.

    The windows run over (type, level) totals, one row per pair, after the lines are summed up."""
    ranked = with_row_number(with_group_total(detail, ["level"], "students", "level_students"), ["level"],
                             [F.col("students").desc(), F.col("type").asc()], "rank")
    share = F.when(F.col("level_students") != 0, F.col("students") / F.col("level_students"))
    return ranked.select("level", "rank", "type", "students", "courses", "level_students", share.alias("share"))


def levels_with_extras(spark: SparkSession, levels: DataFrame) -> DataFrame:
    """The level totals followed by the fixed rows, duplicates kept."""
    return levels.unionByName(extra_levels(spark))


def level_join(detail: DataFrame, levels: DataFrame, how: str = "inner") -> DataFrame:
    """Attach level totals to (type, level) totals on equal level text.

    ``inner`` keeps matching pairs; ``left`` keeps every detail row and ``right`` every level
    row, each with a ``matched`` flag.
    """
    joined = flagged_join(detail, levels, ["level"], how)
    cols = ["type", "level", "students", "courses", "level_students", "level_courses"]
    return joined.select(*cols) if how == "inner" else joined.select(*cols, "matched")


def level_lookup(spark: SparkSession, detail: DataFrame, levels: DataFrame) -> DataFrame:
    """Look up each detail row's level in the level totals plus fixed rows.

    Exactly one output row per detail row; when a level occurs twice the fixed row wins.
    """
    ranked = levels.withColumn("_priority", F.lit(0)).unionByName(extra_levels(spark).withColumn("_priority", F.lit(1)))
    out = one_match_lookup(detail, ranked, ["level"], "_priority")
    return out.select("type", "level", "students", "courses", "level_students", "level_courses", "matched")


def top_groups(detail: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` totals by type descending, students descending, then level ascending."""
    order = [F.col("type").desc(), F.col("students").desc(), F.col("level").asc()]
    return top_k(detail, order, k).select("rank", "type", "level", "students", "courses")


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.load(spark, folder, "course_files")
    return type_level_totals(valid_lines(parse_snapshot_lines(files)))


def course_lines_parse(spark: SparkSession, folder: str, rejects_dir: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Typed snapshot lines; rejected lines are written to ``rejects_dir`` as Parquet.

    With ``strict`` the job fails when any line is rejected, after the rejects are written.
    """
    parsed = parse_snapshot_lines(tables.load(spark, folder, "course_files"))
    rejects_dir = rejects_dir or new_work_dir(spark, "course_line_rejects")
    rejected_lines(parsed).write.mode("overwrite").parquet(rejects_dir)
    if strict:
        bad = spark.read.parquet(rejects_dir).count()
        if bad:
            raise ValueError(f"{bad} snapshot lines rejected; see {rejects_dir}")
    return valid_lines(parsed).select(
        "file_path", "line_no", *COURSE_FIELDS, "snapshot_day"
    )


def course_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot lines that do not fit: file, line number, raw text and reason
    (``too_few_fields``, ``too_many_fields`` or ``bad_student``)."""
    return rejected_lines(parse_snapshot_lines(tables.load(spark, folder, "course_files")))


def course_type_level_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _detail(spark, folder)


def course_level_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Course types ranked within each level over all snapshot files."""
    return level_ranking(_detail(spark, folder))


def course_level_totals(spark: SparkSession, folder: str) -> DataFrame:
    return level_totals(_detail(spark, folder))


def course_level_totals_with_extras(spark: SparkSession, folder: str) -> DataFrame:
    return levels_with_extras(spark, level_totals(_detail(spark, folder)))


def course_level_join(spark: SparkSession, folder: str) -> DataFrame:
    detail = _detail(spark, folder)
    return level_join(detail, levels_with_extras(spark, level_totals(detail)), "inner")


def course_level_left_join(spark: SparkSession, folder: str) -> DataFrame:
    detail = _detail(spark, folder)
    return level_join(detail, levels_with_extras(spark, level_totals(detail)), "left")


def course_level_right_join(spark: SparkSession, folder: str) -> DataFrame:
    detail = _detail(spark, folder)
    return level_join(detail, levels_with_extras(spark, level_totals(detail)), "right")


def course_level_lookup(spark: SparkSession, folder: str) -> DataFrame:
    detail = _detail(spark, folder)
    return level_lookup(spark, detail, level_totals(detail))


def course_top_groups(spark: SparkSession, folder: str) -> DataFrame:
    return top_groups(_detail(spark, folder))


def course_type_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each base course type followed across the dated snapshots."""
    return type_daily_trend(valid_lines(parse_snapshot_lines(tables.load(spark, folder, "course_files"))))


def course_daily_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.load(spark, folder, "course_files")
    return daily_type_totals(valid_lines(parse_snapshot_lines(files)))


def write_course_report(spark: SparkSession, files: DataFrame, out_dir: str, no_match: str = "No match") -> DataFrame:
    """Run the whole report over a file table and write its outputs under ``out_dir``.

    Outputs, each replaced on every run and written as one CSV file with a header, nulls
    written as ``\\N`` so that they stay apart from empty and ``null`` texts:
    ``rejects`` (file, line number, raw text, reason), ``type_level`` (sorted by type and
    students, both descending), ``levels`` (with the fixed rows), ``joined`` (inner join) and
    ``lookup`` (one row per detail row; misses carry ``no_match`` in ``lookup_status``).

    The files are scanned twice: once for the rejects and once for the totals, which are then
    stored in the checkpoint folder so that every later output reads the small totals instead of
    the files. Returns the inner-join rows.
    """
    parsed = parse_snapshot_lines(files)
    # The files are read in parallel; only the rejected lines go to the one writer.
    write_csv(rejected_lines(parsed).repartition(1), f"{out_dir}/rejects", null_value=REPORT_NULL)
    detail = type_level_totals(valid_lines(parsed)).checkpoint(eager=True)
    levels = levels_with_extras(spark, level_totals(detail))
    ordered = detail.coalesce(1).sortWithinPartitions(F.col("type").desc(), F.col("students").desc(), F.col("level").asc())
    write_csv(ordered, f"{out_dir}/type_level", null_value=REPORT_NULL)
    write_csv(levels, f"{out_dir}/levels", single_file=True, null_value=REPORT_NULL)
    joined = level_join(detail, levels, "inner")
    write_csv(joined, f"{out_dir}/joined", single_file=True, null_value=REPORT_NULL)
    lookup = level_lookup(spark, detail, level_totals(detail)).withColumn(
        "lookup_status", F.when(F.col("matched"), F.lit("matched")).otherwise(F.lit(no_match))
    )
    write_csv(lookup, f"{out_dir}/lookup", single_file=True, null_value=REPORT_NULL)
    return joined


def course_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    files = tables.load(spark, folder, "course_files")
    return write_course_report(spark, files, out_dir or new_work_dir(spark, "course_report"))


def normalized_times(files: DataFrame) -> DataFrame:
    """Each distinct in_time text of nine-field lines in any data file, parsed in UTC and
    rendered back as ``yyyy-MM-dd HH:mm:ss``; impossible or malformed values give nulls."""
    pieces = file_pieces(data_files(files), "file_path").withColumn("_f", F.split("line", ",", -1))
    raw = pieces.where(F.size("_f") == 9).select(F.get(F.col("_f"), 8).alias("raw")).distinct()
    ts = parse_day_or_time("raw", "UTC")
    return raw.select("raw", ts.alias("ts")).select(
        "raw", "ts", format_instant("ts", "yyyy-MM-dd HH:mm:ss", "UTC").alias("normalized"))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return normalized_times(tables.load(spark, folder, "course_files"))
