"""One complete calendar from the raw text export and the typed calendar table.

Days come from either source; where both know a day, the table has priority, and days that neither
knows are filled in, so that none is missing between the first and the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.timefmt import date_key
from ..session import new_work_dir
from ..sinks.files import write_parquet

SOURCES = ("table", "text", "filled")
CALENDAR_SCHEMA = "date bigint, year int, month int, day int, week int, source string, quarter int"


def real_day(digits: Column) -> Column:
    """The date that eight digits ``yyyyMMdd`` name, null where there is none."""
    iso = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    return F.when(digits.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def calendar_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not blank, with the ``known`` day of good ones and a ``reason`` for the others."""
    fields = F.transform(F.split("value", ",", -1), lambda f: F.btrim(f, F.lit(" ")))
    parsed = lines.where(F.btrim("value", F.lit(" ")) != "").withColumn("_f", fields)
    known = real_day(F.get("_f", F.lit(0)))
    reason = F.when(F.size("_f") != 6, "field_count").when(F.exists("_f", lambda f: ~f.rlike(r"^[0-9]+\z")), "not_a_number").when(
        known.isNull(), "no_such_day")
    return parsed.select(*lines.columns, known.alias("known"), reason.alias("reason"))


def whole_calendar(table_days: DataFrame, text_days: DataFrame) -> DataFrame:
    """Every day from the first to the last of both inputs (one column ``known``) with its ``source``."""
    ranked = table_days.select("known", F.lit(0).alias("rank")).unionByName(text_days.select("known", F.lit(1).alias("rank")))
    known = ranked.where("known IS NOT NULL").groupBy("known").agg(F.min("rank").alias("rank"))
    span = known.agg(F.min("known").alias("first"), F.max("known").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("known")).join(known, "known", "left")
    day = F.dayofmonth("known")
    return days.select(
        date_key("known").alias("date"), F.year("known").alias("year"), F.month("known").alias("month"), day.alias("day"),
        F.ceil(day / 7).cast("int").alias("week"), F.quarter("known").alias("quarter"),
        F.get(F.array(*map(F.lit, SOURCES)), F.coalesce("rank", F.lit(2))).alias("source"))


def calendar_build(spark: SparkSession, folder: str, root: str | None = None, rejects_dir: str | None = None) -> DataFrame:
    """Build the calendar, replace the table under ``root`` (one folder per quarter number), write
    rejected lines to ``rejects_dir`` and return the table's rows."""
    root = root or new_work_dir(spark, "calendar")
    lines = calendar_lines(tables.load(spark, folder, "date_text").select("file_path", "line_no", "value"))
    write_parquet(lines.where("reason IS NOT NULL").drop("known"), rejects_dir or new_work_dir(spark, "calendar_rejects"), mode="overwrite")
    from_table = tables.load(spark, folder, "dim_date").select(real_day(F.col("date").cast("string")).alias("known"))
    calendar = whole_calendar(from_table, lines.where("reason IS NULL").select("known"))
    write_parquet(calendar, root, mode="overwrite", partition_by=["quarter"])
    return spark.read.schema(CALENDAR_SCHEMA).parquet(root).select(*calendar.columns)
