"""A daily archive of the message log, and a report of what each day holds and lacks.

The archive has one folder per topic and UTC day of broker time, with each message once. Rows are
dealt out by ranges of topic, day and position, so a busy topic or partition is spread over many
files. Each file covers a narrow range of offsets, which lets a later read by offset skip the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import local_date
from ..operators.prefix import previous_in_group
from ..session import new_work_dir
from ..sinks.files import write_parquet
from ..sources.messages import POSITION, load_messages

ARCHIVE_SCHEMA = "partition int, offset bigint, ts timestamp, value string, topic string, day date"


def archive(messages: DataFrame, root: str) -> None:
    """Write ``messages`` to their topic and day folders under ``root``. A day that gets rows is
    replaced, so it must be given whole; other days stay."""
    order = ("topic", "day", "partition", "offset")
    once = messages.distinct().withColumn("day", local_date("ts", "UTC"))
    parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_parquet(once.repartitionByRange(parts, *order).sortWithinPartitions(*order), root, mode="overwrite",
                  partition_by=["topic", "day"], dynamic_overwrite=True)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(root)


def archive_report(messages: DataFrame, archived: DataFrame) -> DataFrame:
    """Per topic, partition and day of ``archived``: its offsets, messages, nulls, the copies among
    ``messages``, and the offsets that were skipped just before its messages."""
    light = archived.select(*POSITION, "day", F.col("value").isNull().cast("long").alias("null_value"))
    ordered = previous_in_group(light, ["topic", "partition"], [F.col("offset")], "offset", "before")
    key = ["topic", "partition", "day"]
    days = ordered.groupBy(*key).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("messages"),
        F.sum("null_value").alias("null_values"), F.sum(F.coalesce(F.col("offset") - F.col("before") - 1, F.lit(0))).alias("missing"))
    delivered = messages.groupBy("topic", "partition", local_date("ts", "UTC").alias("day")).agg(F.count("*").alias("delivered"))
    return days.join(delivered, key).select(
        *key, "first_offset", "last_offset", "messages", (F.col("delivered") - F.col("messages")).alias("copies"), "null_values", "missing")


def topic_daily_archive(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archive the whole message log under ``root`` and report on it."""
    messages, root = load_messages(spark, folder), root or new_work_dir(spark, "message_archive")
    archive(messages, root)
    return archive_report(messages, read_archive(spark, root))
