"""Streaming message sources.

In production the log is a Kafka topic; here and in tests the same rows arrive as Parquet files
in a folder, which the file source picks up as they appear. Both give the message-log columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.messages import KAFKA_MISSING, MESSAGE_SCHEMA


def table_stream_path(folder: str, name: str) -> str:
    """Streaming path of a table stored as ``<folder>/<name>.parquet``.

    The file source watches folders; a table kept as a single file is matched by a glob on its
    own name, which the source treats as a folder listing with one file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def file_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages arriving as Parquet files under ``path`` (a folder or a glob), with a declared
    schema; ``max_files_per_trigger`` bounds each micro-batch."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                         starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Messages from Kafka topics (needs the Kafka connector on the classpath). Where no
    checkpoint exists the stream starts at ``starting_offsets``; afterwards the checkpoint's
    offsets win."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    try:
        loaded = reader.load()
    except Exception as exc:
        if "kafka" in str(exc).lower() and "data source" in str(exc).lower():
            raise RuntimeError(KAFKA_MISSING) from exc
        raise
    return loaded.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                         F.col("value").cast("string").alias("value"))
