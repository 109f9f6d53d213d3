"""The message log: topic, partition, offset, broker time and text value per message.

A broker may deliver a message more than once; copies share (topic, partition, offset) and are
identical, so deduplication keys on that position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables

POSITION = ("topic", "partition", "offset")
MESSAGE_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, value string"


def load_messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "topic_messages")


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic, each position once.

    The topic test is pushed into the Parquet scan. Copies of a position are identical in every
    column, so deduplication is a ``distinct`` over the rows: a hash aggregate with every column
    as key, partially applied before the shuffle (keeping one value per position would need a
    string aggregation buffer, which forces a sort-based aggregate).
    """
    return messages.where(F.col("topic") == topic).distinct()


KAFKA_MISSING = "the Kafka connector (spark-sql-kafka) is not on the classpath"


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest",
               **options: str) -> DataFrame:
    """Batch read of topics from a Kafka cluster in the message-log shape (needs the Kafka
    connector on the classpath)."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    try:
        loaded = reader.load()
    except Exception as exc:
        if "kafka" in str(exc).lower() and "data source" in str(exc).lower():
            raise RuntimeError(KAFKA_MISSING) from exc
        raise
    return loaded.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value"))
