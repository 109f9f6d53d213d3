"""Streaming word count: all-time token counts, recovered from the checkpoint after a restart,
with the complete counts written out on every trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import split_like_jvm
from ..plans.words import WORD_TOPIC
from ..session import new_work_dir
from ..sinks.keyed_store import KeyedStore
from .seen import first_deliveries
from .sources import file_message_stream, table_stream_path


def running_word_counts(messages: DataFrame) -> DataFrame:
    lines = first_deliveries(messages.where(F.col("topic") == WORD_TOPIC)).where(F.col("value").isNotNull())
    words = lines.select(F.explode(split_like_jvm("value", " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def counts_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, ["word"], "word string, count bigint")


def start_word_counts(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Complete-mode counts; each trigger replaces the table in ``out_dir``, whose readers always
    find whole counts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts_store(batch.sparkSession, out_dir).replace(batch)

    return (running_word_counts(messages).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def run_word_counts(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    query = start_word_counts(file_message_stream(spark, source, max_files_per_trigger), f"{root}/counts",
                              f"{root}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return counts_store(spark, f"{root}/counts").current()


def stream_word_count(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return run_word_counts(spark, table_stream_path(folder, "topic_messages"), root or new_work_dir(spark, "word_stream"))
