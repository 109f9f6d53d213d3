"""Streaming click totals.

Every stream reads the message log, parses the click events and takes each log position once (see
:mod:`campusflow.streaming.seen`). All-time totals per user are kept in the stream's state and put
into a keyed store as absolute values, so a batch that is replayed after a crash changes nothing;
the checkpoint records a batch only after the store write returns. Totals by event-time window need
no state: each batch adds its part, in a folder of its own that a replay replaces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.clicks import CLICK_TOPIC, parse_click_messages, rejected_click_messages
from ..session import new_work_dir
from ..sinks.keyed_store import KeyedStore
from . import store
from .seen import first_deliveries
from .sources import file_message_stream, table_stream_path

TOTALS_SCHEMA = "uid string, click_count bigint, row_count bigint"
#: Batches whose changed users are stored beside the base table before they are folded into it.
BATCHES_BESIDE_BASE = 8


@dataclass
class ClickTotalsPaths:
    checkpoint: str
    store: str
    rejects: str
    rejects_checkpoint: str

    @classmethod
    def under(cls, root: str) -> "ClickTotalsPaths":
        return cls(f"{root}/checkpoint", f"{root}/store", f"{root}/rejects", f"{root}/rejects_checkpoint")


def first_clicks(messages: DataFrame) -> DataFrame:
    """Valid click events of a message stream, each position once: ``partition``, ``offset``,
    ``ts_us``, ``uid``, ``click_count``, ``event_ms`` and ``timed`` (whether it has an event time).

    Messages are parsed before their copies are removed, so no message text is kept or moved.
    Invalid ones are remembered too, as they would leave gaps in the memory of seen offsets.
    """
    parsed = parse_click_messages(messages.where(F.col("topic") == CLICK_TOPIC))
    fields = parsed.select(
        "topic", "partition", "offset", F.unix_micros("ts").alias("ts_us"), "uid", F.coalesce("click_count", F.lit(0)).alias("click_count"),
        F.coalesce("event_ms", F.lit(0)).alias("event_ms"), F.col("event_ms").isNotNull().alias("timed"), F.col("reason").isNull().alias("valid"))
    return first_deliveries(fields).where("valid").drop("topic", "valid")


def running_totals(messages: DataFrame) -> DataFrame:
    """All-time totals per user over a message stream (a streaming aggregation)."""
    return first_clicks(messages).groupBy("uid").agg(
        F.sum("click_count").cast("bigint").alias("click_count"), F.count(F.lit(1)).alias("row_count"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Invalid click messages with position, value and reason, each position once."""
    parsed = parse_click_messages(messages.where(F.col("topic") == CLICK_TOPIC))
    return first_deliveries(rejected_click_messages(parsed, ("topic", "partition", "offset", "ts", "value", "reason"))).drop("topic")


def totals_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, ["uid"], TOTALS_SCHEMA, BATCHES_BESIDE_BASE)


def with_earlier(totals: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``totals`` with the user's values in ``earlier`` (one row per user) added."""
    if earlier is None:
        return totals
    before = earlier.select("uid", F.col("click_count").alias("_clicks"), F.col("row_count").alias("_rows"))
    return totals.join(before, "uid", "left").select(
        "uid", (F.col("click_count") + F.coalesce("_clicks", F.lit(0))).alias("click_count"),
        (F.col("row_count") + F.coalesce("_rows", F.lit(0))).alias("row_count"))


def start_running_totals(messages: DataFrame, rejects_source: DataFrame, paths: ClickTotalsPaths,
                         trigger: dict | None = None, earlier: DataFrame | None = None) -> list[StreamingQuery]:
    """Start the totals query (update mode, upserting into the store) and the rejects query.

    ``earlier`` holds totals from before the stream began. A new store starts with them, and each
    batch adds them to its users' totals before they are written; pass the same table at every start.
    ``trigger`` is passed to ``DataStreamWriter.trigger``, for example
    ``{"processingTime": "5 seconds"}`` or ``{"availableNow": True}``.
    """
    trigger = trigger or {"processingTime": "5 seconds"}
    totals_now = totals_store(messages.sparkSession, paths.store)
    if earlier is not None and totals_now.manifest().base is None:
        totals_now.replace(earlier)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        totals_store(batch.sparkSession, paths.store).upsert(with_earlier(batch, earlier))

    totals = (running_totals(messages).writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint).foreachBatch(upsert).trigger(**trigger).start())
    rejects = (rejected_messages(rejects_source).writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", paths.rejects_checkpoint).option("path", paths.rejects)
               .trigger(**trigger).start())
    return [totals, rejects]


def run_running_totals(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                       baseline: DataFrame | None = None) -> DataFrame:
    """Process everything available under ``source`` (resuming from ``root``'s checkpoints),
    stop, and return the store's current totals, which include those of ``baseline``."""
    paths = ClickTotalsPaths.under(root)
    queries = start_running_totals(file_message_stream(spark, source, max_files_per_trigger),
                                   file_message_stream(spark, source, max_files_per_trigger), paths,
                                   {"availableNow": True}, baseline)
    for q in queries:
        q.awaitTermination()
    return totals_store(spark, paths.store).current()


def click_running_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The click topic of the message log read as a stream, totalled per user."""
    return run_running_totals(spark, table_stream_path(folder, "topic_messages"), root or new_work_dir(spark, "click_totals"))


def batch_totals(batch: DataFrame) -> DataFrame:
    """Clicks and events per user within one micro-batch of :func:`first_clicks`."""
    return batch.groupBy("uid").agg(F.sum("click_count").cast("bigint").alias("clicks"),
                                     F.count(F.lit(1)).alias("events"))


def start_batch_totals(messages: DataFrame, out_dir: str, checkpoint: str, interval: str = "5 seconds") -> StreamingQuery:
    """Per-user totals of each processing-time micro-batch, one ``batch_id=N`` folder per batch
    (replaced if the batch is replayed)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.upsert_batch(batch_totals(batch), batch_id, out_dir)

    return (first_clicks(messages).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(processingTime=interval).start())


def click_batch_totals(spark: SparkSession, folder: str, root: str | None = None, interval: str = "5 seconds") -> DataFrame:
    """Run the 5-second batch totals over everything currently in the log, then stop; returns
    ``batch_id, uid, clicks, events`` for every batch."""
    root = root or new_work_dir(spark, "click_batch_totals")
    query = start_batch_totals(file_message_stream(spark, table_stream_path(folder, "topic_messages")),
                               f"{root}/batches", f"{root}/checkpoint", interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.parquet(f"{root}/batches").select("batch_id", "uid", "clicks", "events")


def add_window_totals(batch: DataFrame, batch_id: int, root: str, width_ms: int, bound_ms: int | None) -> None:
    """Write one batch of :func:`first_clicks`: its part of each window's totals, and its late events."""
    start = F.col("event_ms") - F.pmod("event_ms", F.lit(width_ms))
    closed = F.lit(False) if bound_ms is None else F.col("ts_us") >= 1000 * (start + width_ms + bound_ms)
    events = batch.where("timed").withColumn("start", start).withColumn("late", closed).persist()
    totals = events.where("NOT late").groupBy("uid", "start").agg(F.sum("click_count").alias("clicks"), F.count("*").alias("events"))
    store.upsert_batch(totals, batch_id, f"{root}/totals")
    store.upsert_batch(events.where("late").select(
        "partition", "offset", "uid", F.timestamp_millis("event_ms").alias("event_time"), F.timestamp_micros("ts_us").alias("ts"),
        "click_count"), batch_id, f"{root}/late")
    events.unpersist()


def run_window_totals(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                      width_ms: int = 5000, bound_ms: int | None = None) -> DataFrame:
    """Clicks and events per user and event-time window over everything available under ``source``,
    resuming from ``root``.

    A window closes ``bound_ms`` after its end; without it, never. Events that arrived at the broker
    when their window had closed go to ``<root>/late`` instead. Whether one is late depends on its own
    times, so neither order nor batches matter, and no window is held open in memory.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        add_window_totals(batch, batch_id, root, width_ms, bound_ms)

    query = (first_clicks(file_message_stream(spark, source, max_files_per_trigger)).writeStream.outputMode("append")
             .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    parts = spark.read.schema("uid string, start long, clicks long, events long").parquet(f"{root}/totals")
    return parts.groupBy("uid", "start").agg(F.sum("clicks").alias("clicks"), F.sum("events").alias("events")).select(
        "uid", F.timestamp_millis("start").alias("window_start"), F.timestamp_millis(F.col("start") + width_ms).alias("window_end"),
        "clicks", "events")


def click_stream_window_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The 5-second window totals of the click topic computed as a stream; late events count."""
    return run_window_totals(spark, table_stream_path(folder, "topic_messages"),
                             root or new_work_dir(spark, "click_window_stream"))


def click_window_totals_bounded(spark: SparkSession, folder: str, root: str | None = None, bound_ms: int = 600_000) -> DataFrame:
    """The 5-second window totals of the click topic without events that came ``bound_ms`` or more
    after their window's end, which go to a late output."""
    return run_window_totals(spark, table_stream_path(folder, "topic_messages"),
                             root or new_work_dir(spark, "click_bounded_windows"), bound_ms=bound_ms)
