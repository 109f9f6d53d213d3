"""Streams must end at the batch answer however the input is cut into batches, across a
restart, and after a batch is replayed."""

import os

import numpy as np
from pyspark.sql import functions as F

from campusflow import tables
from campusflow.plans import clicks, words
from campusflow.streaming import clicks as click_streams
from campusflow.streaming import words as word_streams
from campusflow.streaming.seen import new_offsets


def _append_chunks(spark, folder, src, chunks, which):
    messages = tables.load(spark, folder, "topic_messages").withColumn("_chunk", F.pmod(F.hash("offset", "partition"), F.lit(chunks)))
    for c in which:
        messages.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(src)


def _batch_totals(spark, folder):
    return clicks.user_totals(clicks.valid_events(clicks.click_messages(tables.load(spark, folder, "topic_messages"))))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_running_totals_restart_and_replay(spark, small_dir, scratch):
    src, root = f"{scratch}/src", f"{scratch}/job"
    _append_chunks(spark, small_dir, src, 4, [0, 1])
    click_streams.run_running_totals(spark, src, root, max_files_per_trigger=1)
    _append_chunks(spark, small_dir, src, 4, [2, 3])
    _append_chunks(spark, small_dir, src, 4, [1])  # redelivered copies of earlier messages
    final = click_streams.run_running_totals(spark, src, root, max_files_per_trigger=1)
    expected = _batch_totals(spark, small_dir)
    assert _same(final.select("uid", "click_count", "row_count"), expected)

    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # simulate a crash after the store write and before the commit: drop the last commit record
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    replayed = click_streams.run_running_totals(spark, src, root, max_files_per_trigger=1)
    assert _same(replayed.select("uid", "click_count", "row_count"), expected)

    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.count() > 0 and set(rejects.columns) >= {"partition", "offset", "value", "reason"}


def test_running_totals_with_baseline(spark, small_dir, scratch):
    src, root = f"{scratch}/src", f"{scratch}/job"
    _append_chunks(spark, small_dir, src, 2, [0, 1])
    base = spark.createDataFrame([("earlier-user", 5, 2)], click_streams.TOTALS_SCHEMA)
    got = click_streams.run_running_totals(spark, src, root, baseline=base)
    assert got.where(F.col("uid") == "earlier-user").first().click_count == 5
    assert got.count() == _batch_totals(spark, small_dir).count() + 1


def test_word_count_stream_equals_batch(spark, small_dir, scratch):
    src, root = f"{scratch}/src", f"{scratch}/job"
    _append_chunks(spark, small_dir, src, 3, [0])
    word_streams.run_word_counts(spark, src, root, max_files_per_trigger=1)
    _append_chunks(spark, small_dir, src, 3, [1, 2, 0])
    got = word_streams.run_word_counts(spark, src, root, max_files_per_trigger=1)
    assert _same(got, words.word_count(spark, small_dir))


def test_batch_totals_sum_to_all_time(spark, small_dir, scratch):
    per_batch = click_streams.click_batch_totals(spark, small_dir, f"{scratch}/job")
    summed = per_batch.groupBy("uid").agg(F.sum("clicks").alias("click_count"), F.sum("events").alias("row_count"))
    assert _same(summed, _batch_totals(spark, small_dir))


class _FileClient:
    """A stand-in key-value client: records each write as a JSON line in a folder, since
    partitions are written from separate worker processes."""

    def __init__(self, folder):
        import uuid
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def set_many(self, items):
        import json
        with open(self.path, "a") as f:
            for key, value in items:
                f.write(json.dumps([key, value]) + "\n")

    def close(self):
        pass


def test_upsert_to_client_writes_absolute_values(spark, scratch):
    import functools
    import glob
    import json
    from campusflow.streaming.store import upsert_to_client
    df = spark.createDataFrame([("a", 3, 2), ("b", 9, 1)], "uid string, click_count long, row_count long").repartition(2)
    upsert_to_client(df, functools.partial(_FileClient, scratch), "uid", ["click_count", "row_count"], batch_size=1)
    writes = sorted(tuple(json.loads(line)) for p in glob.glob(f"{scratch}/*.jsonl") for line in open(p))
    assert [(k, v) for k, v in writes] == [("a", {"click_count": "3", "row_count": "2"}),
                                          ("b", {"click_count": "9", "row_count": "1"})]


def test_window_totals_stream_equals_batch(spark, small_dir, scratch):
    src, root = f"{scratch}/src", f"{scratch}/job"
    _append_chunks(spark, small_dir, src, 3, [2])
    click_streams.run_window_totals(spark, src, root, max_files_per_trigger=1)
    _append_chunks(spark, small_dir, src, 3, [0, 1])
    got = click_streams.run_window_totals(spark, src, root, max_files_per_trigger=1)
    assert _same(got, clicks.click_window_totals(spark, small_dir))


def test_late_events_and_totals_hold_every_event_once(spark, small_dir, scratch):
    src, root = f"{scratch}/src", f"{scratch}/job"
    for some in ([3], [1, 0, 1], [2, 3]):
        _append_chunks(spark, small_dir, src, 4, some)
        got = click_streams.run_window_totals(spark, src, root, max_files_per_trigger=1, bound_ms=600_000)
    late = spark.read.parquet(f"{root}/late").drop("batch_id")
    events = clicks.timed_events(clicks.click_messages(tables.load(spark, small_dir, "topic_messages")))
    ends = F.col("event_ms") - F.pmod("event_ms", F.lit(5000)) + 5000 + 600_000
    expected_late = events.where(F.unix_micros("ts") >= 1000 * ends).select(*late.columns)
    assert late.count() > 0 and _same(late, expected_late)
    assert _same(got, clicks.window_totals(events.join(late, ["partition", "offset"], "left_anti")))


def test_earlier_totals_are_in_the_store(spark, small_dir, scratch):
    src, root = f"{scratch}/src", f"{scratch}/job"
    _append_chunks(spark, small_dir, src, 4, range(4))
    expected = _batch_totals(spark, small_dir)
    some = expected.first()["uid"]
    earlier = spark.createDataFrame([("earlier-user", 5, 2), (some, 100, 10)], click_streams.TOTALS_SCHEMA)
    for _ in range(2):
        click_streams.run_running_totals(spark, src, root, max_files_per_trigger=1, baseline=earlier)
    stored = click_streams.totals_store(spark, f"{root}/store").current()
    both = expected.unionByName(earlier).groupBy("uid").agg(F.sum("click_count").alias("click_count"), F.sum("row_count").alias("row_count"))
    assert _same(stored, both)


def test_memory_of_seen_offsets_shrinks_to_one_stretch():
    rng = np.random.default_rng(1)
    offsets, seen, first = rng.permutation(np.repeat(np.arange(100, 1100), 2)), np.zeros((0, 2), np.int64), []
    for part in np.array_split(offsets, 50):
        new, seen = new_offsets(seen, part)
        first += part[new].tolist()
        assert (seen[1:, 0] > seen[:-1, 1]).all() and (seen[:, 1] - seen[:, 0]).sum() == len(first)
    assert sorted(first) == list(range(100, 1100)) and seen.tolist() == [[100, 1100]]
    assert new_offsets(seen, np.zeros(0, np.int64))[1].tolist() == [[100, 1100]]


def test_kafka_sources_report_a_missing_connector(spark):
    import pytest
    from campusflow.sources.messages import read_kafka
    from campusflow.streaming.sources import kafka_message_stream
    with pytest.raises(RuntimeError, match="Kafka connector"):
        read_kafka(spark, "localhost:9", "user_events")
    with pytest.raises(RuntimeError, match="Kafka connector"):
        kafka_message_stream(spark, "localhost:9", "user_events")
