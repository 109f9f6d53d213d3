"""The keyed store and the daily merge into it."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from campusflow.functions.timefmt import local_date
from campusflow.plans import click_store
from campusflow.sinks.keyed_store import KeyedStore
from campusflow.sources.messages import load_messages

SCHEMA = "uid string, n long"


def rows(df):
    return sorted(map(tuple, df.collect()))


def stored_rows(path):
    import pyarrow.parquet as pq
    return sum(pq.read_metadata(os.path.join(d, f)).num_rows for d, _, files in os.walk(path) for f in files if f.endswith(".parquet"))


@pytest.mark.parametrize("max_newer", [0, 3])
def test_store_holds_current_values_and_stays_small(spark, scratch, max_newer):
    store, expected = KeyedStore(spark, f"{scratch}/s", ["uid"], SCHEMA, max_newer), {}
    assert store.current().count() == 0
    for k in range(12):
        batch = {f"u{j}": 100 * k + j for j in range(k % 3, 8, 2)}
        for _ in range(1 + k % 2):  # some batches are repeated
            store.upsert(spark.createDataFrame(list(batch.items()), SCHEMA))
        expected |= batch
        assert rows(store.current()) == sorted(expected.items())
    assert stored_rows(scratch) <= (2 + 2 * (max_newer + 1)) * 8


def test_a_failed_write_leaves_the_store_readable(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/s", ["uid"], SCHEMA, 1)
    for k in range(3):
        store.upsert(spark.createDataFrame([("a", k), (f"b{k}", k)], SCHEMA))
    before = rows(store.current())
    failing = spark.createDataFrame([("a", 9), ("c", 0)], SCHEMA).select("uid", F.when(F.col("n") > 0, F.col("n")).otherwise(
        F.raise_error(F.lit("lost"))).cast("long").alias("n"))
    for write in (lambda: store.upsert(failing), lambda: store.replace(failing, ["9"])):
        with pytest.raises(Exception, match="lost"):
            write()
        assert rows(store.current()) == before
    # A whole write that was never published does not count either.
    store._publish, publish = lambda new: None, store._publish
    store.upsert(spark.createDataFrame([("a", 7)], SCHEMA))
    assert rows(store.current()) == before
    store._publish = publish
    store.upsert(spark.createDataFrame([("a", 7)], SCHEMA))
    assert dict(rows(store.current()))["a"] == 7


def test_days_merge_in_any_order_and_once(spark, small_dir, odd_dir, scratch):
    for name in (small_dir, odd_dir):
        messages = load_messages(spark, name)
        days = [r[0] for r in messages.select(local_date("ts", "UTC")).distinct().collect()]
        store = click_store.user_store(spark, f"{scratch}/{os.path.basename(name)}")
        for run in (days[20:], days[:3], days[:3], days):
            click_store.merge_days(store, messages, run)
        assert click_store.merge_days(store, messages, days[:5]) == []
        got = rows(store.current())
        assert got and got == rows(click_store.click_store_daily_merge(spark, name, days_per_run=40))
        assert all(isinstance(r[3], dt.date) for r in got)
