"""Writes of micro-batches that may be replayed.

A batch's rows go to a ``batch_id=N`` folder, which a replay replaces, or as absolute values to an
external key-value store. Keyed tables on files are in :mod:`campusflow.sinks.keyed_store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_batch(updates: DataFrame, batch_id: int, store_dir: str) -> None:
    """Write one batch's rows; rerunning the batch replaces exactly its own folder."""
    (updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(store_dir))


def upsert_to_client(batch: DataFrame, client_factory, key: str, values, batch_size: int = 500) -> None:
    """Write absolute values to an external key-value store, one connection per partition.

    ``client_factory()`` is called on the executors and must return an object with
    ``set_many(list[tuple[key, dict]])`` and ``close()``; writes are batched. Values are
    absolute totals, so a retried task or a replayed batch writes the same values again.
    """
    values = list(values)

    def write_partition(rows) -> None:
        client = client_factory()
        try:
            pending = []
            for row in rows:
                pending.append((row[key], {v: str(row[v]) for v in values}))
                if len(pending) >= batch_size:
                    client.set_many(pending)
                    pending = []
            if pending:
                client.set_many(pending)
        finally:
            client.close()

    batch.select(key, *values).foreachPartition(write_partition)
