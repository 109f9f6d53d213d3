"""Intermediate tables in the shared work folder.

A table that several later steps read is written once, as Parquet, under the session's
``spark.checkpoint.dir``. That cuts its lineage: when an executor is lost, only the running
stage is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and return the table read from it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
