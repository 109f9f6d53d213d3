"""A keyed table on plain files that holds current values only.

A store is a base table and a few tables of newer rows, each in a folder of a fixed set. One small
manifest names the folders that count, and the runs that a writer wants to remember. A write goes to
folders that the manifest does not name, and becomes visible with the next manifest, so a run that
fails midway leaves the previous contents readable. Folders that no longer count are overwritten
later, so the store's size follows the number of keys and not of runs, and readers have the time of
one more run to finish.

A store has one writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "version long, base int, newer array<int>, runs array<string>"


@dataclass
class Manifest:
    version: int = 0
    base: int | None = None
    newer: list[int] = field(default_factory=list)
    runs: list[str] = field(default_factory=list)


class KeyedStore:
    """Current rows by ``keys`` in the folder ``path``; ``schema`` (DDL) names all columns.

    With ``max_newer`` 0 every write replaces the base, and each key has one stored row. With more,
    :meth:`upsert` writes the given rows only and folds them into the base after so many writes.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str, max_newer: int = 0):
        self.spark, self.path, self.keys, self.schema, self.max_newer = spark, path.rstrip("/"), list(keys), schema, max_newer

    def manifest(self) -> Manifest:
        """The newest manifest. There are two places for it, used in turn, so one is always whole."""
        try:
            rows = self.spark.read.schema(_MANIFEST).json(f"{self.path}/manifest-*").collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return Manifest()
        newest = max(rows, key=lambda r: r["version"], default=None)
        return Manifest(**newest.asDict()) if newest else Manifest()

    def _publish(self, new: Manifest) -> None:
        self.spark.createDataFrame([(new.version, new.base, new.newer, new.runs)], _MANIFEST).coalesce(1).write.mode(
            "overwrite").json(f"{self.path}/manifest-{new.version % 2}")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")

    def current(self) -> DataFrame:
        """One row per key."""
        return self._rows(self.manifest())

    def _rows(self, now: Manifest) -> DataFrame:
        if now.base is None:
            return self.spark.createDataFrame([], self.schema)
        rows = self._read(f"base-{now.base}")
        if not now.newer:
            return rows
        columns, values = rows.columns, [c for c in rows.columns if c not in self.keys]
        stacked = rows.withColumn("_age", F.lit(0))
        for age, number in enumerate(now.newer, 1):
            stacked = stacked.unionByName(self._read(f"newer-{number}").withColumn("_age", F.lit(age)))
        latest = stacked.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_age").alias("_v"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"_v.{c}").alias(c) for c in columns])

    def replace(self, rows: DataFrame, runs: Sequence[str] = ()) -> None:
        """Make ``rows``, which may be computed from :meth:`current`, the whole contents, and remember
        ``runs`` in the manifest."""
        now = self.manifest()
        base = 1 - (now.base or 0)
        rows.select(*self._columns()).write.mode("overwrite").parquet(f"{self.path}/base-{base}")
        self._publish(Manifest(now.version + 1, base, [], list(runs)))

    def upsert(self, rows: DataFrame) -> None:
        """Put ``rows`` (one per key, whole new values) in place of those with the same keys. Doing so
        again changes nothing."""
        now = self.manifest()
        if now.base is None:
            self.replace(rows, now.runs)
            return
        # Folders of the other base are free until that base is in use.
        number = now.base * (self.max_newer + 1) + len(now.newer)
        rows.select(*self._columns()).write.mode("overwrite").parquet(f"{self.path}/newer-{number}")
        whole = Manifest(now.version + 1, now.base, [*now.newer, number], now.runs)
        if len(whole.newer) <= self.max_newer:
            self._publish(whole)
        else:
            self.replace(self._rows(whole), now.runs)

    def _columns(self) -> list[str]:
        return self.spark.createDataFrame([], self.schema).columns
