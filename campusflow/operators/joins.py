"""Joins that report whether a row found a partner, and lookups that never multiply rows.

No join here forces a broadcast on a side whose size is unknown. Spark's adaptive execution
measures each shuffle stage at run time and switches a join to a broadcast when one side turns
out small, or splits skewed partitions when a key is hot. :func:`join_short_table` is for joins whose
few keys would rest on few tasks: it measures the short side first.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir

_MARK = "__partner_present"
#: Stored (compressed) size up to which a table is broadcast; in memory it takes several times as much.
BROADCAST_BYTES = 32 << 20


def flagged_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str, flag: str = "matched") -> DataFrame:
    """Equi-join on ``on`` columns and add boolean ``flag``: whether the kept row found a partner.

    ``how`` is ``inner``, ``left`` or ``right``. For ``left`` the flag says whether the right side
    matched; for ``right`` whether the left side matched; for ``inner`` it is always true.
    """
    on = list(on)
    if how == "inner":
        return left.join(right, on, "inner").withColumn(flag, F.lit(True))
    if how == "left":
        marked = right.withColumn(_MARK, F.lit(True))
        return left.join(marked, on, "left").withColumn(flag, F.coalesce(F.col(_MARK), F.lit(False))).drop(_MARK)
    if how == "right":
        marked = left.withColumn(_MARK, F.lit(True))
        return marked.join(right, on, "right").withColumn(flag, F.coalesce(F.col(_MARK), F.lit(False))).drop(_MARK)
    raise ValueError(f"unsupported join type: {how}")


def one_row_per_key(df: DataFrame, keys: Sequence[str], priority: str) -> DataFrame:
    """Keep, for each key, the row with the largest ``priority``; the result has one row per key.

    Built on ``max_by`` over a struct, so it is a partial/final hash aggregate: a hot key is
    combined map-side instead of gathered into one task.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(priority)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values if c != priority])


def one_match_lookup(
    left: DataFrame, right: DataFrame, on: Sequence[str], priority: str, flag: str = "matched"
) -> DataFrame:
    """Left lookup into ``right`` that yields exactly one row per left row.

    When ``right`` holds a key more than once, the row with the largest ``priority`` wins.
    """
    return flagged_join(left, one_row_per_key(right, on, priority), on, "left", flag)


def stored_bytes(stored: DataFrame) -> int:
    """Size of the files behind a table read from files."""
    files = stored.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def join_short_table(left: DataFrame, short: DataFrame, on: Sequence[str], spread_by: str,
                     max_bytes: int = BROADCAST_BYTES, spread: int = 64) -> DataFrame:
    """Inner join of a long table, in which few keys may hold most rows, with a ``short`` one.

    ``short`` is stored and its size measured. Up to ``max_bytes`` it is broadcast. Beyond that both
    sides are shuffled, with the rows of each key in ``left`` spread over ``spread`` parts by a hash of
    column ``spread_by`` and each row of ``short`` sent to all of them, so no key rests on one task.
    """
    path = new_work_dir(short.sparkSession, "short-table")
    short.write.parquet(path)
    stored = short.sparkSession.read.schema(short.schema).parquet(path)
    if stored_bytes(stored) <= max_bytes:
        return left.join(F.broadcast(stored), list(on))
    parts = stored.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return left.withColumn("_part", F.pmod(F.hash(spread_by), F.lit(spread))).join(parts, [*on, "_part"]).drop("_part")
