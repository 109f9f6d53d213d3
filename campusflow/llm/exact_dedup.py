"""Exact duplicates by distributed most-significant-digit radix partitioning.

Documents are split into groups by successive runs of their UTF-8 bytes until a group is a
single document or has no bytes left. The first digit is the text's byte length with its first
bytes; each later digit is a longer run of the bytes that follow, so texts of any length need
only a few levels. Documents are equal when they agree in every digit: bytes are compared, not
digests. A document leaves the moment it is alone in its group, so from the second level on only
documents that agree so far are read again.

Each level is one aggregate, which combines copies inside each task before the shuffle, and one
join of the documents with the groups that have more than one member. A group may hold any
share of the rows: it is never gathered, and adaptive execution may split it in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import load
from .staging import stored

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 32


def duplicate_groups(docs: DataFrame, first_digit: int = FIRST_DIGIT_BYTES, growth: int = DIGIT_GROWTH) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (largest ``doc_id`` of the rows with
    the same text), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty, and all empty texts are equal. Rows without a ``doc_id`` are
    counted but stay only where no row of the group has one. Repeated rows of one ``doc_id`` are
    counted each and marked alike. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"),
        F.lit(0).cast("long").alias("group"), text.cast("binary").alias("rest"))
    finished = []
    consumed, width = 0, first_digit
    while True:
        rows, groups = _split(rows, width)
        consumed += width
        finished.append(rows.where((F.col("group_size") == 1) | (F.col("n_bytes") <= consumed)))
        longest = groups.agg(F.max("n_bytes")).first()[0] or 0
        if longest <= consumed:
            break
        rows = rows.where((F.col("group_size") > 1) & (F.col("n_bytes") > consumed)).drop("keep_id", "group_size")
        width *= growth
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         "text_sha256")


def _split(rows: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Split every group by the next ``width`` bytes. Returns the rows with their new group, its
    size and largest ``doc_id``, and the table of groups that have more than one member."""
    rows = rows.withColumn("digit", F.substring("rest", 1, width))
    keys = ["group", "n_bytes", "digit"]
    groups = rows.groupBy(*keys).agg(F.count("*").alias("_size"), F.max("doc_id").alias("_keep"))
    groups = stored(groups.where("_size > 1").withColumn("_group", F.monotonically_increasing_id()), "radix-groups")
    # Copies may be few or many; sending rows to their groups costs the same for each row either way.
    split = rows.join(groups.hint("merge"), keys, "left").select(
        "doc_id", "text_sha256", "n_bytes", F.col("_group").alias("group"),
        F.when(F.col("_size") > 1, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
        F.coalesce("_size", F.lit(1).cast("long")).alias("group_size"),
        F.when(F.col("_size") > 1, F.col("_keep")).otherwise(F.col("doc_id")).alias("keep_id"))
    return stored(split, "radix-rows"), groups


def remove_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row with a larger ``doc_id`` also has."""
    dropped = duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti")


def exact_duplicate_documents(spark, folder: str) -> DataFrame:
    """Exact duplicate groups of the table ``documents`` in ``folder``."""
    return duplicate_groups(load(spark, folder, "documents"))
