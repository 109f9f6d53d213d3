"""Mixing sources to target weights, with DataFrame functions only.

Every source has a weight and should supply that share of the mix's words, but none may be
repeated more than ``max_repeats`` times on average: what a source cannot supply is shared among
the others by weight. A source's repetition rate is its target over its size. Each document is
emitted floor(rate) times, plus once more with the rate's fraction as probability. That last
draw is a hash of the document's id and a seed, so reruns agree.

A few very long documents can push a source's total off its target by chance. Several seeds are
therefore tried in the same pass that sums the sources, and each source uses the one that lands
nearest. Only one row per source leaves that aggregate, however many rows a source has.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..tables import load
from .staging import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
SEEDS = 32
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A number in [0, 1) fixed by the document's id and the seed."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Targets for a table with ``source`` and ``source_size``, one row per source.

    Sources take ``weights`` in turn, in code-point order with null last. All targets add up to
    all sizes; each is ``min(max_repeats * size, level * weight)`` with one common level, which
    is where sharing the excess again and again ends. Sources without words get 0.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")).alias("weight"),
        F.sum("source_size").over(everything).cast("double").alias("total"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # If the sources before this one, in order of limit over weight, are at their limits, the
    # rest share what is left. The first source that this leaves under its limit sets the level.
    shared = ranked.withColumn(
        "_level", (F.col("total") - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
    level = F.min(F.when(F.col("_level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), "_level"))
                  ).over(everything)["_level"]
    return shared.select("source", "source_size", F.least(limit, F.coalesce(level * F.col("weight"), limit)).alias("target"))


def source_rates(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS,
                 seeds: int = SEEDS) -> DataFrame:
    """One row per source of ``docs`` (``doc_id``, ``source``, ``size``): its size, target, whole
    repeats, the fraction drawn for, and the seed whose draws land nearest the target."""
    totals = stored(docs.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = source_targets(totals, weights, max_repeats).withColumn("whole", F.floor(rate)).withColumn(
        "fraction", rate - F.floor(rate))
    rates = stored(rates, "source-rates")
    drawn = docs.join(rates.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    sums = drawn.groupBy("source").agg(
        *[F.sum(F.when(_draw(s) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"_drawn_{s}") for s in range(seeds)])
    sums = sums.withColumnRenamed("source", "_source")
    off = [F.struct(F.abs(F.col(f"_drawn_{s}") - F.col("fraction") * F.col("source_size")), F.lit(s).alias("seed"))
           for s in range(seeds)]
    nearest = F.array_min(F.array(*off))["seed"]
    return stored(rates.join(sums, F.col("source").eqNullSafe(F.col("_source"))).select(
        *rates.columns, nearest.alias("seed")), "source-seeds")


def with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with their source's ``source_size`` and ``target`` and the number of ``copies``
    that the mix takes of each document."""
    rates = rates.withColumnRenamed("source", "_source")
    draw = F.pmod(F.xxhash64("doc_id", F.col("seed")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    copies = F.col("whole") + (draw < F.col("fraction")).cast("long")
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    return joined.select(*[docs[c] for c in docs.columns], "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed table: rows of ``docs`` repeated, or left out, so that each source's words come
    near its target. Columns are those of ``docs``.

    A null ``source`` is a source of its own; a null or empty text has no words and is repeated
    at its source's rate. Rows that share a ``doc_id`` share their draw.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    rates = source_rates(sized, weights, max_repeats)
    keys = docs.select([F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)] + [F.col("doc_id"), F.col("source")])
    mixed = with_copies(keys, rates).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return mixed.select([F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)])


def mixed_sources(spark, folder: str) -> DataFrame:
    """What the mix takes of each row of the table ``documents`` in ``folder``: ``doc_id``,
    ``size`` in words, ``source_size``, ``target`` of its source, words ``taken`` and ``copies``."""
    docs = load(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = stored(docs, "document-sizes")
    return with_copies(sized, source_rates(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
