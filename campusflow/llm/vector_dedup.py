"""Near duplicates among vectors, found in several sorted passes.

Vectors that point the same way tend to get equal hashes: a hash names the one of 32 random
directions that a vector follows, or opposes, most closely. Each pass concatenates ten hashes of
its own, orders all vectors by them, first hash first, and compares each vector with the next ones
in that order. A close pair that one pass keeps apart is probably neighbours in another, and there
are as many passes as it takes for a pair just similar enough to be found with the wanted
probability. Every pair found is verified with the full vectors, and linked pairs of all passes
are joined into components.

Equal vectors count as one class and are compared once, so a vector that fills a third of the table
costs no more than another. Vectors are dealt out by ranges of the order, never by a single key,
and a task holds one window at a time.
"""

from __future__ import annotations

import math
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import load
from .components import connected_components
from .staging import shuffle_partitions, stored

MIN_COSINE = 0.9
#: How many of the next vectors in an order each vector is compared with.
WINDOW = 64
#: Wanted probability of finding a pair of the least similarity.
RECALL = 0.97
DIRECTIONS = 32
HASHES = 10
_HASH_BITS = 6


def directions(ordering: int, components: int) -> np.ndarray:
    """The random directions of all hashes of one pass (components x hashes * directions)."""
    return np.random.default_rng([ordering, components]).normal(size=(components, HASHES * DIRECTIONS))


def hash_keys(vectors: np.ndarray, along: np.ndarray) -> np.ndarray:
    """Concatenated hashes of each vector (rows), as one number that sorts by the first hash first."""
    shares = (vectors @ along).reshape(len(vectors), HASHES, DIRECTIONS)
    most = np.abs(shares).argmax(axis=2)
    opposed = np.take_along_axis(shares, most[:, :, None], axis=2)[:, :, 0] < 0
    key = np.zeros(len(vectors), np.int64)
    for k in range(HASHES):
        key = key << _HASH_BITS | most[:, k] << 1 | opposed[:, k]
    return key


def passes_needed(n_vectors: int, min_cosine: float = MIN_COSINE, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes after which a pair of cosine ``min_cosine`` has been within a window with probability
    ``recall``. The chance that a hash agrees is measured on random pairs of that cosine."""
    random = np.random.default_rng(1)
    one, other = random.normal(size=(2, 20_000, DIRECTIONS))
    other = min_cosine * one + math.sqrt(max(1 - min_cosine ** 2, 0)) * other
    first, second = np.abs(one).argmax(axis=1), np.abs(other).argmax(axis=1)
    rows = np.arange(len(one))
    agree = ((first == second) & (one[rows, first] * other[rows, second] > 0)).mean()
    # So many leading hashes must agree until no more than a window of vectors shares them.
    hashes = math.log(max(n_vectors / window, 1)) / math.log(2 * DIRECTIONS)
    found = min(agree ** hashes, 0.999)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - found)))


def unit_vectors(column: pa.ListArray, components: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of huge components would overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def close_pairs(vectors: np.ndarray, min_cosine: float, window: int) -> np.ndarray:
    """Pairs (two rows of numbers) of unit ``vectors`` at most ``window`` places apart with a cosine
    of at least ``min_cosine``."""
    pairs = [np.zeros((2, 0), np.int64)]
    for k in range(0, len(vectors), window):
        one, two = np.nonzero(vectors[k:k + window] @ vectors[k:k + 2 * window].T >= min_cosine)
        near = (two > one) & (two - one <= window)
        pairs.append(np.stack([one[near], two[near]]) + k)
    return np.concatenate(pairs, axis=1)


def vector_classes(rows: DataFrame) -> DataFrame:
    """Distinct usable vectors of ``rows`` (``vec_id``, ``embedding``): ``id`` (their smallest
    ``vec_id``), ``copies`` and ``embedding``. Vectors that are null, empty or zero, or that hold a
    component which is null, infinite or not a number, are not usable, nor are rows without a ``vec_id``."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))) & F.exists(
        "embedding", lambda x: x != 0)
    return rows.where("vec_id IS NOT NULL").where(F.coalesce(usable, F.lit(False))).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"))


def in_orders(classes: DataFrame, passes: int) -> DataFrame:
    """Each class once for each pass (``ordering``), with the ``key`` that orders it. Vectors of
    different length have orderings of their own."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for components in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == components))
                vectors = unit_vectors(part.column("embedding"), components)
                for number in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), components * passes + number)), pa.array(hash_keys(vectors, directions(number, components))),
                         *part.columns], ["ordering", "key", *part.schema.names])

    kind = classes.schema["embedding"].dataType.simpleString()
    return classes.select("id", "copies", "embedding").mapInArrow(
        keyed, f"ordering long, key long, id long, copies long, embedding {kind}")


def _batch(schema: pa.Schema, n: int, columns: dict) -> pa.RecordBatch:
    """A batch of ``n`` rows in which other columns are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if isinstance(columns.get(f.name), np.ndarray)
                                       else columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)


def _links(rows: pa.Table, min_cosine: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of linked rows, the earlier one first. ``rows`` are in order."""
    ordering = rows.column("ordering").to_numpy()
    begins = np.flatnonzero(np.diff(ordering, prepend=-1)).tolist()
    found = [np.zeros((2, 0), np.int64)]
    for begin, end in zip(begins, [*begins[1:], len(rows)]):
        column = rows.column("embedding").slice(begin, end - begin).combine_chunks()
        found.append(close_pairs(unit_vectors(column, len(column[0])), min_cosine, window) + begin)
    return tuple(np.concatenate(found, axis=1))


def _named(rows: pa.Table, one: np.ndarray, two: np.ndarray) -> dict:
    """Links as columns: the smaller id ``a``, the larger ``b``, and the copies of each."""
    ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
    a, b = np.where(ids[one] < ids[two], (one, two), (two, one))
    return {"a": ids[a], "b": ids[b], "copies_a": copies[a], "copies_b": copies[b]}


def links_in_orders(ordered: DataFrame, min_cosine: float = MIN_COSINE, window: int = WINDOW) -> DataFrame:
    """Links (``a``, ``b``, ``copies_a``, ``copies_b``) between vectors at most ``window`` places
    apart in an ordering. A link may come several times.

    Each task compares a range of the order. The first and last rows of ranges are returned beside
    the links, numbered, and then compared across ranges, however short these are.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    links, edge = "a long, b long, copies_a long, copies_b long", ["ordering", "id", "copies", "embedding", "position", "part"]
    kind = ordered.schema["embedding"].dataType.simpleString()
    columns = f"{links}, ordering long, id long, copies long, embedding {kind}, position long, part int"
    schema = to_arrow_schema(ordered.sparkSession.createDataFrame([], columns).schema)

    def within(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen, last = TaskContext.get().partitionId(), 0, None
        for batch in (b for b in batches if len(b)):
            n = len(batch)
            new = _batch(schema, n, {**{c: batch.column(c) for c in edge[:4]}, "position": np.arange(seen, seen + n), "part": np.full(n, part)})
            if seen < window:
                yield new.slice(0, window - seen)
            rows = pa.Table.from_batches([*(last.to_batches() if last else []), new], schema)
            one, two = _links(rows, min_cosine, window)
            one, two = one[two >= len(rows) - n], two[two >= len(rows) - n]
            yield _batch(schema, len(one), _named(rows, one, two))
            last, seen = rows.slice(max(len(rows) - window, 0)), seen + n
        if seen > window:  # those among the first rows as well were returned already
            yield from last.slice(max(2 * window - seen, 0)).to_batches()

    ranged = ordered.repartitionByRange(shuffle_partitions(ordered), "ordering", "key", "id").sortWithinPartitions("ordering", "key", "id")
    found = stored(ranged.mapInArrow(within, columns), "sorted-passes")

    edges = found.where("id IS NOT NULL").select(edge)
    sizes = edges.groupBy("part").agg((F.max("position") + 1).alias("size")).orderBy("part").collect()
    starts = np.cumsum([0, *(r["size"] for r in sizes)]).tolist()
    offsets = ordered.sparkSession.createDataFrame([(r["part"], start) for r, start in zip(sizes, starts)], "part int, start long")
    numbered = edges.join(F.broadcast(offsets), "part").withColumn("position", F.col("position") + F.col("start"))
    block = F.floor(F.col("position") / window)
    blocks = numbered.select(*edge, F.explode(F.array(block, block - 1)).alias("block"))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("position")
        position, part = rows.column("position").to_numpy(), rows.column("part").to_numpy()
        one, two = _links(rows, min_cosine, window)
        new = (part[one] != part[two]) & (position[two] - position[one] <= window)
        yield pa.RecordBatch.from_pydict(_named(rows, one[new], two[new]))

    return found.where("a IS NOT NULL").select("a", "b", "copies_a", "copies_b").unionByName(
        blocks.groupBy("block").applyInArrow(across, links))


def near_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE, window: int = WINDOW, passes: int | None = None) -> DataFrame:
    """One row per row of ``rows`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links`` (other vectors
    linked to it directly), ``component_id`` (the smallest ``vec_id`` that links reach, its own
    included) and ``kept`` (it is that vector).

    Vectors are linked when their cosine is at least ``min_cosine``, equal ones always. Without
    ``passes`` there are as many as :func:`passes_needed` says. Unusable vectors (see
    :func:`vector_classes`) have no links; a row without a ``vec_id`` has a null component and is kept.
    Rows that repeat a ``vec_id`` share all links.
    """
    rows = rows.select(F.col("vec_id").cast("long"), "embedding")
    classes = stored(vector_classes(rows), "vector-classes")
    passes = passes or passes_needed(classes.count(), min_cosine, window)
    links = stored(links_in_orders(in_orders(classes, passes), min_cosine, window).distinct(), "vector-links")

    repeated = classes.where("copies > 1")
    copies = rows.join(repeated, "embedding").select("vec_id", "id", "copies")
    ends = links.select(F.col("a").alias("id"), F.col("copies_b").alias("n")).unionByName(
        links.select(F.col("b").alias("id"), F.col("copies_a").alias("n"))).groupBy("id").agg(F.sum("n").alias("n"))
    counts = copies.join(ends, "id", "left").select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")).unionByName(
        ends.join(repeated.select("id"), "id", "left_anti").select(F.col("id").alias("vec_id"), F.col("n").alias("n_links")))
    counts = counts.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("a", "b").unionByName(
        copies.select(F.col("id").alias("a"), F.col("vec_id").alias("b")))).withColumnRenamed("id", "vec_id")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark, folder: str) -> DataFrame:
    """Near duplicates among all vectors of the table ``embeddings`` in ``folder``."""
    return near_vectors(load(spark, folder, "embeddings"))
