"""Clusters of vectors around centroids, with a vector approximation file.

Every vector gets an approximation: each component falls into one of 256 cells, which takes a byte.
Lookup tables give the limits of each cell, and these give, for each centroid, the interval of how
much farther it may be than the one that looks nearest. Where all intervals lie above zero, the
nearest centroid is known without the vector. Full vectors go to Python only where intervals reach
zero. (Intervals of the distances themselves overlap for almost every vector when clusters lie
close together, since a cell widens all of them alike.)

A round needs the sums of all vectors of a cluster. They are carried over from round to round, and
only vectors that change their cluster are added and taken away. Whether one may have changed
shows from the cells, so a round needs no stored assignment and no shuffle of vectors: its tasks
return one sum for each cluster and component. All sums and distances are whole numbers, so reruns
agree in every digit.
"""

from __future__ import annotations

import hashlib
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import load
from .staging import stored

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
#: Components are counted in steps of 1 / SCALE.
SCALE = 1024
SEED = 3
CELLS = 256
#: Vectors, picked by a hash of their id, whose quantiles divide components into cells. Any division
#: gives the same clusters; a good one leaves fewer intervals that overlap.
SAMPLED_VECTORS = 4096
#: Larger components count as this many steps, so that squared distances fit into 64 bits.
LARGEST = 1 << 26
_ROWS_AT_ONCE = 2048


def whole_numbers(rows: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector`` (whole steps) of the rows of ``rows`` (``vec_id``, ``embedding``)
    that have exactly ``components`` components, none of them null, infinite or not a number."""
    usable = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    limited = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    return rows.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(limited(x)).cast("int")).alias("vector"))


def _start_order(seed: int) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)


def _matrix(column: pa.Array, components: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components).astype(np.int64)


def _bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def cells_of(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A byte for each component; ``edges`` (components x cells - 1) ascend."""
    return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(edges, vectors.T)], axis=1).astype(np.uint8)


def approximated(vectors: DataFrame, edges: np.ndarray) -> DataFrame:
    """``vectors`` (``vec_id``, ``vector``) with their ``cells``."""

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = cells_of(_matrix(batch.column("vector"), len(edges)), edges)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in packed], pa.binary())],
                                             ["vec_id", "vector", "cells"])

    return vectors.mapInArrow(cells, "vec_id long, vector array<int>, cells binary")


def cell_limits(vectors: DataFrame, edges: np.ndarray) -> np.ndarray:
    """Smallest and largest value that each cell can hold (2 x components x cells)."""
    components = len(edges)

    def limits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(components, LARGEST), np.full(components, -LARGEST)
        for batch in batches:
            part = _matrix(batch.column("vector"), components)
            low, high = np.minimum(low, part.min(axis=0)), np.maximum(high, part.max(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(components)), pa.array(low), pa.array(high)], ["at", "low", "high"])

    found = vectors.select("vector").mapInArrow(limits, "at long, low long, high long").groupBy("at").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).orderBy("at").toPandas()
    low, high = (found[c].to_numpy()[:, None] for c in ("low", "high"))
    return np.stack([np.concatenate([low, edges], axis=1), np.concatenate([edges - 1, high], axis=1)])


def nearest_by_cells(cells: np.ndarray, centroids: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroid that looks nearest to each approximation, and whether another may be as near."""
    low, high = (side[np.arange(cells.shape[1]), cells] for side in limits)
    middle, width = low + high, high - low
    # Squared distances without the vector's own square, which is the same for all centroids.
    square, along = (centroids ** 2).sum(axis=1), middle @ centroids.T
    nearest = (square - along).argmin(axis=1)
    is_open = np.zeros(len(cells), bool)
    for k in range(len(centroids)):
        own = np.flatnonzero(nearest == k)
        ahead = square - square[k] - (along[own] - along[own, k:k + 1]) - width[own] @ np.abs(centroids - centroids[k]).T
        is_open[own] = (np.delete(ahead, k, axis=1) <= 0).any(axis=1)
    return nearest, is_open


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, _ROWS_AT_ONCE) for k in range(0, len(batch), _ROWS_AT_ONCE))


def _may_have_moved(old: np.ndarray, new: np.ndarray, limits: np.ndarray):
    """A function that tells from cells whether a vector's nearest centroid is open or has changed."""

    def moved(cells: pa.Array) -> pa.Array:
        found = [np.zeros(0, bool)]
        for k in range(0, len(cells), _ROWS_AT_ONCE):
            packed = _bytes(cells.slice(k, _ROWS_AT_ONCE))
            (before, open_before), (after, open_after) = (nearest_by_cells(packed, c, limits) for c in (old, new))
            found.append(open_before | open_after | (before != after))
        return pa.array(np.concatenate(found))

    return F.arrow_udf(moved, "boolean")


def changed_sums(approximations: DataFrame, old: np.ndarray | None, new: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """What assigning all vectors to ``new`` instead of ``old`` centroids adds to each cluster's sums
    of components and, in the last column, to its number of vectors."""
    components = new.shape[1]
    fetched = approximations
    if old is not None:
        fetched = fetched.where(_may_have_moved(old, new, limits)("cells"))

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(new), components + 1), np.int64)
        for batch in (part for whole in batches for part in _slices(whole)):
            vectors = _matrix(batch.column("vector"), components)
            counted = np.concatenate([vectors, np.ones((len(vectors), 1), np.int64)], axis=1)
            after = distances(vectors, new).argmin(axis=1)
            before = distances(vectors, old).argmin(axis=1) if old is not None else np.full(len(vectors), -1)
            for k in range(len(new)):
                total[k] += counted[(after == k) & (before != k)].sum(axis=0) - counted[(before == k) & (after != k)].sum(axis=0)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["place", "change"])

    found = fetched.select("vector").mapInArrow(sums, "place long, change long").groupBy("place").agg(
        F.sum("change").alias("change")).toPandas()
    result = np.zeros(len(new) * (components + 1), np.int64)
    result[found["place"]] = found["change"]
    return result.reshape(len(new), -1)


def assigned(approximations: DataFrame, centroids: np.ndarray, limits: np.ndarray) -> DataFrame:
    """``vec_id``, nearest ``cluster`` and squared ``distance`` to its centroid for every vector."""

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole)):
            vectors = _matrix(batch.column("vector"), centroids.shape[1])
            cluster, is_open = nearest_by_cells(_bytes(batch.column("cells")), centroids, limits)
            cluster[is_open] = distances(vectors[is_open], centroids).argmin(axis=1)
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return approximations.mapInArrow(nearest, "vec_id long, cluster int, distance long")


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Assign the vectors of ``rows`` (``vec_id``, ``embedding``) to ``clusters`` centroids.

    Vectors with another number of components, or with one that is null, infinite or not a number,
    are left out. Centroids start as the vectors whose ids have the smallest hashes; with fewer
    vectors than that, each starts a cluster. Each round moves a centroid to the mean of its vectors,
    rounded down, and leaves one without vectors in its place. Of equally near centroids the first counts. Rows
    that repeat a ``vec_id``, or have none, are vectors like any other.

    Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over its cluster and over all) and ``centroid_sha256``.
    """
    vectors = whole_numbers(rows.select(F.col("vec_id").cast("long"), "embedding"), components, scale)
    sample = vectors.orderBy(_start_order(seed).asc_nulls_last(), "vector").limit(max(SAMPLED_VECTORS, clusters)).select("vector").collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                                        "inertia long, centroid_sha256 string")
    sampled = np.array([row["vector"] for row in sample], np.int64)
    edges = np.quantile(sampled, np.arange(1, CELLS) / CELLS, axis=0, method="nearest").T
    approximations = stored(approximated(vectors, edges), "approximations")
    limits = cell_limits(approximations, edges)

    before, centroids = None, sampled[:clusters]
    sums = np.zeros((len(centroids), components + 1), np.int64)
    for _ in range(rounds):
        sums += changed_sums(approximations, before, centroids, limits)
        counts = sums[:, -1:]
        moved = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)
        before, centroids = centroids, moved
        if (before == centroids).all():
            break

    found = stored(assigned(approximations, centroids, limits), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = found.sparkSession.createDataFrame([(k, n, sum(inertia.values()), names[k]) for k, n in inertia.items()],
                                               "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark, folder: str) -> DataFrame:
    """Clusters of all vectors of the table ``embeddings`` in ``folder``."""
    return cluster_vectors(load(spark, folder, "embeddings"))
