"""Clusters and near duplicates of vectors against brute force. All vectors are made up for these tests."""

import hashlib

import numpy as np
import pytest

from campusflow.llm import centroids, vector_dedup

ROWS = "vec_id long, embedding array<float>, label int"


def vectors_around(n, components, centres=5, seed=1, spread=0.3):
    random = np.random.default_rng(seed)
    middle = random.normal(size=(centres, components))
    return (middle[random.integers(0, centres, n)] + spread * random.normal(size=(n, components))).astype(np.float32)


def odd_rows(components):
    inf, nan = float("inf"), float("nan")
    return [(None, 1), ([], 1), ([1.0] * (components - 1), 1), ([None] + [1.0] * (components - 1), 1),
            ([inf] + [1.0] * (components - 1), None), ([nan] * components, 1)]


def frame(spark, vectors, extra=()):
    rows = [(k, v.tolist(), k % 3) for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(len(rows) + k, v, n) for k, (v, n) in enumerate(extra)], ROWS)


def plain_clusters(vectors, clusters, rounds, seed=3):
    """The same clusters from full distances, in plain whole numbers."""
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    starts = sorted(range(len(whole)), key=lambda k: hashlib.sha256(f"{seed}:{k}".encode()).hexdigest())[:clusters]
    middle = whole[starts]
    nearest = lambda: ((whole[:, None] - middle[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = nearest().argmin(axis=1)
        middle = np.array([whole[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else middle[k] for k in range(len(middle))])
    return nearest().argmin(axis=1), nearest().min(axis=1), middle


@pytest.mark.parametrize("components, clusters, rounds", [(64, 8, 10), (7, 3, 2), (2, 5, 0)])
def test_clusters_equal_full_distances(spark, components, clusters, rounds):
    vectors = vectors_around(700, components)
    vectors[5:40] = vectors[4]
    got = {r["vec_id"]: r for r in centroids.cluster_vectors(frame(spark, vectors, odd_rows(components)), clusters, rounds, components).collect()}
    own, distance, middle = plain_clusters(vectors, clusters, rounds)
    assert {k: (r["cluster"], r["distance"]) for k, r in got.items()} == {k: (own[k], distance[k]) for k in range(len(vectors))}
    for r in got.values():
        assert (r["cluster_inertia"], r["inertia"]) == (distance[own == r["cluster"]].sum(), distance.sum())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, middle[r["cluster"]])).encode()).hexdigest()


def test_cells_alone_tell_most_nearest_centroids():
    vectors = np.floor(vectors_around(2000, 64, centres=6, spread=0.8) * 1024).astype(np.int64)
    edges = np.quantile(vectors, np.arange(1, centroids.CELLS) / centroids.CELLS, axis=0, method="nearest").T
    limits = np.stack([np.concatenate([vectors.min(axis=0)[:, None], edges], axis=1), np.concatenate([edges - 1, vectors.max(axis=0)[:, None]], axis=1)])
    nearest, is_open = centroids.nearest_by_cells(centroids.cells_of(vectors, edges), vectors[:6], limits)
    right = nearest == centroids.distances(vectors, vectors[:6]).argmin(axis=1)
    assert right[~is_open].all() and is_open.mean() < 0.2


def test_few_equal_huge_and_no_vectors(spark):
    few = centroids.cluster_vectors(frame(spark, np.ones((3, 64), np.float32))).collect()
    assert {(r["cluster"], r["distance"], r["inertia"]) for r in few} == {(0, 0, 0)}
    huge = centroids.cluster_vectors(frame(spark, np.array([[3e38] * 64, [-3e38] * 64], np.float32))).collect()
    assert len(huge) == 2 and all(r["distance"] == 0 for r in huge)
    assert centroids.cluster_vectors(frame(spark, [], odd_rows(64))).count() == 0


def plain_links(vectors, least=0.9):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return {(int(a), int(b)) for a, b in np.argwhere(np.triu(unit @ unit.T >= least, 1))}


def test_near_vectors_find_the_links_of_brute_force(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(1500, 64))
    shift = random.normal(size=base.shape) * np.linspace(0.05, 0.48, len(base))[:, None]
    vectors = np.concatenate([base, base + shift]).astype(np.float32)
    links = plain_links(vectors)
    found = vector_dedup.links_in_orders(vector_dedup.in_orders(vector_dedup.vector_classes(frame(spark, vectors)), vector_dedup.passes_needed(3000)))
    found = {(r["a"], r["b"]) for r in found.collect()}
    assert found <= links and len(found) >= 0.95 * len(links) > 1000


def test_links_do_not_depend_on_how_rows_are_dealt_out(spark):
    vectors = vectors_around(300, 8, centres=40, spread=0.1)
    ordered = vector_dedup.in_orders(vector_dedup.vector_classes(frame(spark, vectors)), 2)
    sizes, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in (1, 7, 150):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        sizes.append({(r["a"], r["b"]) for r in vector_dedup.links_in_orders(ordered, window=5).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sizes[0] and sizes[0] == sizes[1] == sizes[2]


def test_equal_odd_and_scaled_vectors(spark):
    vectors = np.concatenate([np.ones((50, 64)), 2 * np.ones((3, 64)), np.eye(64)[:4], np.zeros((2, 64)), 3e38 * np.eye(64)[:1]]).astype(np.float32)
    rows = frame(spark, vectors, odd_rows(64)).unionByName(spark.createDataFrame([(None, [1.0] * 64, 1)], ROWS))
    got = vector_dedup.near_vectors(rows).collect()
    assert len(got) == len(vectors) + 7
    by_id = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got}
    assert by_id.pop(None) == (0, None, True)
    assert all(by_id[k] == (52, 0, k == 0) for k in range(53))
    assert by_id[53] == (1, 53, True) and by_id[59] == (1, 53, False)
    # The vector of 63 ones has a length of its own.
    assert all(by_id[k] == (0, k, True) for k in [*range(54, 59), *range(60, len(vectors) + 6)])
    assert vector_dedup.near_vectors(rows.limit(0)).count() == 0
