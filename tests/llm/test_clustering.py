"""Clusters of vectors against plain k-means in whole numbers, and the distances that bounds save."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerfleet.llm import jobs
from ledgerfleet.llm.clustering import cluster_vectors, reassign


def plain_kmeans(vectors: dict[int, list[int]], clusters: int, rounds: int):
    """Cluster and squared distance per key, and the centroids, computed with Python's whole numbers."""
    order = sorted(vectors, key=lambda key: hashlib.sha256(f"2:{key}".encode()).hexdigest())
    centroids = [list(vectors[key]) for key in order[:clusters]]

    def nearest(vector):
        return min((sum((x - c) ** 2 for x, c in zip(vector, centroid, strict=True)), i) for i, centroid in enumerate(centroids))

    for _ in range(rounds):
        own = {key: nearest(vector)[1] for key, vector in vectors.items()}
        for i in range(len(centroids)):
            members = [vectors[key] for key in vectors if own[key] == i]
            if members:
                centroids[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return {key: nearest(vector)[::-1] for key, vector in vectors.items()}, centroids


@pytest.fixture(scope="module")
def vectors() -> dict[int, list[int]]:
    chance = random.Random(3)
    centres = [[chance.randint(-60, 60) for _ in range(6)] for _ in range(9)]
    found = {i: [c + chance.randint(-9, 9) for c in chance.choice(centres)] for i in range(400)}
    found |= {i: [1, 2, 3, 4, 5, 6] for i in range(400, 600)}  # one vector holds a third of the rows
    return found | {i: [i % 3, 0, 0, 0, 0, 0] for i in range(600, 620)}


@pytest.mark.parametrize("clusters", [1, 7, 12, 700])
def test_clusters_equal_plain_kmeans(spark, vectors, clusters):
    rows = [(i, v, "x") for i, v in vectors.items()]
    rows += [(None, [0] * 6, "x"), (1000, None, "x"), (1001, [], "x"), (1002, [1, None, 3, 4, 5, 6], "x")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<int>, cluster string").repartition(5)
    found = cluster_vectors(df, clusters, rounds=4)
    expected, centroids = plain_kmeans(vectors, clusters, 4)
    assert {row.vec_id: (row.cluster, row.distance) for row in found.assigned.collect()} == expected
    assert found.centroids == centroids


def test_no_vectors_give_no_clusters_and_unequal_or_huge_ones_are_refused(spark):
    schema = "vec_id long, vector array<long>"
    found = cluster_vectors(spark.createDataFrame([], schema), 3, 2)
    assert found.assigned.columns == ["vec_id", "cluster", "distance"]
    assert found.assigned.count() == 0 and found.centroids == []
    with pytest.raises(ValueError, match="between 1 and 2"):
        cluster_vectors(spark.createDataFrame([(1, [1]), (2, [1, 2])], schema), 3, 2)
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [2**40])], schema), 3, 2)


def test_bounds_survive_centroids_that_move_to_and_fro():
    """A centroid that returns leaves the bounds as tight as they were, so nothing is computed again."""
    chance = np.random.default_rng(5)
    points = chance.integers(-50, 50, (300, 4))
    start = points[:8]
    history = start[None]
    cluster, distance, last = np.zeros(300, np.int32), np.zeros((300, 8)), np.zeros((300, 8), np.int16)
    assert reassign(points, cluster, distance, last, history) >= 300 * 8
    # Far away and back again: the drifts add up, the displacement is nothing.
    history = np.concatenate([history, [start]])
    settled = reassign(points, cluster, distance, last, history)
    assert settled < 300 * 8 / 4
    history = np.concatenate([history, [start + 1]])
    reassign(points, cluster, distance, last, history)
    every = ((points[:, None] - history[-1]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all()


def test_table_of_vectors_gets_clusters_spreads_and_digests(spark, tmp_path):
    chance = random.Random(8)
    floats = {i: [chance.uniform(-1, 1) for _ in range(64)] for i in range(90)}
    rows = [*floats.items(), (500, None), (501, [0.5] * 63), (502, [float("nan")] * 64), (503, [None] * 64), (504, [float("inf")] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [int(x * 256 // 1) for x in v] for i, v in floats.items()}
    expected, centroids = plain_kmeans(whole, 40, 5)
    found = {row.vec_id: row for row in jobs.vector_clusters(spark, str(tmp_path)).collect()}
    assert {i: (row.cluster, row.distance) for i, row in found.items()} == expected
    for row in found.values():
        assert row.cluster_inertia == sum(d for c, d in expected.values() if c == row.cluster)
        assert row.inertia == sum(d for _, d in expected.values())
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()
