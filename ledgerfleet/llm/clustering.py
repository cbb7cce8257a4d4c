"""Exact k-means over whole-number vectors, with bounds loosened by how far a centroid has really moved.

The centroids of all rounds are kept. For each vector and centroid, the
distance when it was last computed and the round of that are stored. A centroid
that has since moved by a total of m is now at most m nearer or farther, however
long the way it took. Only where these bounds leave open which centroid is the
nearest are distances computed anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfleet.llm.workers import ScratchTables, ship_package

EXACT_DOUBLE = 2**53
# Distances are stored in single precision; bounds allow for what that rounds off.
ROUNDING = 1e-6


@dataclass
class Clustering:
    """Per vector its cluster and squared distance, and the final centroids by cluster number."""

    assigned: DataFrame
    centroids: list[list[int]]


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to one centroid."""
    return ((vectors - centroid) ** 2).sum(axis=1)


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, distance: np.ndarray, last: np.ndarray, history: np.ndarray
) -> int:
    """Move each vector to the nearest of the newest centroids, ties to the smaller number.

    ``distance`` and ``last`` hold, per vector and centroid, the distance when it
    was last computed and the round of that; ``history`` the centroids of each
    round. All but ``vectors`` and ``history`` are brought up to date in place.
    Returns how many distances were computed.
    """
    now, numbers, rows = len(history) - 1, np.arange(history.shape[1]), np.arange(len(vectors))
    moved = np.sqrt(((history[now] - history) ** 2).sum(axis=2))
    change = moved[last, numbers]
    slack = ROUNDING * (1 + distance + change)
    lowest = distance - change - slack

    def undecided(highest: np.ndarray) -> np.ndarray:
        open_ = lowest <= highest[:, None]
        open_[rows, cluster] = False
        return open_

    open_rows = np.flatnonzero(undecided((distance + change + slack)[rows, cluster]).any(axis=1))
    if not len(open_rows):
        return 0
    # The distance to the own centroid settles many vectors.
    nearest = np.zeros(len(vectors), np.int64)
    nearest[open_rows] = ((vectors[open_rows] - history[now][cluster[open_rows]]) ** 2).sum(axis=1)
    own = cluster[open_rows]
    distance[open_rows, own], last[open_rows, own] = np.sqrt(nearest[open_rows]), now
    highest = np.full(len(vectors), -np.inf)
    highest[open_rows] = distance[open_rows, own] * (1 + ROUNDING)
    still_open, computed = undecided(highest), len(open_rows)
    for number in numbers:
        near = np.flatnonzero(still_open[:, number])
        if len(near):
            found = squared_distances(vectors[near], history[now][number])
            distance[near, number], last[near, number] = np.sqrt(found), now
            better = (found < nearest[near]) | ((found == nearest[near]) & (number < cluster[near]))
            nearest[near[better]], cluster[near[better]] = found[better], number
            computed += len(near)
    return computed


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    seed: int = 2,
    key: str = "vec_id",
    vector: str = "vector",
) -> Clustering:
    """k-means of whole-number vectors in a fixed number of rounds; the result is exact and repeatable.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:key``, in that order. Each round assigns every vector to the nearest
    centroid (ties: the smaller number) and moves each centroid to the rounded
    down mean of its vectors; one without vectors stays. Then the vectors are
    assigned once more.

    ``vector`` is an array of whole numbers; all must be of one length. Rows with a null
    key, a null or empty vector or a null component take no part, equal rows
    each count, and without vectors there are no clusters. Components so large
    that squared distances exceed a double's whole numbers are refused.

    Each round is one pass over the vectors and their bounds, written next to
    each other so that nothing but sums per cluster is shuffled. What reaches
    the driver are the centroids.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    tables = ScratchTables(spark, "clusters")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    state = tables.store(rows.filter(usable), "vectors")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [row.vector for row in state.orderBy(order, "vector").limit(clusters).collect()]
    sizes = state.agg(
        F.min(F.size("vector")), F.max(F.size("vector")), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    ).first()
    if not first:
        return Clustering(spark.createDataFrame([], f"{key} long, cluster int, distance long"), [])
    shortest, width, largest = sizes
    if shortest != width:
        raise ValueError(f"vectors have between {shortest} and {width} components; all must have as many")
    if width * (2 * largest) ** 2 >= EXACT_DOUBLE:
        raise ValueError(f"components up to {largest} are too large for exact distances of {width} components")

    def assign(history: np.ndarray, final: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                count, k = batch.num_rows, history.shape[1]
                points = _matrix(batch.column("vector"), width)
                if "cluster" in batch.schema.names:
                    cluster = batch.column("cluster").to_numpy().copy()
                    stored = (b"".join(batch.column(name).to_pylist()) for name in ("distance", "last"))
                    distance, last = (np.frombuffer(x, kind).reshape(count, k) for x, kind in zip(stored, ("<f4", "<i2"), strict=True))
                    distance, last = distance.astype(float), last.copy()
                else:
                    cluster, distance, last = np.zeros(count, np.int32), np.zeros((count, k)), np.zeros((count, k), "<i2")
                reassign(points, cluster, distance, last, history)
                columns = {"id": batch.column("id"), "cluster": pa.array(cluster, pa.int32())}
                if final:
                    columns["distance"] = pa.array(((points - history[-1][cluster]) ** 2).sum(axis=1))
                else:
                    columns |= {
                        "vector": batch.column("vector"),
                        "distance": pa.array([row.tobytes() for row in distance.astype("<f4")], pa.binary()),
                        "last": pa.array([row.tobytes() for row in last], pa.binary()),
                    }
                yield pa.RecordBatch.from_pydict(columns)

        return run

    history, previous = np.array([first]), "vectors"
    for number in range(rounds):
        schema = "id long, cluster int, vector array<long>, distance binary, last binary"
        name = f"round-{number}"
        state = tables.store(state.mapInArrow(assign(history, False), schema), name)
        tables.drop(previous)
        previous = name
        sums = state.groupBy("cluster").agg(
            F.count("*").alias("size"), *(F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(width))
        )
        centroids = history[-1].copy()
        for cluster, size, *totals in sums.collect():
            centroids[cluster] = [total // size for total in totals]
        history = np.concatenate([history, [centroids]])
    final = tables.store(state.mapInArrow(assign(history, True), "id long, cluster int, distance long"), "assigned")
    tables.drop(previous)
    return Clustering(final.withColumnRenamed("id", key), history[-1].tolist())
