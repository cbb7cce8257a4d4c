"""Exact nearest vectors by inner product: a ball tree per shard, searched by branch and bound.

Vectors are dealt into shards by their place in space. A query is first searched in
the shard that promises most; the score that it reaches there is the bound with which
it enters all others, and shards that can't reach it are not visited at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfleet.llm.workers import ScratchTables, ship_package

SHARD_ROWS = 4096
# Space is divided around at most so many vectors; larger regions have several shards.
MOST_REGIONS = 1024
QUERY_BLOCK = 4096
LEAF_ROWS = 128
EXACT_DOUBLE = 2**53


@dataclass
class Ball:
    """Vectors within ``radius`` of ``centre``: rows of the shard in a leaf, else two smaller balls."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: tuple[Ball, Ball] | None = None


def build_tree(points: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Ball:
    """Split at the median along the line between two far points, down to ``leaf_rows``; equal points stay together."""
    own = points[rows]
    centre = own.mean(axis=0)
    distance = np.linalg.norm(own - centre, axis=1)
    ball = Ball(centre, float(distance.max()), rows)
    if len(rows) > leaf_rows and ball.radius > 0:
        first = own[distance.argmax()]
        second = own[np.linalg.norm(own - first, axis=1).argmax()]
        order = np.argsort(own @ (second - first), kind="stable")
        half = len(rows) // 2
        ball.parts = tuple(build_tree(points, rows[part], leaf_rows) for part in (order[:half], order[half:]))
    return ball


class TopK:
    """The best k (score, id) pairs of each query so far; ties go to the smaller id.

    ``least`` is the kth best score that each query is known to reach elsewhere.
    """

    def __init__(self, queries: int, k: int, kind: type, least: np.ndarray | None = None) -> None:
        self.k = k
        self.least = np.full(queries, -np.inf) if least is None else least
        self.scores = np.full((queries, 0), 0, kind)
        self.ids = np.full((queries, 0), 0, np.int64)
        self.valid = np.zeros((queries, 0), bool)

    def kth(self, queries: np.ndarray) -> np.ndarray:
        """The score that a new vector must reach; minus infinity while fewer than k are known."""
        if self.scores.shape[1] < self.k:
            return self.least[queries]
        own = np.where(self.valid[queries, -1], self.scores[queries, -1].astype(float), -np.inf)
        return np.maximum(own, self.least[queries])

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, valid: np.ndarray) -> None:
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, valid.shape)])
        valid = np.hstack([self.valid[queries], valid])
        order = np.lexsort((ids, -scores, ~valid), axis=-1)[:, : self.k]
        if (width := order.shape[1]) > self.scores.shape[1]:
            grow = ((0, 0), (0, width - self.scores.shape[1]))
            self.scores, self.ids, self.valid = (np.pad(x, grow) for x in (self.scores, self.ids, self.valid))
        for own, new in ((self.scores, scores), (self.ids, ids), (self.valid, valid)):
            own[queries, :width] = np.take_along_axis(new, order, axis=1)


def search_shard(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    least: np.ndarray | None = None,
) -> TopK:
    """The best k vectors of a shard for each query, leaving out vectors with the query's own id.

    A ball is entered by the queries whose upper bound on the inner product
    reaches their current kth score; of two balls, the one with the higher
    bounds comes first, so that the kth scores rise early.
    """
    lengths = np.linalg.norm(queries.astype(float), axis=1)
    largest = lengths.max() * np.linalg.norm(vectors.astype(float), axis=1).max()
    kind = np.float64 if largest < EXACT_DOUBLE else np.int64
    exact_queries, exact_vectors, points = queries.astype(kind), vectors.astype(kind), vectors.astype(float)
    slack = 1e-9 * (1 + largest)
    best = TopK(len(queries), k, kind, least)

    def bounds(ball: Ball, active: np.ndarray) -> np.ndarray:
        return queries[active] @ ball.centre + lengths[active] * ball.radius + slack

    def visit(ball: Ball, active: np.ndarray, reach: np.ndarray) -> None:
        active = active[reach >= best.kth(active)]
        if not len(active):
            return
        if ball.parts:
            reaches = [bounds(part, active) for part in ball.parts]
            for i in sorted((0, 1), key=lambda i: -reaches[i].sum()):
                visit(ball.parts[i], active, reaches[i])
            return
        for rows in np.array_split(ball.rows, -(-len(ball.rows) // LEAF_ROWS)):
            ids = vector_ids[rows]
            best.add(active, exact_queries[active] @ exact_vectors[rows].T, ids, query_ids[active, None] != ids)

    everyone = np.arange(len(queries))
    tree = build_tree(points, np.arange(len(vectors)))
    visit(tree, everyone, bounds(tree, everyone))
    return best


@dataclass
class Region:
    """The vectors around some centres: all within ``radii`` of their centre."""

    centres: np.ndarray
    radii: np.ndarray

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The number of the centre nearest to each point."""
        return (points @ self.centres.T - (self.centres**2).sum(axis=1) / 2).argmax(axis=1)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have with a vector around each centre."""
        reach = np.linalg.norm(queries, axis=1)[:, None] * (self.radii + np.linalg.norm(self.centres, axis=1) * 1e-9)
        found = queries @ self.centres.T + reach
        return found + 1e-9 * (1 + np.abs(found))


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    shard_rows: int = SHARD_ROWS,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """For each query its ``k`` vectors with the highest integer inner product: query_id, rank, ``key``, score.

    ``vector`` is an array of whole numbers in both inputs. Ties go to the
    smaller key, vectors with the query's own key are left out, and a query
    with fewer than ``k`` candidates returns them all. Rows with a null key, a
    null or empty vector or a null component take no part. Only vectors of
    equal length are compared.

    Space is divided around up to ``MOST_REGIONS`` vectors, drawn by a hash of their keys,
    and each region into shards of about ``shard_rows``. Each task holds one shard and one
    block of queries, so neither side must fit in memory, and a vector is copied
    only where more than ``query_block`` queries visit its shard.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    tables = ScratchTables(spark, "vector-search")

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
        whole = ~F.exists("vector", lambda x: x.isNull())
        return rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & whole).withColumn("width", F.size("vector"))

    held = usable(vectors)
    wanted = min(MOST_REGIONS, -(-held.count() // shard_rows) or 1)
    drawn: dict[int, list] = {}
    for row in held.orderBy(F.xxhash64("id"), "id").limit(wanted).collect():
        drawn.setdefault(row.width, []).append(row.vector)
    centres = {width: np.unique(np.array(rows, float), axis=0) for width, rows in drawn.items()}

    def around(width: int) -> np.ndarray:
        """The centres for vectors of a length; a rare length of which none was drawn has the origin."""
        return centres.get(width, np.zeros((1, width)))

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, rows in frame.groupby("width"):
                points, own = np.stack(rows["vector"]).astype(float), around(width)
                region = Region(own, np.zeros(len(own))).nearest(points)
                yield rows.assign(region=region, away=np.linalg.norm(points - own[region], axis=1))

    held = tables.store(held.mapInPandas(placed, "id long, vector array<long>, width int, region int, away double"), "placed")
    shard = ["width", "region", "part"]
    regions = held.groupBy("width", "region").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / shard_rows).alias("parts"))
    regions = tables.store(regions, "regions")
    radii = {(row.width, row.region): row.radius for row in regions.collect()}
    held = held.join(regions, ["width", "region"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def reached(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each region that a query must visit: the most promising one, or all that reach its ``least``."""
        for frame in frames:
            for width, rows in frame.groupby("width"):
                own = around(width)
                # A region without vectors is out of reach.
                space = Region(own, np.array([radii.get((width, i), -np.inf) for i in range(len(own))]))
                bounds = np.nan_to_num(space.bounds(np.stack(rows["vector"]).astype(float)), nan=-np.inf)
                least = rows["least"].to_numpy(float)
                best = np.arange(len(own)) == bounds.argmax(axis=1)[:, None]
                visits = np.where(np.isnan(least)[:, None], best, bounds >= least[:, None]) & (bounds > -np.inf)
                query, region = np.nonzero(visits)
                yield rows.iloc[query].assign(region=region)

    def search(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or own.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        best = search_shard(
            asked["id"].to_numpy(),
            np.stack(asked["vector"]),
            own["id"].to_numpy(),
            np.stack(own["vector"]),
            k,
            asked["least"].fillna(-np.inf).to_numpy(float),
        )
        found = best.valid.ravel()
        return pd.DataFrame(
            {
                "query_id": np.repeat(asked["id"].to_numpy(), best.ids.shape[1])[found],
                "id": best.ids.ravel()[found],
                "score": best.scores.ravel()[found].astype(np.int64),
            }
        )

    def visited(visits: DataFrame, name: str) -> DataFrame:
        """What the queries find in the shards that they visit."""
        visits = tables.store(visits.select("id", "vector", "least", *shard), f"{name}-visits")
        blocks = visits.groupBy(*shard).agg(F.ceil(F.count("*") / query_block).cast("int").alias("blocks"))
        blocks = tables.store(blocks, f"{name}-blocks")
        left = visits.join(blocks, shard).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        right = held.join(blocks, shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        task = [*shard, "block"]
        found = left.groupBy(*task).cogroup(right.select("id", "vector", *task).groupBy(*task))
        return tables.store(found.applyInPandas(search, "query_id long, id long, score long"), f"{name}-found")

    schema = "id long, vector array<long>, width int, least double, region int"
    asked = usable(queries)
    own_part = F.pmod(F.xxhash64("id"), F.col("parts"))
    first = asked.withColumn("least", F.lit(None).cast("double")).mapInPandas(reached, schema)
    first = visited(first.join(regions, ["width", "region"]).withColumn("part", own_part), "first")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    kth = first.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == k)

    asked = asked.join(kth.select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least")), "id", "left")
    # Without k candidates so far, every region is worth a visit.
    rest = asked.fillna({"least": -np.finfo(float).max}).select("id", "vector", "width", "least").mapInPandas(reached, schema)
    rest = rest.join(regions, ["width", "region"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    found = first.unionByName(visited(rest, "rest")).distinct()
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
