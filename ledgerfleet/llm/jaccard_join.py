"""Exact similarity join on word shingles by an R-tree over count vectors.

A document's shingles are hashed into groups, and the number in each group is a
coordinate of its point. Two documents share at most the sum of the smaller
coordinates, and a document and a box of an R-tree at most the sum of the minima
with the box's upper corner. Whatever these bounds leave is compared in full.

Documents meet only where they can be similar: sets that reach the limit share
one of their rarest shingles, as only so many may be missing from the other. A
passage that many documents share so brings nobody together. How well rare
shingles are told from frequent ones changes the work, not the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfleet.llm.components import components, links_between_components
from ledgerfleet.llm.hashing import shingle_sets
from ledgerfleet.llm.workers import ScratchTables, likely_among, ship_package, text_bytes, without_rows

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

# Coordinates of the points that travel with each document.
POINT_GROUPS = 128
# In a task, points have about one coordinate for so many shingles.
SHINGLES_A_GROUP = 4
LEAF_ROWS = 16

# Shingles are counted in so many slots, whatever the size of the corpus.
SLOTS = 1 << 22
SLOTS_A_ROW = 1 << 13


def slot_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often each slot's shingles occur in the texts (id, text), in standard deviations from the mean.

    Every task counts its documents' shingles into the slots and passes on the
    counts, which are added up slot by slot. A shingle that many documents share
    lifts its slot above the others, in which the rare ones even out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for hashes in shingle_sets(*text_bytes(batch.column(1)), words):
                np.add.at(counts, (hashes % np.uint64(SLOTS)).astype(np.intp), 1)
        if counts.any():
            # A slot that is full in one task is among the most frequent in any case.
            rows = np.minimum(counts, 2**16 - 1).astype("<u2").reshape(-1, SLOTS_A_ROW)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, "<u2").astype("<f4")
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    found = np.zeros((SLOTS // SLOTS_A_ROW, SLOTS_A_ROW), "<f4")
    for part, counts in docs.select("id", "text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        found[part] = np.frombuffer(counts, "<f4")
    found -= found.mean()
    return np.minimum(found.ravel() / max(float(found.std()), 1e-9), 6e4).astype(np.float16)


def rarest(hashes: np.ndarray, count: int, frequencies: np.ndarray) -> np.ndarray:
    """The first ``count`` hashes of a sorted set in an order that all sets share: by their slot's frequency, then by value."""
    often = frequencies[(hashes % np.uint64(len(frequencies))).astype(np.intp)]
    return hashes[np.argsort(often.astype(np.float32), kind="stable")[:count]]


def count_vector(hashes: np.ndarray, groups: int) -> np.ndarray:
    """How many hashes of a set fall into each group."""
    return np.bincount((hashes % np.uint64(groups)).astype(np.intp), minlength=groups)


def reaches(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of so many hashes together, of which ``shared`` are in both, have a similarity of ``percent``."""
    return (100 + percent) * shared >= percent * sizes


@dataclass
class Box:
    """Points of a part of the tree: their highest coordinates, the smallest set and, in a leaf, their rows."""

    highest: np.ndarray
    fewest: int
    rows: np.ndarray
    parts: tuple[Box, ...] = ()


def build_tree(points: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> Box:
    """Split at the median of the widest coordinate, down to ``LEAF_ROWS`` points."""
    own = points[rows]
    box = Box(own.max(axis=0), int(sizes[rows].min()), rows)
    if len(rows) > LEAF_ROWS:
        order = rows[np.argsort(own[:, np.ptp(own, axis=0).argmax()], kind="stable")]
        half = len(rows) // 2
        box.parts = tuple(build_tree(points, sizes, part) for part in (order[:half], order[half:]))
    return box


def near_points(
    tree: Box, points: np.ndarray, sizes: np.ndarray, queries: np.ndarray, query_sizes: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of (query, row) whose summed coordinate minima allow a similarity of ``percent``; no other pair reaches it."""
    waiting = [(tree, np.arange(len(queries)))]
    while waiting:
        box, active = waiting.pop()
        most = np.minimum(queries[active], box.highest).sum(axis=1)
        active = active[reaches(most, query_sizes[active] + box.fewest, percent)]
        if not len(active):
            continue
        if box.parts:
            waiting += [(part, active) for part in box.parts]
            continue
        for row in box.rows:
            shared = np.minimum(queries[active], points[row]).sum(axis=1)
            found = active[reaches(shared, query_sizes[active] + sizes[row], percent)]
            yield found, np.full(len(found), row)


def _points(packed: pa.Array | pd.Series) -> np.ndarray:
    values = packed.to_pylist() if isinstance(packed, pa.Array) else packed
    return np.frombuffer(b"".join(values), "<u4").reshape(-1, POINT_GROUPS).astype(np.int32)


def screen_block(strays: pd.DataFrame, others: pd.DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strays and others (component, point) may be linked to one of the other side."""
    points, queries = _points(others["point"]), _points(strays["point"])
    sizes, asking_sizes = points.sum(axis=1), queries.sum(axis=1)
    own, other = strays["component"].to_numpy(), others["component"].to_numpy()
    near = np.zeros(len(strays), bool), np.zeros(len(others), bool)
    tree = build_tree(points, sizes, np.arange(len(points)))
    for found, rows in near_points(tree, points, sizes, queries, asking_sizes, percent):
        apart = own[found] != other[rows]
        near[0][found[apart]] = True
        near[1][rows[apart]] = True
    return near


def search_block(strays: pd.DataFrame, others: pd.DataFrame, percent: int, words: int) -> list[tuple[int, int]]:
    """Links between documents of different components (id, component, text); of those to one component, one is enough."""
    asking, held = (list(shingle_sets(*text_bytes(pa.array(df["text"], pa.large_string())), words)) for df in (strays, others))
    sizes, asking_sizes = (np.array([len(hashes) for hashes in sets]) for sets in (held, asking))
    groups = int(np.clip(np.median(sizes) // SHINGLES_A_GROUP, 16, 1024))
    points, queries = (np.stack([count_vector(hashes, groups) for hashes in sets]).astype(np.int32) for sets in (held, asking))
    tree = build_tree(points, sizes, np.arange(len(held)))
    ids, other_ids = strays["id"].to_numpy(), others["id"].to_numpy()
    own, other = strays["component"].to_numpy(), others["component"].to_numpy()
    links: dict[tuple[int, int], tuple[int, int]] = {}
    for found, rows in near_points(tree, points, sizes, queries, asking_sizes, percent):
        for i, row in zip(found.tolist(), rows.tolist(), strict=True):
            if own[i] != other[row] and (ids[i], other[row]) not in links:
                shared = len(np.intersect1d(asking[i], held[row], assume_unique=True))
                if reaches(shared, asking_sizes[i] + sizes[row], percent):
                    links[ids[i], other[row]] = (ids[i], other_ids[row])
    return list(links.values())


def similar_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = SIMILAR_PERCENT,
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``key``, n_shingles and component_id for each document.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more; no link is missed. component_id is
    the smallest whole-number key that links lead to. A document with fewer words
    has one shingle of them all; without words (null, empty or blank text) it has
    none and is linked with nothing. Rows with a null key are linked with nothing;
    rows with equal keys are versions of one document, linked as one.

    Documents with equal sets are first reduced to one. Of a set of n, the
    rarest n - ceil(n * percent / 100) + 1 shingles are its keys. All that share a
    key are compared with the smallest id that has it; where this leaves members
    of a key in different components, these are searched by the R-tree.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tables = ScratchTables(spark, "similar-documents")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    frequencies = slot_frequencies(rows, words)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for hashes in shingle_sets(*text_bytes(batch.column(1)), words):
                size = len(hashes)
                first = rarest(hashes, size + percent * size // -100 + 1, frequencies) if size else hashes
                values = (
                    size,
                    hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if size else None,
                    count_vector(hashes, POINT_GROUPS).astype("<u4").tobytes(),
                    first.view(np.int64),
                )
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["id", "n_shingles", "content", "point", "keys"])

    described = tables.store(
        rows.mapInArrow(describe, "id long, n_shingles long, content binary, point binary, keys array<long>"), "sets"
    )
    usable = described.filter("id is not null and content is not null")
    copies = usable.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    copies = tables.store(copies.drop("copies"), "equal-sets")
    reduced = tables.store(described.select("id", "n_shingles", "content").join(copies, "content", "left"), "first-copies")
    single = without_rows(usable, reduced.filter("first <> id").select("id", "content"))

    keys = single.select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    shared = tables.store(shared.select("key", "first"), "shared-keys")
    # Keys with one smallest id mostly have the same members: they are one group.
    held = likely_among(keys, "key", shared.select("key"))
    members = held.join(shared, "key").select(F.col("first").alias("group"), "id").distinct()
    members = tables.store(members, "members")
    compared = tables.store(members.select("id").distinct(), "compared-ids")
    points = likely_among(single.select("id", F.col("n_shingles").alias("size"), "point"), "id", compared)
    points = tables.store(points.join(compared, "id"), "points")

    stars = members.filter("group < id").toDF("a", "b")
    stars = tables.store(_near_pairs(stars, points, percent), "star-pairs")
    links = tables.store(_similar_pairs(stars, rows, percent, words), "star-links")
    joined = components(links)
    placed = (
        members.join(joined, "id", "left")
        .join(points.select("id", "size"), "id")
        .select("group", "id", F.coalesce("component", "id").alias("component"), "size")
    )

    def screen(strays: pd.DataFrame, others: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return screen_block(strays, others, percent)

    def search(strays: pd.DataFrame, others: pd.DataFrame) -> list[tuple[int, int]]:
        return search_block(strays, others, percent, words)

    more = links_between_components(placed, points.select("id", "point"), rows, percent, screen, search)
    if not more.isEmpty():
        joined = components(links.unionByName(more))
    first = F.when(F.col("id").isNotNull(), F.coalesce("first", "id")).alias("first")
    return (
        reduced.select("id", "n_shingles", first)
        .join(joined.toDF("first", "component"), "first", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )


def _near_pairs(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose points allow a link."""

    @F.arrow_udf("long")
    def most_shared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.minimum(_points(a), _points(b)).sum(axis=1, dtype=np.int64))

    return (
        pairs.join(points.toDF("a", "size_a", "point_a"), "a")
        .join(points.toDF("b", "size_b", "point_b"), "b")
        .filter((100 + percent) * most_shared("point_a", "point_b") >= percent * (F.col("size_a") + F.col("size_b")))
        .select("a", "b")
    )


def _similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are linked, as their full sets tell."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_sets(*text_bytes(batch.column(i)), words) for i in (2, 3))
            linked = [
                bool(reaches(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b), percent))
                for a, b in zip(*sets, strict=True)
            ]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    sides = (likely_among(texts, "id", pairs.select(side)).toDF(side, f"text_{side}") for side in ("a", "b"))
    return (
        pairs.join(next(sides), "a")
        .join(next(sides), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )
