"""Groups of documents with nearly the same words, found by HyperMinHash sketches.

A sketch keeps, for each of 256 parts of the hash range, the smallest shingle
hash in two bytes: its leading zeros and the ten bits after them. Documents
that share a band of registers are compared by their sketches, and those that
may be similar by their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfleet.llm.components import components, links_between_components
from ledgerfleet.llm.hashing import mix, shingle_sets
from ledgerfleet.llm.workers import few_rows, likely_among, ship_package, stored, text_bytes, without_rows

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

REGISTERS = 256
MANTISSA_BITS = 10
REST_BITS = 56
# 51 bands of 5 registers: two sets with similarity 0.75 share none with a
# chance of one in a million.
BAND_REGISTERS = 5
BANDS = REGISTERS // BAND_REGISTERS
# Estimates from 256 registers stray from the similarity by 0.03 (one standard
# deviation); pairs estimated at 0.2 below the limit or more are compared in full.
ESTIMATE_MARGIN = 0.2

_random = np.random.default_rng(11)
# The order in which an empty register looks for a filled one to copy.
_BORROWING = np.argsort(_random.random((REGISTERS, REGISTERS)), axis=1).astype(np.uint16)
_BAND_FACTORS = _random.integers(1, 2**63, (BANDS, BAND_REGISTERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hyperminhash(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty sorted set of 64-bit hashes.

    Registers without a hash copy a filled one, each in its own fixed order,
    so that small sets fill all registers and equal sets fill them alike.
    """
    parts = (hashes >> np.uint64(REST_BITS)).astype(np.intp)
    first = np.flatnonzero(np.diff(parts, prepend=-1))
    filled = parts[first]
    fraction, exponent = np.frexp((hashes[first] & np.uint64(2**REST_BITS - 1)).astype(float) + 1)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    registers = np.zeros(REGISTERS, np.uint16)
    registers[filled] = ((REST_BITS + 1 - exponent).astype(np.uint16) << MANTISSA_BITS) | mantissa
    if len(filled) < REGISTERS:
        empty = np.ones(REGISTERS, bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        registers[empty] = registers[filled[_BORROWING[np.ix_(empty, filled)].argmin(axis=1)]]
    return registers


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each sketch; sketches with equal registers in a band share its key."""
    bands = sketches[:, : BANDS * BAND_REGISTERS].reshape(len(sketches), BANDS, BAND_REGISTERS).astype(np.uint64)
    return mix(((bands + np.uint64(1)) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64))


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the sketched sets, corrected for registers that are equal by chance.

    Registers of unrelated sets are equal when their leading zeros are, and
    then once in 1024 cases. ``a`` and ``b`` are sketches along the last axis.
    """
    equal = (a == b).mean(axis=-1)
    same_zeros = ((a >> MANTISSA_BITS) == (b >> MANTISSA_BITS)).mean(axis=-1)
    chance = same_zeros / 2**MANTISSA_BITS
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def _sketches(packed: pa.Array | pd.Series) -> np.ndarray:
    values = packed.to_pylist() if isinstance(packed, pa.Array) else packed
    return np.frombuffer(b"".join(values), "<u2").reshape(len(values), REGISTERS)


def sketch_documents(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """id, n_shingles, content (a digest of the shingle set) and sketch for each (id, text).

    Texts without words have no shingles and a null content and sketch.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sizes, contents, sketches = [], [], []
            for hashes in shingle_sets(*text_bytes(batch.column(1)), words):
                sizes.append(len(hashes))
                contents.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                sketches.append(hyperminhash(hashes).astype("<u2").tobytes() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(contents, pa.binary()),
                    pa.array(sketches, pa.binary()),
                ],
                ["id", "n_shingles", "content", "sketch"],
            )

    return docs.select("id", "text").mapInArrow(
        sketch, "id long, n_shingles long, content binary, sketch binary"
    )


def banded(sketched: DataFrame) -> DataFrame:
    """band, id: a row for each band of each sketch."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bands = band_keys(_sketches(batch.column(1))).view(np.int64).ravel()
                rows = np.repeat(np.arange(batch.num_rows), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(bands), batch.column(0).take(pa.array(rows))], ["band", "id"])

    return sketched.select("id", "sketch").mapInArrow(keys, "band long, id long")


def similar_sketches(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sketches estimate a similarity of ``least`` or more."""

    @F.arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(estimated_similarity(_sketches(a), _sketches(b)))

    return (
        pairs.join(sketches.toDF("b", "sketch_b"), "b")
        .join(sketches.toDF("a", "sketch_a"), "a")
        .filter(estimate("sketch_a", "sketch_b") >= least)
        .select("a", "b")
    )


def similar_texts(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets have a Jaccard similarity of ``percent`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sets = (shingle_sets(*text_bytes(batch.column(i)), words) for i in (2, 3))
            linked = []
            for a, b in zip(*sets, strict=True):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    sides = (likely_among(texts, "id", pairs.select(side)).toDF(side, f"text_{side}") for side in ("a", "b"))
    return (
        pairs.join(next(sides), "a")
        .join(next(sides), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )


def _overlaps(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many hashes of ``own`` each of the other sorted sets holds."""
    ends = np.cumsum([len(other) for other in others])
    values = np.concatenate(others)
    found = own[np.searchsorted(own, values).clip(max=len(own) - 1)] == values
    return np.diff(np.append(0, np.cumsum(found)[ends - 1]))


def screen_block(strays: pd.DataFrame, others: pd.DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Which strays and others (component, sketch) share a band with one of the other side and may be ``least`` similar."""
    asking, held = _sketches(strays["sketch"]), _sketches(others["sketch"])
    asking_keys, keys = band_keys(asking), band_keys(held)
    own, other = strays["component"].to_numpy(), others["component"].to_numpy()
    near = np.zeros(len(strays), bool), np.zeros(len(others), bool)
    for i in range(len(strays)):
        rows = np.flatnonzero((keys == asking_keys[i]).any(axis=1) & (other != own[i]))
        rows = rows[estimated_similarity(asking[i], held[rows]) >= least]
        near[0][i] = len(rows) > 0
        near[1][rows] = True
    return near


def search_block(strays: pd.DataFrame, others: pd.DataFrame, percent: int, words: int) -> list[tuple[int, int]]:
    """Links between documents of different components (id, component, text), one of a stray's links to each component."""
    asking, held = (list(shingle_sets(*text_bytes(pa.array(df["text"], pa.large_string())), words)) for df in (strays, others))
    sizes, ids, other = np.array([len(hashes) for hashes in held]), others["id"].to_numpy(), others["component"].to_numpy()
    found = []
    for i, component, own in zip(strays["id"], strays["component"], asking, strict=True):
        rows = np.flatnonzero((other != component) & (100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own))))
        if len(rows):
            shared = _overlaps(own, [held[row] for row in rows])
            linked = rows[100 * shared >= percent * (len(own) + sizes[rows] - shared)]
            _, first = np.unique(other[linked], return_index=True)
            found += [(i, j) for j in ids[linked[first]]]
    return found


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = SIMILAR_PERCENT,
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``key``, n_shingles, component_id and kept for each document.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more. component_id is the smallest
    whole-number key that links lead to; the document that has it is kept. A
    document with fewer words has one shingle of them all; without words (null,
    empty or blank text) it has none and is linked with nothing. Rows with a
    null key are kept and linked with nothing; rows with equal keys are versions
    of one document, linked as one.

    Documents with equal sets are first reduced to one. A band's members are
    compared with its smallest member; where that leaves members of a band in
    different components, those outside the largest one are searched against all,
    so a link between members that are unlike the smallest one is found too.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = stored(sketch_documents(rows, words), "sketches")
    usable = sketched.filter("id is not null and content is not null")
    copies = usable.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("size")).filter("size > 1")
    copies = stored(copies.drop("size"), "equal-sets")
    placed = stored(sketched.select("id", "n_shingles", "content").join(copies, "content", "left"), "first-copies")
    single = without_rows(usable, placed.filter("first <> id").select("id", "content"))
    single = stored(single.select("id", "n_shingles", "sketch"), "different-sets")
    placed = placed.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("first", "id")).alias("first"))

    bands = banded(single)
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    shared = stored(shared.select("band", "first"), "shared-bands")
    # Bands with one smallest id mostly have the same members: they are one group.
    members = likely_among(bands, "band", shared.select("band")).join(shared, "band")
    members = stored(members.select(F.col("first").alias("group"), "id").distinct(), "band-members")
    in_bands = stored(members.select("id").distinct(), "compared-ids")
    compared = likely_among(single.select("id", F.col("n_shingles").alias("size"), "sketch"), "id", in_bands)
    compared = stored(compared.join(in_bands, "id"), "compared")

    least = percent / 100 - ESTIMATE_MARGIN
    stars = members.filter("group < id").toDF("a", "b")
    stars = stored(similar_sketches(stars, compared.select("id", "sketch"), least), "star-pairs")
    links = stored(similar_texts(stars, rows, percent, words), "star-links")
    joined = components(links)
    grouped = (
        members.join(joined, "id", "left")
        .join(compared.select("id", "size"), "id")
        .select("group", "id", F.coalesce("component", "id").alias("component"), "size")
    )

    def screen(strays: pd.DataFrame, others: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return screen_block(strays, others, least)

    def search(strays: pd.DataFrame, others: pd.DataFrame) -> list[tuple[int, int]]:
        return search_block(strays, others, percent, words)

    more = links_between_components(grouped, compared.select("id", "sketch"), rows, percent, screen, search)
    if not more.isEmpty():
        joined = components(links.unionByName(more))
    return (
        placed.join(joined.toDF("first", "component"), "first", "left")
        .select("id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
        .withColumnRenamed("id", key)
    )
