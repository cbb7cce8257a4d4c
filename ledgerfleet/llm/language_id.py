"""Language identification by the nearest centroid of TF-IDF letter n-grams.

Each language has several centroids, found by clustering all of its labelled texts,
so that news, lists and chatter in one language need not look alike. How near a
text must come to count as known is learned from all of them too, by length: short
texts are farther from every centroid than long ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfleet.llm.hashing import blocks
from ledgerfleet.llm.workers import few_rows, release_memory, ship_package, text_bytes

UNKNOWN = "und"
NGRAM_BYTES = 3
# So many that n-grams of other scripts seldom share a slot with known ones.
SLOTS = 16384
CENTROIDS = 4
# Clustering starts from centroids of about this many texts of each language, and
# then goes over all labelled texts so many times.
STARTING_TEXTS = 500
ROUNDS = 2
# Vectors are added up in whole units, so that sums do not depend on the order.
UNITS = 2**16
# A centroid with a smaller share of its language's texts is dropped: it stands for wrong labels.
LEAST_CENTROID_SHARE = 0.03
# A text is rejected when its cosine is at most this share of what all but a few
# labelled texts of its length had with centroids learned without them.
LOWEST_SHARE = 0.4
WRONG_LABELS = 0.015
# Length classes with fewer labelled texts take the limit of the next shorter class.
LEAST_TEXTS = 50
# Class i holds texts of 2^i to 2^(i+1) - 1 n-grams, the last one longer texts too.
LENGTH_CLASSES = 16
ROWS_AT_ONCE = 32
# Texts are put into lower case so many at a time.
TEXTS_AT_ONCE = 500


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids (one row each), the language of each, and the weight of each n-gram slot.

    ``limits`` holds for each length class the cosine that a text must exceed to be in a known language.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    limits: np.ndarray


NOTHING_KNOWN = LanguageModel(
    [], np.zeros((0, SLOTS), np.float32), np.ones(SLOTS, np.float32), np.zeros(LENGTH_CLASSES)
)


def _ngram_slots(data: np.ndarray) -> np.ndarray:
    """The slot of the n-gram that starts at each byte; ASCII digits and signs count as spaces."""
    letter = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    data = np.where(letter, data, np.uint8(ord(" ")))
    grams = max(0, len(data) - NGRAM_BYTES + 1)
    codes = np.zeros(grams, np.uint32)
    for i in range(NGRAM_BYTES):
        codes = (codes << np.uint32(8)) | data[i : i + grams]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed lower-case n-grams, a row for each text, in blocks of rows.

    A text shorter than an n-gram has none.
    """
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        release_memory()
        data, offsets = text_bytes(pc.utf8_lower(texts.slice(start, TEXTS_AT_ONCE)))
        for first, last in blocks(offsets):
            own = offsets[first : last + 1] - offsets[first]
            slots = _ngram_slots(data[offsets[first] : offsets[last]])
            for row in range(0, last - first, ROWS_AT_ONCE):
                spans = zip(own[row : min(row + ROWS_AT_ONCE, last - first)], own[row + 1 :], strict=False)
                counts = [np.bincount(slots[a : max(a, b - NGRAM_BYTES + 1)], minlength=SLOTS) for a, b in spans]
                yield np.stack(counts).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * weights)


def cluster(vectors: np.ndarray, most: int = CENTROIDS, rounds: int = 10) -> np.ndarray:
    """Up to ``most`` unit centroids of unit vectors by k-means on the sphere, started far apart."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(most, len(vectors)):
        farthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)]))
    return centroids


def _length_classes(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts.sum(axis=1).clip(1)).astype(int).clip(max=LENGTH_CLASSES - 1)


def _pack(counts: np.ndarray) -> bytes:
    """The slots that a text fills, then how often it does."""
    slots = np.flatnonzero(counts)
    return np.concatenate([slots, counts[slots].clip(max=65535)]).astype("<u2").tobytes()


def _unpack(packed: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(packed), SLOTS), np.float32)
    for row, value in zip(counts, packed, strict=True):
        slots, times = np.frombuffer(value, "<u2").reshape(2, -1)
        row[slots] = times
    return counts


def _added_up(labelled: DataFrame, height: int, add: Callable[..., None]) -> np.ndarray:
    """What ``add`` adds to ``height`` rows of SLOTS + 1 whole numbers, over all texts.

    ``labelled`` holds language, half and text; ``add`` gets the rows, and the languages, halves
    and n-gram counts of some texts. Each task passes on its sums alone.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((height, SLOTS + 1))
        for batch in batches:
            names, halves = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            start = 0
            for counts in ngram_counts(batch.column(2)):
                own = slice(start, start + len(counts))
                add(sums, names[own], halves[own], counts)
                start += len(counts)
        filled = np.flatnonzero(sums.any(axis=1))
        packed = [sums[i].astype("<i8").tobytes() for i in filled]
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(packed, pa.binary())], ["row", "sums"])

    def total(table: pa.Table) -> pa.Table:
        added = sum(np.frombuffer(value.as_py(), "<i8") for value in table["sums"])
        return pa.table({"row": table["row"][:1], "sums": pa.array([added.tobytes()], pa.binary())})

    schema = "row long, sums binary"
    found = np.zeros((height, SLOTS + 1))
    for row in labelled.select("language", "half", "text").mapInArrow(partial, schema).groupBy("row").applyInArrow(total, schema).collect():
        found[row["row"]] = np.frombuffer(row["sums"], "<i8")
    return found


def _weights(labelled: DataFrame) -> np.ndarray:
    """The weight of each slot: the fewer of all texts fill it, the more it tells."""

    def holding(sums: np.ndarray, names: np.ndarray, halves: np.ndarray, counts: np.ndarray) -> None:
        sums[0, :SLOTS] += (counts > 0).sum(axis=0)
        sums[0, SLOTS] += len(counts)

    found = _added_up(labelled, 1, holding)[0]
    return np.log((1 + found[SLOTS]) / (1 + found[:SLOTS])).astype(np.float32) + 1


def _sums_by_centroid(labelled: DataFrame, languages: np.ndarray, centroids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """By half and centroid, the sum of all vectors nearest to it among those of their language, and their number."""

    def nearest(sums: np.ndarray, names: np.ndarray, halves: np.ndarray, counts: np.ndarray) -> None:
        vectors = _vectors(counts, weights)
        likeness = np.where(names[:, None] == languages, vectors @ centroids.T, -2)
        rows = likeness.argmax(axis=1) + halves * len(languages)
        units = np.rint(vectors * UNITS)
        for row in np.unique(rows):
            sums[row, :SLOTS] += units[rows == row].sum(axis=0, dtype=float)
            sums[row, SLOTS] += (rows == row).sum()

    return _added_up(labelled, 2 * len(languages), nearest).reshape(2, len(languages), SLOTS + 1)


def _lowest_cosines(labelled: DataFrame, models: list[LanguageModel]) -> pd.DataFrame:
    """length, lowest, texts: by length class, the cosine that all but ``WRONG_LABELS`` of the labelled texts reach.

    ``labelled`` holds text and half; a text is judged by the model of its half.
    The starts of long texts stand for short ones, which labelled texts may lack.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            for half, model in enumerate(models):
                texts = batch.column(0).filter(pc.equal(batch.column(1), half))
                sizes = pc.utf8_length(texts)
                for size in [2**i for i in range(2, LENGTH_CLASSES)]:
                    starts = pc.utf8_slice_codeunits(texts.filter(pc.greater(sizes, size // 2)), 0, size)
                    for counts in ngram_counts(starts):
                        cosines = (_vectors(counts, model.weights) @ model.centroids.T).max(axis=1)
                        some = counts.any(axis=1) & (cosines > 0)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(_length_classes(counts)[some]), pa.array(cosines[some].astype(float))],
                            ["length", "cosine"],
                        )

    judged = labelled.select("text", "half").mapInArrow(judge, "length long, cosine double")
    # Few different values, however many texts there are.
    values = judged.groupBy("length", F.round("cosine", 4).alias("cosine")).agg(F.count("*").alias("n"))
    return values.groupBy("length").agg(F.percentile("cosine", WRONG_LABELS, F.col("n")).alias("lowest"), F.sum("n").alias("texts")).toPandas()


def fit_languages(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    starting_texts: int = STARTING_TEXTS,
) -> LanguageModel:
    """Learn weights, centroids and limits from all labelled texts.

    Clustering starts from about ``starting_texts`` texts of each language, drawn by a hash
    of ``key`` and text; every centroid then is the mean of all texts nearest to it.
    Rows without text or language are left out. Without any labelled row the
    model knows no language and identifies every text as ``und``. For the limits,
    each half of the texts is judged by the means of the other half.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.select(F.col(language).alias("language"), F.col(text).alias("text"), F.col(key).alias("key"))
    usable = usable.filter("language is not null and text is not null")
    sizes = {row["language"]: row["count"] for row in usable.groupBy("language").count().collect()}
    if not sizes:
        return NOTHING_KNOWN

    parts = 1_000_000
    share = F.create_map(
        *(F.lit(x) for name, n in sizes.items() for x in (name, min(parts, -(-parts * starting_texts // n))))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [_pack(row) for block in ngram_counts(batch.column(1)) for row in block]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["language", "counts"])

    place = F.pmod(F.xxhash64("key", "text"), F.lit(parts))
    halved = usable.select("language", (place % 2).alias("half"), "text")
    drawn = (
        usable.filter(place < share[F.col("language")])
        .select("language", "text")
        .mapInArrow(count, "language string, counts binary")
        .toPandas()
        .sort_values(["language", "counts"])
    )
    if drawn.empty:
        return NOTHING_KNOWN
    weights = _weights(halved)
    starts = {name: cluster(_vectors(_unpack(own.to_numpy(object)), weights)) for name, own in drawn.groupby("language")["counts"]}
    languages = np.array([name for name, found in starts.items() for _ in found], object)
    centroids = np.vstack(list(starts.values())).astype(np.float32)
    for _ in range(ROUNDS):
        sums = _sums_by_centroid(halved, languages, centroids, weights)
        centroids = _unit(sums.sum(axis=0)[:, :SLOTS]).astype(np.float32)

    texts = sums[:, :, SLOTS].sum(axis=0)
    own_texts = np.array([texts[languages == name].sum() for name in languages])
    kept = (texts > 0) & (texts >= LEAST_CENTROID_SHARE * own_texts)
    model = LanguageModel(languages[kept].tolist(), centroids[kept], weights, np.zeros(LENGTH_CLASSES))
    halves = sums[:, kept]
    if any(set(languages[kept][half[:, SLOTS] > 0]) != set(languages) for half in halves):
        return model
    others = [replace(model, centroids=_unit(half[:, :SLOTS]).astype(np.float32)) for half in halves[::-1]]
    found = _lowest_cosines(halved, others).query("texts >= @LEAST_TEXTS").set_index("length")["lowest"]
    return replace(model, limits=LOWEST_SHARE * found.reindex(range(LENGTH_CLASSES)).ffill().fillna(0).to_numpy())


def has_letter(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike(r"\p{L}")


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    predicted: str = "lang_pred",
    score: str = "score",
    rejected: str = "rejected",
) -> DataFrame:
    """``docs`` with the language of the nearest centroid, its cosine (0 to 1), and whether the text is rejected.

    Only the text decides. Texts that are null or hold no letter are ``und``
    with score 0 and are rejected, as are texts that come no nearer to any
    centroid than the model's limit for their length; those keep their nearest
    language.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<language string, score double, known boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        best, names = [np.zeros((3, 0))], np.array([*model.languages, UNKNOWN])
        for counts in ngram_counts(texts) if model.languages else ():
            likeness = _vectors(counts, model.weights) @ model.centroids.T
            scores = likeness.max(axis=1).clip(0, 1)
            best.append(np.stack([likeness.argmax(axis=1), scores, scores > model.limits[_length_classes(counts)]]))
        if not model.languages:
            best.append(np.repeat([[-1.0], [0.0], [0.0]], len(texts), axis=1))
        places, scores, known = np.hstack(best)
        return pa.StructArray.from_arrays(
            [pa.array(names[places.astype(int)].tolist(), pa.string()), pa.array(scores), pa.array(known.astype(bool))],
            ["language", "score", "known"],
        )

    found, readable = F.col("_nearest"), F.col("_readable")
    return (
        docs.withColumns({"_nearest": nearest.asNondeterministic()(F.col(text)), "_readable": has_letter(text)})
        .withColumns(
            {
                predicted: F.when(readable, found["language"]).otherwise(UNKNOWN),
                score: F.when(readable, found["score"]).otherwise(0.0),
                rejected: ~readable | ~found["known"],
            }
        )
        .drop("_nearest", "_readable")
    )
