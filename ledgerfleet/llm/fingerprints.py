"""Document fingerprints: the hashes of word shingles that fall below a fixed fraction of the hash range.

Every document keeps the same part of the hash range, however long it is, so
fingerprints can be merged by union and tell how much of a short text a very
long one contains. Plain column expressions, nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_FRACTION = 0.25
LOWEST_HASH, HASHES = -(2**63), 2**64


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of ``words`` lower-case words, or one for a shorter text; null and blank texts have none."""
    parts = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")

    def hashes(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(own) - (words - 1), F.lit(1)))
        return F.when(F.size(own) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(own, i, words)))).otherwise(
            F.array().cast("array<long>")
        )

    # Bound as a lambda's argument, the words are split once, not once for each shingle.
    return F.transform(F.array(parts), hashes)[0]


def sketch(text: Column, fraction: float = KEPT_FRACTION, words: int = SHINGLE_WORDS) -> Column:
    """The sorted distinct shingle hashes below ``fraction`` of the hash range.

    A text of which none falls that low is represented by its smallest hash,
    so short texts can still be told apart. Equal texts have equal sketches;
    null and blank texts have an empty one.
    """
    bound = F.lit(LOWEST_HASH + int(HASHES * fraction))

    def kept(hashes: Column) -> Column:
        low = F.filter(hashes, lambda h: h < bound)
        smallest = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
        return F.when(F.size(low) > 0, F.sort_array(F.array_distinct(low))).otherwise(smallest)

    return F.transform(F.array(shingle_hashes(text, words)), kept)[0]


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: its hashes, eight bytes each, in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sketched texts, 0 to 1; two empty sketches are alike."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too, 0 to 1; an empty sketch is contained in all."""
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together."""
    return F.sort_array(F.array_union(a, b))
