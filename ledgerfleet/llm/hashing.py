"""Hashes of byte spans and word shingles for many texts at a time, as NumPy array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are hashed together up to this many bytes; a longer text goes alone.
# Hashing takes about 40 bytes of memory for each of them.
BLOCK_BYTES = 1 << 19
BASE = 6364136223846793005
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.uint64(0x9E3779B97F4A7C15)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse modulo 2**64, from 0 to n."""
    if len(_powers[0]) <= n:
        size = max(n, BLOCK_BYTES) + 1
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            _powers[i] = np.full(size, base, np.uint64)
            _powers[i][0] = 1
            np.multiply.accumulate(_powers[i], out=_powers[i])
    return _powers[0], _powers[1]


class SpanHashes:
    """64-bit hashes of any spans of ``data``, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        self.powers, self.inverse = _base_powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def of_length(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position that has as many."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts to be hashed together, given their n + 1 offsets."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        yield first, last
        first = last


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Words are the stretches between ASCII white space, A to Z in lower case. A
    text with fewer words gives one hash of them all, one without words none.
    """
    for first, last in blocks(offsets):
        yield from _block_sets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], words)


def _block_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    data = np.where((data >= ord("A")) & (data <= ord("Z")), data + np.uint8(32), data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    # Texts touch in ``data``: a word also starts and ends where its text does.
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edges[:-1] if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) & ~edges[1:] if len(data) else inside
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    own = SpanHashes(data).of(starts, ends)

    first_words = np.searchsorted(starts, offsets)
    counts = np.diff(first_words)
    folded, shorter = own.copy(), {}
    for n in range(1, words):
        shorter[n] = folded
        folded = mix(folded * _FOLD + np.concatenate([own[n:], np.zeros(min(n, len(own)), np.uint64)]))
    for first, count in zip(first_words.tolist(), counts.tolist(), strict=False):
        if count >= words:
            yield np.unique(folded[first : first + count - words + 1])
        else:
            yield shorter[count][first : first + 1] if count else folded[:0]
