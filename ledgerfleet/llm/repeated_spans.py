"""Remove long passages that occur more than once, exactly, without sorting every suffix of the corpus.

Every window of the length sought is represented by one of its substrings, its
anchor, chosen by content alone, so equal windows have equal anchors at equal
places. Like the samples of a difference cover, the anchors are a small part of
all positions and bound memory: their suffixes are sorted first, a bucket at a
time, and only windows whose anchors recur in different surroundings are sorted
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfleet.llm.hashing import BLOCK_BYTES, SpanHashes, blocks, mix
from ledgerfleet.llm.workers import ship_package, text_bytes

REPEATED_BYTES = 200
DOCUMENTS_PER_GROUP = 512
GROUPS_PER_BUCKET = 4

# A window's anchor is the substring with the smallest hash, the first of equal
# ones: the hash's upper bits and the position's lower ones make up one number.
POSITION_BITS = 24

ANSWERS = "group long, closed binary, tested binary, repeated binary"
DISTINCT = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Runs:
    """Neighbouring windows with one anchor: first and last start, and hashes of the anchor and of all their bytes."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray
    hashes: SpanHashes
    base: int

    def window_hashes(self, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The starts (in the group's bytes) and hashes of all windows in the chosen runs."""
        sizes = self.last[chosen] - self.first[chosen] + 1
        ends = np.cumsum(sizes)
        starts = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[chosen] - ends + sizes, sizes)
        return starts + self.base, self.hashes.of(starts, starts + length)


def _sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    onward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], onward[width - 1 : width - 1 + count])


def _parts(offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of bytes to look at together: where each starts, and the offsets of its texts.

    A very long text comes in parts that overlap by a window less one byte, so each window is in one part.
    """
    for first, last in blocks(offsets):
        start, end = int(offsets[first]), int(offsets[last])
        if end - start <= BLOCK_BYTES:
            yield start, offsets[first : last + 1] - start
        else:
            for own in range(start, max(start + 1, end - length + 1), BLOCK_BYTES):
                yield own, np.array([0, min(end, own + BLOCK_BYTES + length - 1) - own])


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[Runs]:
    """The runs of all windows of ``length`` bytes that lie within one text."""
    width = length // 2 + 1
    anchor_bytes = length - width + 1
    for base, own in _parts(offsets, length):
        size = int(own[-1])
        if size < length:
            continue
        hashes = SpanHashes(data[base : base + size])
        anchors = hashes.of_length(anchor_bytes)
        ranked = (anchors >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(
            len(anchors), dtype=np.uint64
        )
        place = (_sliding_smallest(ranked, width) & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        starts_text = np.zeros(size + 1, bool)
        starts_text[own] = True
        inside = np.zeros(size + 1, np.int32)
        held = np.diff(own) >= length
        inside[own[:-1][held]] += 1
        inside[own[1:][held] - length + 1] -= 1
        inside = np.cumsum(inside)[: len(place)] > 0
        new = inside & (starts_text[: len(place)] | np.diff(place, prepend=-1).astype(bool))
        first = np.flatnonzero(new)
        if not len(first):
            continue
        # A run lasts until the next one starts or its text has no more windows.
        following = np.append(first[1:], len(place))
        text_end = own[np.searchsorted(own, first, side="right")]
        last = np.minimum(following - 1, text_end - length)
        yield Runs(first, last, anchors[place[first]], hashes.of(first, last + length) ^ DISTINCT, hashes, base)


def _pack(values: np.ndarray) -> bytes:
    return values.astype("<u8").tobytes()


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(value or b"" for value in column.to_pylist()), "<u8")


def _dealt(group: int, buckets: int, deal: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Rows (bucket, group, packed columns), each entry in the bucket that its ``deal`` value names."""
    bucket = (deal % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    columns = [column[order] for column in columns]
    names, starts = np.unique(bucket[order], return_index=True)
    for name, a, b in zip(names.tolist(), starts, np.append(starts[1:], len(order)), strict=True):
        yield name, group, *(_pack(column[a:b]) for column in columns)


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _sources(table: pa.Table, column: str) -> np.ndarray:
    """The group that sent each entry of a packed column."""
    sizes = [len(value) // 8 for value in table[column].to_pylist()]
    return np.repeat(table["group"].to_numpy(), sizes)


def _answers(groups: np.ndarray, **chosen: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """One row of answers for each group: by column, the values whose mask is set."""
    order = np.argsort(groups, kind="stable")
    names, starts = np.unique(groups[order], return_index=True)
    rows = []
    for name, own in zip(names.tolist(), np.split(order, starts[1:]), strict=True):
        packed = {column: _pack(values[own][mask[own]]) for column, (values, mask) in chosen.items()}
        if any(packed.values()):
            rows.append((name, *(packed.get(column) for column in ("closed", "tested", "repeated"))))
    return _table(rows, ["group", "closed", "tested", "repeated"], [pa.int64(), *[pa.binary()] * 3])


def _settle_runs(table: pa.Table) -> pa.Table:
    """Sort a bucket of anchors; tell each group which of its runs recur as a whole, and which to test by window.

    Runs to test have an anchor with different surroundings. Of runs that are
    equal as a whole, the first group's stands for all.
    """
    groups = _sources(table, "anchors")
    anchors, wholes, times = (_unpack(table[name]) for name in ("anchors", "wholes", "times"))
    order = np.lexsort((groups, wholes, anchors))
    groups, anchors, wholes, times = groups[order], anchors[order], wholes[order], times[order].astype(np.int64)
    new_anchor = np.append(True, anchors[1:] != anchors[:-1])
    new_whole = new_anchor | np.append(True, wholes[1:] != wholes[:-1])
    whole = np.cumsum(new_whole) - 1
    closed = np.bincount(whole, times)[whole] > 1
    anchor = np.cumsum(new_anchor) - 1
    mixed = np.bincount(anchor, new_whole)[anchor] > 1
    return _answers(groups, closed=(wholes, closed), tested=(wholes, mixed & new_whole))


def _settle_windows(table: pa.Table) -> pa.Table:
    """Sort a bucket of window hashes; tell each group which of its windows occur more than once."""
    groups, windows, times = _sources(table, "windows"), _unpack(table["windows"]), _unpack(table["times"])
    order = np.argsort(windows, kind="stable")
    groups, windows, times = groups[order], windows[order], times[order].astype(np.int64)
    same = np.cumsum(np.append(True, windows[1:] != windows[:-1])) - 1
    return _answers(groups, repeated=(windows, np.bincount(same, times)[same] > 1))


def _covered(data: np.ndarray, offsets: np.ndarray, length: int, answers: pa.Table) -> np.ndarray:
    """Which bytes belong to a repeated window."""
    closed, tested, repeated = (np.sort(_unpack(answers[name])) for name in ("closed", "tested", "repeated"))
    change = np.zeros(len(data) + 1, np.int64)
    for runs in find_runs(data, offsets, length) if len(closed) or len(repeated) else ():
        whole = _among(runs.whole, closed)
        change += np.bincount(runs.first[whole] + runs.base, minlength=len(change))
        change -= np.bincount(runs.last[whole] + runs.base + length, minlength=len(change))
        starts, hashes = runs.window_hashes(np.flatnonzero(~whole & _among(runs.whole, tested)), length)
        found = starts[_among(hashes, repeated)]
        change += np.bincount(found, minlength=len(change))
        change -= np.bincount(found + length, minlength=len(change))
    return np.cumsum(change)[:-1] > 0


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.searchsorted(ordered, values).clip(max=len(ordered) - 1)] == values


def remove_repeated_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = REPEATED_BYTES
) -> DataFrame:
    """``key``, n_bytes, spans and kept for each text, without the bytes that repeated strings cover.

    A byte goes when any string of ``length`` bytes over it also starts anywhere
    else in the corpus, the same text and overlaps included; all of its copies
    go. Strings never cross texts and are judged on the input. ``spans`` lists
    the removed stretches (start, length, in bytes of UTF-8) and ``kept`` holds
    the remaining bytes in a row, which may end inside a character. A null text
    is an empty one; keys may be null or repeated.

    Texts are dealt into groups once. Groups send packed hashes, each once, to
    buckets that find the repeated ones, so a passage in a third of all texts
    costs a bucket one entry a group.
    """
    ship_package(docs.sparkSession)
    groups = -(-docs.count() // DOCUMENTS_PER_GROUP) or 1
    buckets = -(-groups // GROUPS_PER_BUCKET)
    key_type = docs.schema[key].dataType.simpleString()
    group = F.pmod(F.xxhash64(key, text), F.lit(groups)).alias("group")
    texts = docs.select(group, F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def send_runs(table: pa.Table) -> pa.Table:
        found = list(find_runs(*text_bytes(table["text"].combine_chunks()), length))
        rows = []
        if found:
            anchors, wholes = (np.concatenate([getattr(runs, name) for runs in found]) for name in ("anchor", "whole"))
            _, first, times = np.unique(wholes, return_index=True, return_counts=True)
            sent = anchors[first], wholes[first], times.astype(np.uint64)
            rows = list(_dealt(table["group"][0].as_py(), buckets, sent[0], *sent))
        names = ["bucket", "group", "anchors", "wholes", "times"]
        return _table(rows, names, [pa.int64(), pa.int64(), *[pa.binary()] * 3])

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        tested, sent = np.sort(_unpack(answers["tested"])), []
        if len(tested) and table.num_rows:
            seen = np.zeros(len(tested), bool)
            for runs in find_runs(*text_bytes(table["text"].combine_chunks()), length):
                chosen = np.flatnonzero(_among(runs.whole, tested))
                places, first = np.unique(np.searchsorted(tested, runs.whole[chosen]), return_index=True)
                sent.append(runs.window_hashes(chosen[first[~seen[places]]], length)[1])
                seen[places] = True
        rows = []
        if sent:
            windows, times = np.unique(np.concatenate(sent), return_counts=True)
            rows = list(_dealt(table["group"][0].as_py(), buckets, mix(windows), windows, times.astype(np.uint64)))
        return _table(rows, ["bucket", "group", "windows", "times"], [pa.int64(), pa.int64(), *[pa.binary()] * 2])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"].combine_chunks())
        covered = _covered(data, offsets, length, answers) if table.num_rows else np.zeros(0, bool)
        sizes, spans, kept = [], [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = covered[a:b]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
            sizes.append(int(b - a))
            spans.append([{"start": int(x), "length": int(y - x)} for x, y in edges])
            kept.append(data[a:b][~own].tobytes())
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        return pa.table(
            [table["key"], pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
            names=[key, "n_bytes", "spans", "kept"],
        )

    by_group = texts.groupBy("group")
    runs = by_group.applyInArrow(
        send_runs, "bucket long, group long, anchors binary, wholes binary, times binary"
    )
    settled = runs.groupBy("bucket").applyInArrow(_settle_runs, ANSWERS)
    windows = by_group.cogroup(settled.groupBy("group")).applyInArrow(
        send_windows, "bucket long, group long, windows binary, times binary"
    )
    answers = settled.unionByName(windows.groupBy("bucket").applyInArrow(_settle_windows, ANSWERS))
    return by_group.cogroup(answers.groupBy("group")).applyInArrow(
        cut, f"`{key}` {key_type}, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"
    )
