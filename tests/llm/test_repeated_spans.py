"""Removal of repeated passages against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ledgerfleet.llm import hashing, repeated_spans


def expected(texts: dict, length: int) -> dict:
    data = {key: (text or "").encode() for key, text in texts.items()}
    counts = Counter(own[i : i + length] for own in data.values() for i in range(len(own) - length + 1))
    found = {}
    for key, own in data.items():
        covered = np.zeros(len(own), bool)
        for i in range(len(own) - length + 1):
            if counts[own[i : i + length]] > 1:
                covered[i : i + length] = True
        found[key] = len(own), int(covered.sum()), bytes(np.frombuffer(own, np.uint8)[~covered])
    return found


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    chance = random.Random(1)

    def noise(n: int) -> str:
        return "".join(chance.choices("abcdé ", k=n))

    passages = [noise(chance.randint(150, 700)) for _ in range(5)]
    mixed = ["".join(chance.choice([noise(chance.randint(0, 300)), chance.choice(passages)]) for _ in range(5)) for _ in range(40)]
    odd = [None, "", "a" * 201, "ab" * 300, mixed[3], mixed[3], "x" * 199, "z" * 200, mixed[5][7:], mixed[6][:-3]]
    return dict(enumerate(mixed + odd))


@pytest.mark.parametrize("length", [200, 20])
def test_every_byte_of_a_repeated_string_goes_and_no_other(spark, texts, length, monkeypatch):
    monkeypatch.setattr(repeated_spans, "DOCUMENTS_PER_GROUP", 5)
    docs = spark.createDataFrame([(i, text, 0) for i, text in texts.items()], "doc_id long, text string, group int")
    rows = repeated_spans.remove_repeated_spans(docs, length=length).collect()
    found = {row.doc_id: (row.n_bytes, sum(s.length for s in row.spans), bytes(row.kept)) for row in rows}
    assert found == expected(texts, length)


def test_null_and_equal_keys_are_cut_like_others(spark):
    text = "".join(random.Random(2).choices("abcdef", k=250))
    docs = spark.createDataFrame([(None, text), (None, text), (1, "new " + text), (1, "short")], "doc_id long, text string")
    kept = sorted(bytes(row.kept) for row in repeated_spans.remove_repeated_spans(docs).collect())
    assert kept == [b"", b"", b"new ", b"short"]
    assert repeated_spans.remove_repeated_spans(docs.limit(0)).count() == 0


def test_very_long_texts_are_read_in_parts_that_hold_each_window_once(monkeypatch):
    data = np.random.default_rng(3).integers(97, 100, 5000).astype(np.uint8)
    offsets = np.array([0, 120, 120, 4600, 5000])
    for module in (hashing, repeated_spans):
        monkeypatch.setattr(module, "BLOCK_BYTES", 700)
    starts = []
    for runs in repeated_spans.find_runs(data, offsets, 50):
        own, hashes = runs.window_hashes(np.arange(len(runs.first)), 50)
        assert (hashes == hashing.SpanHashes(data).of(own, own + 50)).all()
        starts += own.tolist()
    windows = [i for a, b in zip(offsets[:-1], offsets[1:], strict=True) for i in range(a, b - 49)]
    assert sorted(starts) == windows
