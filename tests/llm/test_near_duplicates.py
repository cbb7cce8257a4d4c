"""Near duplicates against a comparison of all pairs, on groups of copies and texts that share a passage."""

from __future__ import annotations

import random
import re
import subprocess
import sys
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerfleet.llm.components import components
from ledgerfleet.llm.hashing import shingle_sets
from ledgerfleet.llm.near_duplicates import estimated_similarity, hyperminhash, near_duplicates
from ledgerfleet.llm.workers import ScratchTables, likely_among


def shingles(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def smallest_reachable(keys, links) -> dict:
    group = {key: key for key in keys}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    chance = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    base, passage = chance.choices(words, k=90), chance.choices(words, k=40)
    found = [None, "", " \n", "one", "ONE", "É a b", "é a b", "a b c d e", "a  b\tc d E", "a b c d e f"]
    for _ in range(150):  # copies with edits of varied extent: some are linked only through others
        copy = list(base)
        for _ in range(chance.randint(0, 7)):
            copy[chance.randrange(len(copy))] = chance.choice(words)
        found.append(" ".join(copy))
    found += [" ".join(passage + chance.choices(words, k=chance.randint(5, 40))) for _ in range(80)]
    return dict(enumerate(found))


def test_components_are_those_of_all_similar_pairs(spark, texts):
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, sketch string")
    found = {row.doc_id: row for row in near_duplicates(docs).collect()}
    sets = {i: shingles(text) for i, text in texts.items()}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(sets, links)
    assert {i: row.component_id for i, row in found.items()} == expected
    assert all(row.n_shingles == len(sets[i]) and row.kept == (expected[i] == i) for i, row in found.items())


def test_rows_without_a_key_are_kept_and_equal_keys_are_one_document(spark):
    rows = [(None, "a b"), (3, "a b"), (5, "c"), (5, "a b"), (7, "c")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.component_id) for row in found if row.doc_id != 5} == {(None, None), (3, 3), (7, 5)}
    assert [row.kept for row in found if row.doc_id is None] == [True]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingles_of_many_texts_take_little_memory():
    data = np.frombuffer(b"some words " * 400_000, np.uint8)
    tracemalloc.start()
    try:
        assert sum(map(len, shingle_sets(data, np.arange(0, len(data) + 1, 11_000), 5))) == 2 * 400
        assert tracemalloc.get_traced_memory()[1] < 32 * 2**20
    finally:
        tracemalloc.stop()


FREED_MEMORY = """
from pathlib import Path
import pyarrow as pa
import pyarrow.compute as pc
from ledgerfleet.llm.workers import few_rows

def resident():
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 2**20

texts = pa.array(["Some words " * 200] * 500)
list(few_rows([pa.record_batch([texts], ["text"])]))
before = resident()
lower = [pc.utf8_lower(texts) for _ in range(100)]
del lower
next(few_rows([pa.record_batch([texts], ["text"])]))
print(resident() - before)
"""


@pytest.mark.skipif(not sys.platform.startswith("linux"), reason="reads the process's memory from /proc")
def test_memory_of_earlier_texts_is_returned():
    grown = subprocess.run([sys.executable, "-c", FREED_MEMORY], capture_output=True, text=True, check=True)
    assert float(grown.stdout) < 30


@pytest.mark.parametrize("size", [8, 100, 5000])
@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.75, 1.0])
def test_sketches_estimate_the_similarity(size, similarity):
    chance = np.random.default_rng(2)
    off = []
    for _ in range(60):
        shared = round(2 * size * similarity / (1 + similarity))
        values = chance.integers(0, 2**64, 2 * size - shared, dtype=np.uint64, endpoint=False)
        a, b = np.sort(values[:size]), np.sort(values[size - shared :])
        off.append(estimated_similarity(hyperminhash(a), hyperminhash(b)) - shared / len(values))
    assert abs(np.mean(off)) < 0.04
    assert min(off) > -0.2


def test_components_follow_long_chains_and_hubs(spark):
    chance = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(300, 250), (250, 350), (7, 7)]
    links = [pair if chance.random() < 0.5 else pair[::-1] for pair in links]
    found = {row.id: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable({i for pair in links for i in pair}, links)


def test_long_chains_of_ascending_ids_take_few_rounds(spark, monkeypatch):
    rounds = []
    store = ScratchTables.store

    def counted(self, df, name):
        rounds.extend([name] * name.startswith("merged-"))
        return store(self, df, name)

    monkeypatch.setattr(ScratchTables, "store", counted)
    chain = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    found = components(chain)
    assert found.count() == 1001 and found.filter("component <> 0").isEmpty()
    assert len(rounds) <= 12


@pytest.mark.parametrize("wanted, most_words", [(0, 64), (100, 64), (20_000, 2**14)])
def test_filters_are_as_small_as_their_numbers_allow(spark, wanted, most_words):
    rows = spark.range(100_000)
    found = likely_among(rows, "id", rows.filter(F.col("id") < wanted))
    plan = found._jdf.queryExecution().analyzed().toString()
    assert min(int(end) for end in re.findall(r"Range \(0, (\d+)", plan)) <= most_words
    assert found.filter(F.col("id") < wanted).count() == wanted
    assert found.count() <= wanted + 0.05 * 100_000
