"""The exact similarity join against a comparison of all pairs, and the bounds of its tree."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ledgerfleet.llm import jaccard_join
from ledgerfleet.llm.components import links_between_components
from ledgerfleet.llm.jaccard_join import (
    build_tree,
    count_vector,
    near_points,
    rarest,
    search_block,
    similar_documents,
    slot_frequencies,
)
from ledgerfleet.llm.hashing import shingle_sets
from ledgerfleet.llm.workers import text_bytes
from tests.llm.test_near_duplicates import shingles, smallest_reachable


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    chance = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    base, passage = chance.choices(words, k=120), chance.choices(words, k=60)
    found = [None, "", " \n", "one", "ONE", "É a b", "é a b", "a b c d e", "a  b\tc d E", "a b c d e f"]
    for _ in range(150):  # copies with edits of varied extent: some are linked only through others
        copy = list(base)
        for _ in range(chance.randint(0, 6)):
            copy[chance.randrange(len(copy))] = chance.choice(words)
        found.append(" ".join(copy[chance.randint(0, 9) :]))
    found += [" ".join(passage + chance.choices(words, k=chance.randint(2, 60))) for _ in range(100)]
    found += [" ".join(chance.choices(["a", "b"], k=40)) for _ in range(30)]  # few different shingles
    chance.shuffle(found)
    return dict(enumerate(found))


def expected_groups(texts, percent) -> dict[int, int]:
    sets = {i: shingles(text) for i, text in texts.items()}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return smallest_reachable(sets, links)


@pytest.mark.parametrize("percent", [80, 55])
def test_groups_are_those_of_all_similar_pairs(spark, texts, percent):
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, component string")
    found = {row.doc_id: row for row in similar_documents(docs, percent=percent).collect()}
    assert {i: row.component_id for i, row in found.items()} == expected_groups(texts, percent)
    assert all(row.n_shingles == len(shingles(texts[i])) for i, row in found.items())


def test_null_and_repeated_keys_and_no_documents(spark):
    rows = [(None, "a b"), (3, "a b"), (5, "c"), (5, "a b"), (7, "c")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.component_id) for row in found if row.doc_id != 5} == {(None, None), (3, 3), (7, 5)}
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_one_of_their_rarest_shingles():
    chance = np.random.default_rng(4)
    common = np.unique(chance.integers(0, 2**63, 50, dtype=np.uint64))
    frequencies = chance.integers(0, 5, 1024).astype(np.float16)
    for size in [1, 2, 4, 5, 9, 30, 101]:
        for _ in range(50):
            a = np.unique(np.concatenate([chance.choice(common, min(size, 20)), chance.integers(0, 2**63, size, dtype=np.uint64)]))
            b = np.unique(np.concatenate([a[chance.random(len(a)) < 0.9], chance.integers(0, 2**63, size // 9, dtype=np.uint64)]))
            if len(b) and 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                keys = [rarest(s, len(s) + 80 * len(s) // -100 + 1, frequencies) for s in (a, b)]
                assert len(np.intersect1d(*keys))


def test_a_shared_passage_is_not_among_the_rarest_shingles(spark):
    chance = random.Random(2)
    passage = " ".join(f"p{i}" for i in range(30))
    docs = [(i, f"{passage} " + " ".join(str(chance.random()) for _ in range(60))) for i in range(200)]
    frequencies = slot_frequencies(spark.createDataFrame(docs, "id long, text string").repartition(3), 5)
    sets = list(shingle_sets(*text_bytes(pa.array([text for _, text in docs])), 5))
    shared = set.intersection(*(set(s.tolist()) for s in sets))
    assert len(shared) == 26
    assert not any(shared & set(rarest(s, 20, frequencies).tolist()) for s in sets)


def test_tree_finds_every_pair_that_the_minima_allow():
    chance = np.random.default_rng(8)
    sets = [np.unique(chance.integers(0, 150, chance.integers(1, 120), dtype=np.uint64)) for _ in range(200)]
    sizes = np.array([len(s) for s in sets])
    points = np.stack([count_vector(s, 16) for s in sets])
    tree = build_tree(points[:150], sizes[:150], np.arange(150))
    found = {
        (int(q), int(row))
        for queries, rows in near_points(tree, points[:150], sizes[:150], points[150:], sizes[150:], 80)
        for q, row in zip(queries, rows, strict=True)
    }
    shared = np.minimum(points[150:, None], points[:150]).sum(axis=2)
    allowed = 180 * shared >= 80 * (sizes[150:, None] + sizes[:150])
    assert found == {(int(q), int(row)) for q, row in np.argwhere(allowed)}


def test_one_stray_in_a_large_group_copies_no_other_member(spark, monkeypatch, tmp_path):
    """Ten blocks of members and one stray: each member's text is read once, the stray's once a block."""
    members = [(0, i, 0, 100) for i in range(1001)] + [(0, 5000, 5000, 100)]
    details = [(i, f"t{i}") for _, i, *_ in members]
    seen = f"{tmp_path}/seen"

    def search(strays: pd.DataFrame, others: pd.DataFrame) -> list[tuple[int, int]]:
        with open(seen, "a") as file:
            file.write("".join(f"{i}\n" for i in others["id"]))
        return [(a, others["id"].min()) for a in strays["id"]]

    found = links_between_components(
        spark.createDataFrame(members, "group long, id long, component long, size long"),
        spark.createDataFrame(details, "id long, text string"),
        spark.createDataFrame(details, "id long, text string"),
        80,
        lambda strays, others: (strays["id"] > 0, others["id"] >= 0),
        search,
        block_rows=100,
    ).collect()
    with open(seen) as file:
        read = sorted(int(line) for line in file)
    assert read == sorted(i for _, i, *_ in members if i)
    assert {row.a for row in found} == {5000} and 5 <= len(found) <= 11


def test_blocks_report_one_link_a_component():
    text = " ".join(map(str, range(100)))
    others = pd.DataFrame({"id": [1, 2, 3], "component": [1, 1, 3], "text": [text, text, text]})
    strays = pd.DataFrame({"id": [9], "component": [9], "text": [text]})
    links = search_block(strays, others, jaccard_join.SIMILAR_PERCENT, 5)
    assert len(links) == 2 and {a for a, _ in links} == {9}
