"""Exact vector search, fingerprints and licences on small tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerfleet.llm import fingerprints, license_scan, vector_search


def test_nearest_vectors_are_those_of_a_full_comparison(spark):
    chance = np.random.default_rng(5)
    vectors = chance.integers(-9, 9, (700, 6))
    vectors[100:160] = vectors[100]  # one vector many times: ties go to the smaller id
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(9001, None), (9002, []), (9003, [1, None, 2, 3, 4, 5]), (9004, [2**40, 3]), (None, [1] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    queries = table.filter("vec_id % 50 = 0 or vec_id > 9000")
    found = vector_search.exact_top_k(table, queries, 5, shard_rows=200, query_block=5).toPandas()
    assert set(found.query_id) == set(range(0, 700, 50))
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        own = own.sort_values("rank")
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()


def test_few_candidates_and_very_large_numbers(spark):
    table = spark.createDataFrame([(i, [2**30 + i, 2**30]) for i in range(3)], "vec_id long, vector array<long>")
    found = vector_search.exact_top_k(table, table.filter("vec_id = 0"), 5).collect()
    assert [(row.vec_id, row.score) for row in found] == [(2, 2**30 * (2**31 + 2)), (1, 2**30 * (2**31 + 1))]
    assert vector_search.exact_top_k(table, table.limit(0), 5).count() == 0


def test_clustered_vectors_leave_most_shards_unvisited(spark, monkeypatch):
    chance = np.random.default_rng(9)
    centres = chance.integers(-1000, 1000, (20, 8))
    vectors = centres[np.arange(2000) % 20] + chance.integers(-20, 20, (2000, 8))
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, vector array<long>")
    visits = {}
    store = vector_search.ScratchTables.store

    def counted(self, df, name):
        found = store(self, df, name)
        visits[name] = found.count()
        return found

    monkeypatch.setattr(vector_search.ScratchTables, "store", counted)
    found = vector_search.exact_top_k(table, table.filter("vec_id % 40 = 0"), 5, shard_rows=40).toPandas()
    assert visits["first-visits"] == 50
    assert visits["rest-visits"] < 50 * visits["regions"] / 3
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(2000), -scores)) if i != query][:5]
        assert own.sort_values("rank").vec_id.tolist() == best


def test_fingerprints_estimate_likeness_and_containment(spark):
    words = [f"word{i}" for i in range(4000)]
    pairs = [
        (" ".join(words), " ".join(words[1000:]), 0.75, 1.0),
        (" ".join(words[:1000]), " ".join(words), 0.25, 0.25),
        ("Same  text", "same text", 1.0, 1.0),
        ("one", "two", 0.0, 0.0),
        (None, " ", 1.0, 1.0),
        ("one", None, 0.0, 1.0),
    ]
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    found = spark.createDataFrame(pairs, "a string, b string, alike double, within double").select(
        "alike", "within", fingerprints.likeness(a, b).alias("likeness"), fingerprints.containment(b, a).alias("part"),
        (fingerprints.fingerprint(a) == fingerprints.fingerprint(b)).alias("equal"),
        F.size(fingerprints.merged(a, b)).alias("merged"), F.size(a).alias("size_a"),
    )
    for row in found.collect():
        assert abs(row.likeness - row.alike) < 0.05 and abs(row.part - row.within) < 0.05
        assert row.equal == (row.alike == 1.0) and row.merged >= row.size_a


def test_whole_licence_files_are_found_with_and_without_title(spark):
    def text(name):
        return (license_scan.LICENSE_TEXTS / f"{name}.txt").read_text(encoding="utf-8")

    mit, isc = (text(name).split("\n\n", 1)[1] for name in ("MIT", "ISC"))
    files = [
        ("MIT", f"MIT License\n\nCopyright (c) 2020 A. Writer\n\n{mit}"),
        ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2020 A. Writer\n\n{mit}"),
        ("MIT", mit),
        ("ISC", f"ISC License\n\nCopyright (c) 2020, A. Writer\n\n{isc}"),
        ("Apache-2.0", text("Apache-2.0").replace("[yyyy] [name of copyright owner]", "2020 A. Writer")),
        ("GPL-2.0", text("GPL-2.0").partition("How to Apply These Terms to Your New Programs\n\n  If you")[0].rpartition("\n\n")[0]),
        *((name, text(name)) for name in ("Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")),
        (None, mit + " And more."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)], "doc_id long, text string")
    found = license_scan.find_licenses(docs, license_scan.known_licenses(spark)).orderBy("doc_id").collect()
    assert [row.license_id for row in found] == [name for name, _ in files]


def test_licences_are_found_whatever_their_case_punctuation_and_spelling(spark):
    mit = (license_scan.LICENSE_TEXTS / "MIT.txt").read_text(encoding="utf-8")
    texts = [
        "Copyright (c) 2020 A. Writer\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence"),
        "First line.\nreleased under the MIT Licence\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.",
        mit + " But not on Sundays.", None, "", "...",
    ]
    docs = spark.createDataFrame([(i if i != 4 else None, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, digest string")
    found = {row.doc_id: row for row in license_scan.find_licenses(docs, license_scan.known_licenses(spark)).collect()}
    assert len(found) == len(texts)
    assert {i: row.license_id for i, row in found.items() if row.license_id} == {0: "MIT"}
    assert {i: row.notices for i, row in found.items() if row.notices} == {1: ["CC-BY-NC-4.0", "MIT"]}
