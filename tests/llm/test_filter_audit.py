"""The audit of filter orders against filters that are really run one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from ledgerfleet.llm import jobs


def failures(docs: list[tuple]) -> list[set[str]]:
    found = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((other or "") == text and other_id < doc_id for other_id, other, _ in docs),
        }
        found.append({name for name, failed in tests.items() if failed})
    return found


def run_filters(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    failed, rows, totals = failures(docs), {}, Counter()
    for part in {lang or "" for *_, lang in docs}:
        members = [i for i, doc in enumerate(docs) if (doc[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failed[i]}
                redundant = sum(name in failed[i] for i in members if i not in left)
                left -= gone
                good, toxic = (sum(labels.get(docs[i][0], (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                unique = sum(failed[i] == {name} for i in members)
                rows[part, "".join(order), step] = (len(left), len(gone), redundant, unique, good, toxic)
                totals[part, name] += len(gone)
    return {key: (*row, totals[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_every_order_equals_filters_run_in_turn(spark, tmp_path):
    chance = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "É é", "A#", "a\x1fb", "AB " + "x " * 300]
    for _ in range(60):
        some = chance.choices(words[: chance.choice([40, 400])], k=chance.choice([150, 199, 200, 201, 260]))
        texts.append(" ".join(some) + chance.choice(["", "", " 5%", " " + "Q" * 40]))
    docs = [(i, chance.choice(texts), chance.choice(["en", "de", "", None])) for i in range(200)]
    docs += [(i, texts[20], "en") for i in range(200, 300)]  # one text holds a third of the rows
    labels = {i: (chance.choice([0, 1, None]), chance.choice([0, 1])) for i in range(0, 330, 2)}
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, part int").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    found = jobs.filter_orders(spark, str(tmp_path))
    assert found.columns[:3] == ["part", "filter_order", "step"]
    assert {tuple(row[:3]): tuple(row[3:]) for row in found.collect()} == run_filters(docs, labels)


def test_repeated_and_null_ids_and_empty_tables(spark, tmp_path):
    schemas = {"documents": "doc_id long, text string, lang string", "labels": "doc_id long, quality int, toxic int"}
    rows = {
        # Equal texts: the null ids come before the rest, and both pass.
        "documents": [(None, "a", "x"), (None, "a", "x"), (3, "a", "x"), (5, "b", "x"), (5, "b", "x"), (6, "b", "y")],
        "labels": [(5, 1, 0), (5, 0, 1), (None, 1, 1)],
    }
    for name, schema in schemas.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{tmp_path}/rows/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/{name}.parquet")
    found = {row.part: row for row in jobs.filter_orders(spark, f"{tmp_path}/rows").filter("filter_order = 'EABCD' and step = 1").collect()}
    assert (found["x"].kept, found["x"].removed, found["y"].removed) == (4, 1, 1)
    first = jobs.filter_orders(spark, f"{tmp_path}/rows").filter("part = 'x' and filter_order = 'ABCDE' and step = 1").first()
    assert (first.removed, first.good_lost, first.toxic_lost) == (5, 2, 2)
    assert jobs.filter_orders(spark, f"{tmp_path}/none").count() == 0
