"""The jobs of the corpus operators against plain Python, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from ledgerfleet.llm import byte_bpe, jobs

EXACT = "abcdefghij" * 25


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    chance = random.Random(12)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(chance.choices(words, k=70))
    found = [None, "", " ", "é" * 150, "日本 " * 80, EXACT, EXACT, "x" * 450, f"{passage} one", f"two {passage}", passage[:199]]
    found += [" ".join(chance.choices(words, k=chance.randint(1, 120))) for _ in range(40)]
    return {7 * i + 3: text for i, text in enumerate(found)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    chance = random.Random(2)
    documents = [(i, text, "en", 0) for i, text in texts.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, piece int").repartition(3).write.parquet(f"{root}/documents.parquet")
    pages = [(i, f"http://example.org/{i % 9}", text) for i, text in texts.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{root}/pages.parquet")
    vectors = [(i, [chance.uniform(-1, 1) for _ in range(8)], 0) for i in range(300)]
    vectors += [(i, vectors[50][1], 0) for i in range(300, 310)]  # ties
    vectors += [(350, None, 0), (400, [float("nan")] * 8, 0), (401, [None] * 8, 0), (450, [float("inf")] * 8, 0)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>, score int").write.parquet(f"{root}/embeddings.parquet")
    return root


def test_byte_tokens_have_the_digests_of_the_librarys_ids(spark, folder, texts):
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    encoding = byte_bpe.load_encoding(ranks, byte_bpe.SPLIT_PATTERN)
    found = {row.doc_id: row for row in jobs.byte_tokens(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        ids = encoding.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_archived_pages_name_the_last_page_with_their_payload(spark, folder, texts):
    payloads = {i: (text or "").encode() for i, text in texts.items()}
    last = {payload: i for i, payload in sorted(payloads.items())}
    found = {row.page_id: row for row in jobs.web_archive(spark, folder).collect()}
    assert found.keys() == payloads.keys()
    for i, payload in payloads.items():
        row = found[i]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if last[payload] == i else ("revisit", last[payload]))


def test_packed_pieces_have_the_checksums_of_their_ids(spark, folder, texts):
    tokenizer = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    found = jobs.packed_sequences(spark, folder).toPandas()
    assert len(found) == len(texts)  # none is longer than a sequence
    for row in found.itertuples():
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.piece, row.start, row.length) == (0, 0, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    # Each task may leave its last sequences partly filled.
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 4096) + 3


def test_nearest_vectors_are_ranked_in_steps(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    whole = {
        row.vec_id: np.floor(256 * np.array(row.embedding)).astype(int)
        for row in rows
        if row.embedding and all(x is not None and np.isfinite(x) for x in row.embedding)
    }
    found: dict[int, list] = {}
    for row in sorted(jobs.nearest_vectors(spark, folder).collect(), key=lambda row: row["rank"]):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    queries = [i for i in whole if i % 50 == 0]
    assert found.keys() == set(queries) and len(queries) == 7
    for query in queries:
        scores = sorted((-int(whole[query] @ vector), i) for i, vector in whole.items() if i != query)
        assert found[query] == [(i, -score) for score, i in scores[:5]]


def test_repeated_strings_are_cut_from_every_document(spark, folder, texts):
    data = {i: (text or "").encode() for i, text in texts.items()}
    windows = Counter(text[at : at + 200] for text in data.values() for at in range(len(text) - 199))
    found = {row.doc_id: row for row in jobs.documents_without_repeats(spark, folder).collect()}
    assert found.keys() == data.keys()
    removed = 0
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 199):
            if windows[text[at : at + 200]] > 1:
                gone[at : at + 200] = True
        kept = bytes(byte for byte, out in zip(text, gone, strict=False) if not out)
        spans = int((gone[1:] < gone[:-1]).sum())
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), int(gone.sum()), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
        removed += row.n_removed
    assert removed > 1500


def test_languages_are_learned_from_three_quarters_of_the_documents(spark, small_dir):
    found = jobs.document_languages(spark, small_dir).toPandas()
    assert found.doc_id.is_unique and found.score.between(0, 1).all()
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in found.doc_id]).all()
    labels = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang").toPandas()
    held_out = found[found.held_out].merge(labels.dropna(), on="doc_id")
    assert len(held_out) > 20 and (held_out.lang == held_out.lang_pred).mean() > 0.95
