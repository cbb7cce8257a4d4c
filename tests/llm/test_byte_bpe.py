"""Byte-level BPE against the tiktoken library itself, and exact round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest

from ledgerfleet.llm import byte_bpe
from ledgerfleet.llm.token_counts import count_line_tokens

ODD_TEXTS = [
    None, "", " ", "\n\n", "it's  John's\t\tcar...", "été à Zürich 12345", "日本語のテキスト 🙂 x", "<|endoftext|> is text",
    "a" * 3000, "word " * 400, " " * 900 + "x",
]


@pytest.fixture(scope="module")
def rank_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def test_whole_texts_are_encoded_and_decoded_as_the_library_does(spark, rank_file):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id int, text string")
    found = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, rank_file), rank_file)
    rows = found.withColumn("n", byte_bpe.token_count("tokens")).collect()
    encoding = byte_bpe.load_encoding(Path(rank_file).read_bytes(), byte_bpe.SPLIT_PATTERN)
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        expected = encoding.encode_ordinary(row["text"] or "")
        assert np.frombuffer(row["tokens"], "<u4").tolist() == expected
        assert row["n"] == len(expected)
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_texts_cut_at_safe_places_have_the_ids_of_the_whole(rank_file):
    encoding = byte_bpe.load_encoding(Path(rank_file).read_bytes(), byte_bpe.SPLIT_PATTERN)
    chance = random.Random(3)
    for _ in range(300):
        text = "".join(chance.choice(["a", "B", "é", "7", "'s", "'", ".", " ", "  ", "\n", "\t", "\x1c"]) for _ in range(80))
        pieces = list(byte_bpe.split_safely(text, chance.randint(1, 20)))
        assert "".join(pieces) == text
        assert [i for piece in pieces for i in encoding.encode_ordinary(piece)] == encoding.encode_ordinary(text)


@pytest.mark.parametrize("after", ["", "x", "\n", "\nx", ", y"])
@pytest.mark.parametrize("space", [" ", "\t", " \n", "\u3000"])
def test_long_white_space_has_the_ids_of_the_whole(rank_file, space, after):
    encoding = byte_bpe.load_encoding(Path(rank_file).read_bytes(), byte_bpe.SPLIT_PATTERN)
    text = f"one{space * 70_000}{after} two{space * 3}"
    assert np.frombuffer(byte_bpe.encode_packed(encoding, text), "<u4").tolist() == encoding.encode_ordinary(text)


def test_white_space_longer_than_the_library_can_search(spark, rank_file):
    text = "a" + " " * 1_200_000 + "b" + "\n" * 1_100_000
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    found = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, rank_file), rank_file).first()
    assert bytes(found.decoded).decode() == text
    assert count_line_tokens(docs, rank_file).count() == 1_100_000


def test_line_counts_add_up_and_boundary_tokens_go_to_the_line_they_start_in(spark, rank_file):
    texts = [*ODD_TEXTS, "one\n\n two\nthree\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    lines = count_line_tokens(docs, rank_file).toPandas()
    encoding = byte_bpe.load_encoding(Path(rank_file).read_bytes(), byte_bpe.SPLIT_PATTERN)
    for i, text in enumerate(text or "" for text in texts):
        own = lines[lines.doc_id == i].sort_values("section")
        parts = text.splitlines(keepends=True) if "\n" in text else [text]
        assert [text[a:b] for a, b in zip(own.start, own.end, strict=True)] == parts
        starts, at = [], 0
        for token in encoding.encode_ordinary(text):
            starts.append(at)
            at += len(encoding.decode_single_token_bytes(token))
        ends = np.cumsum([len(part.encode()) for part in parts])
        expected = [sum(a <= start < b for start in starts) for a, b in zip([0, *ends], ends, strict=False)]
        assert own.n_tokens.tolist() == expected


def test_empty_tables_stay_empty(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id int, text string, tokens int")
    assert byte_bpe.encode_texts(docs.drop("tokens"), rank_file).count() == 0
    assert count_line_tokens(docs, rank_file).count() == 0
