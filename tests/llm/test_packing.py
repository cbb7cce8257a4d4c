"""Sequence packing: every token once, in place, by the tokenizer's own ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tokenizers

from ledgerfleet.llm import packing
from ledgerfleet.llm.packing import END_OF_DOCUMENT, OpenSequences, encode_words, pack_documents

TEXTS = [
    None, "", "  \n ", "Then, the End. THE end... isn't it?", "Été à l'école, ÉTÉ. Straße", "日本 12,5 a.b,c", "x" * 300,
    "İstanbul ΣΟΦΟΣ σοφός", "été 가 ²½ a\x1cb c", "<|endoftext|> <|ENDOFTEXT|>.", "<|ENDOFTEXT|>", "H\u0331 T\u0308 W\u030a Y\u030a J\u030c", "long text. " * 2500,
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def test_word_by_word_ids_are_those_of_the_whole_text(tokenizer_file):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    chance = random.Random(5)
    parts = ["a", "The", "é", "É", ".", ",", "..", "'s", "'", "7", " ", "\n", "\t", "ß", "ı", "ª"]
    texts = TEXTS + ["".join(chance.choice(parts) for _ in range(60)) for _ in range(500)]
    with open(tokenizer_file, encoding="utf-8") as file:
        found = encode_words(file.read(), texts)
    for text, packed in zip(texts, found, strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("ending", ["", ".", ",", "...", ",.", "***", "'", "!?"])
def test_ids_do_not_depend_on_what_was_read_before(tokenizer_file, ending):
    """Words are met alone first, then with closing marks; capitals whose lower case ends in an accent included."""
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    words = ["BELEDİYESİ", "SERİ", "İ", "J̌", "ÉTÉ", "Straße", "ΣΟΦΟΣ", "ŉ", "ǰ", "क़", "The"]
    texts = [" ".join(words), " ".join(word + ending for word in words), *(word + ending for word in words)]
    with open(tokenizer_file, encoding="utf-8") as file:
        found = encode_words(file.read(), texts)
    for text, packed in zip(texts, found, strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_that_come_again_are_encoded_once(tokenizer_file, monkeypatch):
    """A full cache lets go only of words that came once."""
    learned, learn = [], packing._learn
    monkeypatch.setattr(packing, "_learn", lambda words, *rest: (learned.extend(words), learn(words, *rest)))
    monkeypatch.setattr(packing, "CACHED_WORDS", 40)
    monkeypatch.setattr(packing, "TEXTS_AT_ONCE", 1)
    packing._word_cache.cache_clear()
    rare = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) + "qx" for i in range(300)]
    with open(tokenizer_file, encoding="utf-8") as file:
        list(encode_words(file.read(), [" ".join(["often", *rare[i : i + 10]]) for i in range(0, 300, 10)]))
    assert learned.count("often") == 1 and set(rare) <= set(learned)


def test_other_tokenizers_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="lower-case"):
        pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def test_pieces_fill_sequences_without_gaps(spark, tokenizer_file):
    docs = spark.createDataFrame(
        [(i if i != 3 else None, text, 1) for i, text in enumerate(TEXTS * 3)], "doc_id long, text string, piece int"
    )
    found = pack_documents(docs, tokenizer_file, capacity=64, open_sequences=3).toPandas()
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(TEXTS):
        own = found[found.doc_id == i].sort_values("piece")
        if i != 3:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_OF_DOCUMENT]
            assert np.frombuffer(b"".join(own.tokens), "<u4").tolist() == ids
            assert own.start.tolist() == list(range(0, len(ids), 64))
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 64
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_the_fullest_fitting_sequence_is_filled_and_the_fullest_closes_first():
    sequences = OpenSequences(capacity=10, most_open=2)
    assert [sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [sequences.place(n) for n in (6, 7, 8)] == [(2, 0), (3, 0), (4, 0)]
    # The one with 8 of 10 was the fullest of three open ones and is closed.
    assert sequences.place(2) == (3, 7)
