"""Pack documents into training sequences of a fixed number of tokens.

Bounded-space best fit: a task keeps a fixed number of sequences open, puts
each piece into the fullest one that still holds it, and closes the fullest
when too many are open.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfleet.llm.workers import few_rows, ship_package

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
WORD_END = "</w>"
OPEN_SEQUENCES = 512

# At this many words, the cache of a worker process lets go of those that came only once.
CACHED_WORDS = 300_000
CACHED_WORD_CHARS = 64
TEXTS_AT_ONCE = 256

PIECES = "piece int, start long, length long, tokens binary, sequence_id long, offset long"


class OpenSequences:
    """Open sequences by free space; bit f of ``free_sizes`` is set while one has f tokens free."""

    def __init__(self, capacity: int, most_open: int, first_id: int = 0) -> None:
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.free_sizes = self.open = 0

    def _take_fullest(self, least_free: int) -> tuple[int, int] | None:
        """The open sequence with the least free space of ``least_free`` or more, removed from the open ones."""
        fitting = self.free_sizes >> least_free
        if not fitting:
            return None
        free = least_free + (fitting & -fitting).bit_length() - 1
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_sizes ^= 1 << free
        self.open -= 1
        return sequence, free

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the piece's place in it."""
        found = self._take_fullest(length)
        if not found:
            found = self.next_id, self.capacity
            self.next_id += 1
        sequence, free = found
        if left := free - length:
            self.by_free[left].append(sequence)
            self.free_sizes |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take_fullest(1)
        return sequence, self.capacity - free


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(definition)


@functools.lru_cache(maxsize=2)
def _small_letter_tokenizer(definition: str) -> tokenizers.Tokenizer:
    """The same tokenizer for texts of a-z and spaces alone, which need not be brought into normal form."""
    whole = _tokenizer(definition)
    plain = tokenizers.Tokenizer(whole.model)
    plain.pre_tokenizer = whole.pre_tokenizer
    return plain


@functools.lru_cache(maxsize=2)
def _word_cache(definition: str) -> tuple[dict[str, bytes], set[str]]:
    """The ids of words met so far, and those of the words that came again later."""
    return {}, set()


@functools.lru_cache(maxsize=2)
def _ends_word(definition: str) -> np.ndarray:
    """For each id, whether its token ends a word."""
    tokenizer = _tokenizer(definition)
    names = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return np.array([(name or "").endswith(WORD_END) for name in names])


def check_tokenizer(definition: str) -> None:
    """Raise ``ValueError`` unless the tokenizer lower-cases its input and marks word ends, as encoding by words needs."""
    found = json.loads(definition)
    normalizer, ends = json.dumps(found["normalizer"]), found["model"].get("end_of_word_suffix")
    if '"Lowercase"' not in normalizer or ends != WORD_END:
        raise ValueError(f"the tokenizer must lower-case its input and end words with {WORD_END}")


def _learn(words: set[str], definition: str, known: dict[str, bytes]) -> None:
    """Add words to the cache, encoding each stem once for all its capitals and closing marks.

    A sign after a letter always starts a new token, and the tokenizer
    lower-cases its input. Stems of letters alone are encoded as one
    text and told apart by the tokens that end a word.
    """
    tokenizer, stems, others = _tokenizer(definition), {}, {"", *words}
    small = _small_letter_tokenizer(definition)
    for word in words:
        stem = word.rstrip(string.punctuation)
        # Normal form and lower case spell some letters, such as "İ", with an accent that a closing mark joins.
        if stem.isalpha() and (stem.isascii() or unicodedata.normalize("NFC", stem[-1]).lower().isalpha()):
            stems[word] = stem.lower() if stem.isascii() else stem, word[len(stem) :]
    plain = sorted({stem for stem, _ in stems.values()}.difference(known), key=str.isascii)
    first = sum(not stem.isascii() for stem in plain)
    ids = [
        encoder.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids
        for encoder, some in ((tokenizer, plain[:first]), (small, plain[first:]))
    ]
    ids = np.array(ids[0] + ids[1], "<u4")
    ends = (4 * (np.flatnonzero(_ends_word(definition)[ids]) + 1)).tolist() if plain else []
    if len(ends) == len(plain):  # else the tokenizer knows fewer letters than Python does
        packed = ids.tobytes()
        known.update({stem: packed[a:b] for stem, a, b in zip(plain, [0, *ends], ends, strict=False)})
        others = {"", *(marks for _, marks in stems.values()), *(words - stems.keys())}
    new = [word for word in others if word not in known]
    for word, encoding in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
        known[word] = np.array(encoding.ids, "<u4").tobytes()
    known.update({word: known[stem] + known[marks] for word, (stem, marks) in stems.items() if word not in known})


@functools.lru_cache(maxsize=2)
def _added_starts(definition: str) -> set[str]:
    """The characters that tokens found before lower-casing, such as ``<|endoftext|>``, start with."""
    return {token["content"][0] for token in json.loads(definition)["added_tokens"]}


def _small_letters(text: str, starts: set[str]) -> str:
    """``text`` with A-Z in lower case, so that fewer different words are left to encode.

    Texts whose ids could change stay as they are: those in which a token of ``starts`` may begin,
    and those with accents of their own, some of which join small letters only.
    """
    data = text.encode()
    small = data.lower().decode()
    return text if b"\xcc" in data or b"\xcd" in data or any(c in text or c in small for c in starts) else small


def encode_words(definition: str, texts: Iterable[str | None]) -> Iterator[bytes]:
    """Packed ids of each text, for a tokenizer that lower-cases, drops white space and never joins words across it.

    Words between spaces and line ends are encoded once and looked up from
    then on, which gives the ids of the whole text at a fraction of the time.
    """
    known, again = _word_cache(definition)
    starts = _added_starts(definition)
    for some in itertools.batched(texts, TEXTS_AT_ONCE):
        split = [_small_letters(text or "", starts).replace("\n", " ").split(" ") for text in some]
        if len(known) > CACHED_WORDS:
            kept = {word: known[word] for word in again if word in known}
            known.clear()
            known.update(kept)
            again.clear()
        met = set().union(*split)
        new = met.difference(known)
        again |= met - new
        _learn(new, definition, known)
        for words in split:
            yield b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > CACHED_WORD_CHARS:
                known.pop(word, None)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_of_document: int = END_OF_DOCUMENT,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row per piece of a document: its tokens, the sequence that holds it and its place there.

    A document is its text's ids and then ``end_of_document``; a null or empty
    text is that id alone. Only documents longer than a sequence are cut, into
    full sequences and a rest. Each task packs its own documents, so nothing
    is shuffled, and at most ``open_sequences`` sequences per task end partly
    filled. Sequence ids are unique, not consecutive. Null and repeated keys
    are packed like others. The tokenizer must lower-case its input and mark word ends.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    check_tokenizer(definition)
    key_type = docs.schema[key].dataType
    width = 4 * capacity

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in few_rows(batches):
            keys, rows = [], []
            texts = (value.as_py() for value in batch.column(1))
            for i, packed in enumerate(encode_words(definition, texts)):
                packed += end_of_document.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(packed), width)):
                    tokens = packed[start : start + width]
                    keys.append(i)
                    rows.append((piece, start // 4, len(tokens) // 4, tokens, *sequences.place(len(tokens) // 4)))
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keys, pa.int64())), *map(pa.array, columns, types)],
                [key, "piece", "start", "length", "tokens", "sequence_id", "offset"],
            )

    schema = f"`{key}` {key_type.simpleString()}, {PIECES}"
    return docs.select(F.col(key), F.col(text)).mapInArrow(pack, schema)
