"""Byte-level BPE: texts to token ids and back, by a local file of merge ranks.

Token ids travel as packed little-endian unsigned 32-bit integers, the form in
which training shards store them.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfleet.llm.workers import ship_package

# The split pattern that belongs to the vocabulary of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 16

# Every match of the split pattern ends before white space that follows other text.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")

# White space as the split pattern knows it, in stretches too long for a regular expression to search.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PIECE_CHARS)


def _ranked(ranks: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@functools.lru_cache(maxsize=4)
def load_encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """The encoding of a rank file's content, kept by each worker process."""
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_ranked(ranks), special_tokens={})


@functools.lru_cache(maxsize=4)
def token_bytes(ranks: bytes) -> np.ndarray:
    """How many bytes each token id stands for."""
    known = _ranked(ranks)
    sizes = np.zeros(max(known.values()) + 1, np.int64)
    sizes[list(known.values())] = [len(token) for token in known]
    return sizes


def split_safely(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Pieces of at least ``size`` characters, cut only where the split pattern always ends a match.

    Encoding the pieces one by one gives the ids of the whole text. A stretch
    without such a place stays in one piece.
    """
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_packed(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """The packed token ids of a text; a null is an empty text.

    Very long white space is encoded without searching it: up to the end of the
    text it is one match of the split pattern; before other text, its last
    character belongs to what follows.
    """
    text, start, ids = text or "", 0, []
    for space in _LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += map(encoding.encode_to_numpy, split_safely(text[start : space.start()]))
        ids.append(np.array(encoding._encode_single_piece(text[space.start() : end])))
        start = end
    ids += map(encoding.encode_to_numpy, split_safely(text[start:]))
    return np.concatenate(ids).astype("<u4").tobytes()


def encode_texts(
    docs: DataFrame, rank_file: str, text: str = "text", tokens: str = "tokens", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with the packed token ids of column ``text`` in the new column ``tokens``.

    Whole texts are encoded, without special tokens: their strings are
    ordinary text. A null or empty text has no tokens. The rank file is read
    on Spark's driver and travels with the tasks.
    """
    ship_package(docs.sparkSession)
    ranks = Path(rank_file).read_bytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks, pattern)
        return pa.array([encode_packed(encoding, value.as_py()) for value in texts], pa.binary())

    # Spark may repeat a deterministic function for each column that uses its result.
    return docs.withColumn(tokens, encode.asNondeterministic()(F.col(text)))


def decode_tokens(
    docs: DataFrame, rank_file: str, tokens: str = "tokens", decoded: str = "decoded", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with the raw bytes that the packed ids in ``tokens`` stand for in the new column ``decoded``.

    Bytes, not text: ids cut off in the middle of a character decode too. Null
    ids decode to null.
    """
    ship_package(docs.sparkSession)
    ranks = Path(rank_file).read_bytes()

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks, pattern)
        values = (value.as_py() for value in packed)
        return pa.array(
            [None if v is None else encoding.decode_bytes(np.frombuffer(v, "<u4").tolist()) for v in values],
            pa.binary(),
        )

    return docs.withColumn(decoded, decode(F.col(tokens)))


def token_count(tokens: str | Column) -> Column:
    """How many ids a packed column holds."""
    return F.shiftright(F.octet_length(tokens), 2).cast("long")
