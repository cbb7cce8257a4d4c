"""Count the tokens of each part of a document as they fall when the whole document is encoded.

Parts encoded one by one give other tokens than the whole text, so their counts
don't add up. Here a document is encoded once and each token is given to the
part in which it starts; the counts of the parts add up to the document's.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfleet.llm.byte_bpe import SPLIT_PATTERN, encode_packed, load_encoding, token_bytes
from ledgerfleet.llm.workers import ship_package

SECTIONS = "array<struct<section: int, start: int, end: int, n_tokens: int>>"


def line_ends(text: bytes) -> np.ndarray:
    """Where the lines of a text end, each with its line break; an empty text has one empty line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def tokens_by_section(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """How many tokens start in each section, given the ascending ends of tokens and of sections in bytes."""
    starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    return np.diff(np.searchsorted(starts, section_ends, side="left"), prepend=0)


def count_line_tokens(
    docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``key``, section (from 0), start, end (characters) and n_tokens for each line of each text.

    A line holds its line break. A token that crosses a boundary counts for the
    line in which its first byte stands. A null or empty text has one empty line
    without tokens; rows with equal keys are counted one by one.
    """
    ship_package(docs.sparkSession)
    ranks = Path(rank_file).read_bytes()

    @F.arrow_udf(SECTIONS)
    def count(texts: pa.Array) -> pa.Array:
        encoding, sizes = load_encoding(ranks, pattern), token_bytes(ranks)
        offsets, columns = [0], []
        for value in texts:
            whole = value.as_py() or ""
            data = whole.encode()
            ends = line_ends(data)
            token_ends = np.cumsum(sizes[np.frombuffer(encode_packed(encoding, whole), "<u4")])
            characters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            last = np.where(ends > 0, characters[ends - 1] if len(data) else 0, 0)
            columns.append([np.arange(len(ends)), np.append(0, last[:-1]), last, tokens_by_section(token_ends, ends)])
            offsets.append(offsets[-1] + len(ends))
        fields = [pa.array(np.concatenate(parts).astype(np.int32)) for parts in zip(*columns, strict=True)]
        sections = pa.StructArray.from_arrays(
            fields or [pa.array([], pa.int32())] * 4, ["section", "start", "end", "n_tokens"]
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), sections)

    return docs.select(F.col(key), F.inline(count(F.col(text))))
