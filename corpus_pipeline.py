"""From raw documents to packed training sequences, in four stored stages.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``; the last returns the packed pieces. The first stage
numbers the rows in a new last column, and later ones tell documents apart by that
number, as a ``doc_id`` may be null or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfleet.llm.language_id import fit_languages, identify_language
from ledgerfleet.llm.near_duplicates import near_duplicates
from ledgerfleet.llm.packing import pack_documents
from ledgerfleet.llm.repeated_spans import remove_repeated_spans
from ledgerfleet.llm.workers import stored

ROW = "row_id"


def row_number(docs: DataFrame) -> str:
    """The name of the column in which the first stage numbered the rows."""
    return docs.columns[-1]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language from its text; documents in no known language go."""
    found = identify_language(docs, fit_languages(docs), predicted="_lang", score="_score", rejected="_rejected")
    known = found.filter("not _rejected").withColumn("lang", F.col("_lang"))
    taken = {name.lower() for name in docs.columns}
    row = next(name for name in (ROW, *(f"{ROW}_{i}" for i in range(len(taken)))) if name not in taken)
    return known.select(*docs.columns, F.monotonically_increasing_id().alias(row))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest ``doc_id``."""
    row = row_number(docs)
    groups = near_duplicates(docs, row).select(row, "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = docs.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(smallest.alias("first"))
    return docs.join(kept.select(F.col("first")[row].alias(row)), row, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that occur more than once; documents of which nothing is left go."""
    row = row_number(docs)
    cut = remove_repeated_spans(docs, row).filter("size(spans) > 0")
    # A cut can split a character; what is left of one is dropped.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = cut.select(row, text.alias("_text"))
    return (
        docs.join(changed, row, "left")
        .withColumn("text", F.coalesce("_text", "text"))
        .filter(F.col("_text").isNull() | (F.trim("_text") != ""))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of at most 4096 tokens; pieces carry their document's row number too."""
    row = row_number(docs)
    named = docs.select("text", F.struct("doc_id", row).alias("document"))
    packed = pack_documents(named, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", key="document")
    return packed.select("document.*", *packed.columns[1:])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder, each to the stored result of the last."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
