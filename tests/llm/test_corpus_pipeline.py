"""The stages of the corpus pipeline on documents with null and repeated keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerfleet.llm.workers import stored


def test_documents_with_null_and_repeated_keys_are_kept_once(spark, small_dir):
    # Texts of random words made up for the test, each longer than the passages that are cut.
    draw = random.Random(5)
    words = ["the", "and", "that", "with", "ention", "ering", "there", "tion", "hand", "onthe", "erest", "ations"]
    long = [" ".join(draw.choices(words, k=80)) for _ in range(5)]
    sample = spark.read.parquet(f"{small_dir}/documents.parquet")
    keys = [900_001, 900_001, 900_002, 900_002, None, None, None]
    texts = [long[0], long[0], long[1], long[2], long[3], long[3], long[4]]
    own = spark.createDataFrame([*zip(keys, texts, strict=True)], "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("made up").alias("source"), F.length("text").cast("long").alias("n_chars")
    )
    docs = sample.unionByName(own)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, small_dir), f"test-{name}")
    left = docs.filter("source = 'made up'").select("doc_id", "text").collect()
    expected = [(900_001, long[0]), (900_002, long[1]), (900_002, long[2]), (None, long[3]), (None, long[4])]
    assert sorted(left, key=lambda row: row.text) == sorted(expected, key=lambda row: row[1])


def test_own_row_numbers_long_texts_and_empty_tables(spark, small_dir, tmp_path):
    sample = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("row_id", F.lit("own")).withColumn("piece", F.lit(0))
    # A very long text made up for the test: one of the sample's with a number after every word.
    long = sample.filter("lang = 'en'").orderBy(F.desc("n_chars"), "doc_id").limit(1)
    words = F.transform(F.split(F.repeat("text", 40), " "), lambda word, i: F.concat_ws(" ", word, i))
    docs = sample.unionByName(long.withColumns({"text": F.array_join(words, " "), "doc_id": F.lit(900_003).cast("long")}))
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert packed.columns == ["doc_id", "row_id_0", "piece", "start", "length", "tokens", "sequence_id", "offset"]
    assert packed.filter("doc_id = 900003").count() > 5
    assert packed.groupBy("row_id_0", "piece").count().filter("count > 1").isEmpty()
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
