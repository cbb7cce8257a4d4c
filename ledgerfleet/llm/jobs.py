"""The corpus operators applied to the tables of a data folder, one job per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfleet.llm import (
    byte_bpe,
    clustering,
    filter_audit,
    jaccard_join,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    repeated_spans,
    token_counts,
    vector_search,
    warc,
)
from ledgerfleet.llm.workers import shared_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of its byte-level BPE tokens, and digests of the ids and of what they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = byte_bpe.encode_texts(docs, ranks).select("doc_id", "tokens")
    return byte_bpe.decode_tokens(tokens, ranks).select(
        "doc_id",
        byte_bpe.token_count("tokens").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: per page its record's type, size, digest and payload holder."""
    page_uri = "urn:page:"
    pages = _table(spark, data_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    records = warc.mark_revisits(pages, "page_id", "payload").select(
        F.concat(F.lit(page_uri), "page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        "payload",
        F.concat(F.lit(page_uri), "refers_to").alias("refers_to"),
    )
    archives = warc.write_archives(records, shared_folder(spark, "warc"))

    def page_id(column: str) -> Column:
        return F.expr(f"cast(substring({column}, {len(page_uri) + 1}) as long)")

    return warc.read_archives(archives, with_payload=False).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens, one row per piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(docs.filter(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _whole_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings with finite components only, each component in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        _table(spark, data_dir, "embeddings")
        .filter(finite)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, in steps of 1/256."""
    vectors = _whole_vectors(spark, data_dir)
    return vector_search.exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens that each line of every document takes when the whole document is encoded."""
    docs = _table(spark, data_dir, "documents")
    return token_counts.count_line_tokens(docs, _tokenizer("byte_bpe_50k.tiktoken"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"), license_scan.known_licenses(spark))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, one document of each group kept."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur more than once."""
    cut = repeated_spans.remove_repeated_spans(_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every 64-component vector in steps of 1/256, with its cluster's spread and centroid digest."""
    vectors = _whole_vectors(spark, data_dir).filter(F.size("vector") == 64)
    found = clustering.cluster_vectors(vectors, clusters=40, rounds=5)
    centroids = spark.createDataFrame(
        [(i, ",".join(map(str, centroid))) for i, centroid in enumerate(found.centroids)], "cluster int, centroid string"
    )
    inertia = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster, so a window over all of them is small.
    everywhere = F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))).alias("inertia")
    totals = inertia.select("*", everywhere).join(centroids, "cluster")
    return found.assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes in every order of the five, per language."""
    docs, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit_orders(filter_audit.failure_cells(docs, labels), "ABCDE")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group that similar shingle sets link it to, no link left out."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"))
