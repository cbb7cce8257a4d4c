"""Archives: an exact round trip, shared payloads, and damaged files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerfleet.llm import warc

PAGES = [
    (1, "http://a.example/", b"<p>same</p>"),
    (2, "http://a.example/ with space\r\nX: 1", b"<p>same</p>"),
    (3, None, b"<p>same</p>"),
    (4, "http://b.example/ü", None),
    (5, "http://b.example/", b""),
    (6, "http://c.example/", bytes(range(256)) * 4000),
    (7, "http://d.example/", b"\r\n\r\nWARC/1.1\r\n\r\n"),
]


def archived(spark, tmp_path, least_bytes=0, archive_bytes=warc.ARCHIVE_BYTES):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, payload binary")
    records = warc.mark_revisits(pages, "page_id", "payload", least_bytes).select(
        F.col("page_id").cast("string").alias("record_id"),
        F.col("url").alias("target_uri"),
        "payload",
        F.col("refers_to").cast("string").alias("refers_to"),
    )
    archives = warc.write_archives(records, str(tmp_path / "archives"), archive_bytes)
    return archives, {int(row["record_id"]): row for row in warc.read_archives(archives).collect()}


def test_records_come_back_with_payloads_stored_once(spark, tmp_path):
    _, found = archived(spark, tmp_path)
    assert sorted(found) == [page_id for page_id, _, _ in PAGES]
    for page_id, _, payload in PAGES:
        row = found[page_id]
        assert row["payload_bytes"] == len(payload or b"")
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()
        holder = {1: "3", 2: "3", 4: "5"}.get(page_id)
        assert row["refers_to"] == holder
        assert row["record_type"] == ("revisit" if holder else "response")
        assert row["payload"] == (None if holder else payload or b"")
    assert found[1]["target_uri"] == "http://a.example/" and found[3]["target_uri"] is None


def test_small_payloads_can_be_stored_each_time(spark, tmp_path):
    _, found = archived(spark, tmp_path, least_bytes=5)
    assert {i for i, row in found.items() if row["refers_to"]} == {1, 2}


def test_archives_roll_over_and_hold_a_gzip_member_per_record(spark, tmp_path):
    archives, found = archived(spark, tmp_path, archive_bytes=1)
    listed = archives.collect()
    assert len(listed) == len(found) == len(PAGES)
    assert gzip.open(listed[0]["path"]).read().startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda data: data[:-5], "inside a record"),
        (lambda data: gzip.compress(gzip.decompress(data).replace(b"<p>", b"<q>")), "digest"),
        (lambda data: gzip.compress(gzip.decompress(data)[:-6]), "length"),
    ],
)
def test_damaged_archives_raise(damage, message):
    record = warc.write_record("1", "http://a.example/", b"<p>text</p>", None)
    with pytest.raises(ValueError, match=message):
        list(warc.read_records(io.BytesIO(damage(record))))


def test_no_pages_give_no_records(spark, tmp_path):
    none = spark.createDataFrame([], "record_id string, target_uri string, payload binary, refers_to string")
    archives = warc.write_archives(none, str(tmp_path / "none"))
    assert archives.count() == 0 and warc.read_archives(archives).count() == 0
