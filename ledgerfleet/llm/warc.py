"""Web archives (WARC 1.1): write pages, store equal payloads once, and read the records back.

Each record is one gzip member, so an archive can be read from any record on.
Archives are written and read by the tasks themselves through Arrow's file
systems, straight to and from shared storage.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfleet.llm.workers import ship_package, stored

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 18
BATCH_BYTES = 1 << 25
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"

RECORDS = (
    "record_id string, target_uri string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(value: str | None) -> str | None:
    """A header value on one line: white space and control characters are percent-encoded."""
    return None if value is None else "".join(quote(c) if c.isspace() or not c.isprintable() else c for c in value)


def write_record(record_id: str, target_uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record as a gzip member; with ``refers_to``, a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{_header(record_id)}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": _header(target_uri),
        "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "WARC-Refers-To": f"<{_header(refers_to)}>" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _members(archive: BinaryIO) -> Iterator[bytes]:
    """The gzip members of an archive, one after another, inflated as the bytes come in."""
    unpacker, parts = zlib.decompressobj(31), []
    data = archive.read(READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or archive.read(READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends inside a record")


def read_records(archive: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order, framed by their content length, digests verified.

    Raises ``ValueError`` for a cut-off record, a wrong length or a payload
    that does not match its digest.
    """
    for member in _members(archive):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block, end = rest[:length], rest[length:]
        if len(block) < length or end != b"\r\n\r\n":
            raise ValueError(f"wrong content length in {fields['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if payload_digest(block) != fields["warc-block-digest"].removeprefix("sha1:") or not (
            revisit or payload_digest(payload) == digest
        ):
            raise ValueError(f"wrong digest in {fields['warc-record-id']}")
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "target_uri": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
            "payload_bytes": int(_fields(http)["content-length"]),
            "payload_digest": digest,
            "payload": None if revisit else payload,
        }


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (record_id, target_uri, payload, refers_to) into WARC files in ``folder``.

    Returns the list of archives (path, records), stored as a table. A task
    that is repeated writes new files, and only those of the attempt that
    counted are listed, so read archives by this list. A null payload is an
    empty one; no pages give an empty list.
    """
    ship_package(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        path, archive, size, records, done = "", None, 0, 0, []
        for batch in batches:
            for page in zip(*(column for column in batch.columns), strict=True):
                record_id, uri, payload, refers_to = (value.as_py() for value in page)
                if archive is None:
                    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    path, size, records = f"{folder}/{name}", 0, 0
                    archive = system.open_output_stream(f"{root}/{name}", compression=None)
                member = write_record(record_id, uri, payload or b"", refers_to)
                archive.write(member)
                size, records = size + len(member), records + 1
                if size >= archive_bytes:
                    archive.close()
                    archive = done.append((path, records))
        if archive is not None:
            archive.close()
            done.append((path, records))
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in done]), pa.array([n for _, n in done], pa.int64())], ["path", "records"]
            )

    columns = pages.select("record_id", "target_uri", "payload", "refers_to")
    return stored(columns.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the listed archives (column ``path``), one task per archive.

    Payloads of revisits are null: the record in ``refers_to`` holds them.
    A damaged archive fails the job.
    """
    ship_package(archives.sparkSession)
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([row[name] for row in rows], kind) for name, kind in zip(names, types, strict=True)], names
            )

        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_stream(name, compression=None) as archive:
                    for record in read_records(archive):
                        if not with_payload:
                            record["payload"] = None
                        rows.append(record)
                        size += 500 + len(record["payload"] or b"")
                        if size >= BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                yield batch_of(rows)

    listed = archives.select("path")
    return listed.repartition(max(1, listed.count())).mapInArrow(read, RECORDS)


def mark_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with the key of the page that holds the payload in ``refers_to``, null where a page holds its own.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest key holds it; a repeated largest key holds it each time. Payloads
    that occur once take no part in the join.
    """
    digest = F.sha1(F.coalesce(payload, F.lit(b"")))
    shared = (
        pages.select(key, digest.alias("_digest"), F.coalesce(F.octet_length(payload), F.lit(0)).alias("_size"))
        .filter(F.col("_size") >= least_bytes)
        .groupBy("_digest")
        .agg(F.max(key).alias("_holder"), F.count("*").alias("_pages"))
        .filter("_pages > 1")
        .drop("_pages")
    )
    refers_to = F.when(~F.col(key).eqNullSafe(F.col("_holder")), F.col("_holder"))
    return (
        pages.withColumn("_digest", digest)
        .join(stored(shared, "shared-payloads"), "_digest", "left")
        .withColumn("refers_to", refers_to)
        .drop("_digest", "_holder")
    )
