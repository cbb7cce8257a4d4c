"""Delimited text files whose columns stand in any order."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files whose headers are read at the same time.
HEADERS_AT_ONCE = 16


def file_header(spark: SparkSession, path: str, sep: str) -> list[str]:
    """The fields of a file's first row, reading no further than that; empty for a file without rows."""
    jvm = spark._jvm
    settings = spark._jsparkSession.sessionState().newHadoopConf()
    location = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    stream = location.getFileSystem(settings).open(location)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(settings).getCodec(location)
        readable = codec.createInputStream(stream) if codec else stream
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(readable, "UTF-8"))
        rows = csv.reader((f"{line}\n" for line in iter(lines.readLine, None)), delimiter=sep)
        header = next((row for row in rows if row), [])
    finally:
        stream.close()
    return [header[0].removeprefix("﻿"), *header[1:]] if header else []


def read_delimited(
    spark: SparkSession, path: str | Sequence[str], columns: Sequence[str], sep: str = ";", multi_line: bool = True
) -> DataFrame:
    """The named columns of delimited files as text, each found by its exact name in the file's header.

    A file's first row is its header. Columns that are not asked for are ignored,
    however many there are. Fields may hold separators and quotes when quoted, and keep
    their spaces; an empty field is NULL. Raises ``ValueError`` naming the file and the
    column when a header lacks one.

    Fields may hold line breaks too, for which every file is read by one task.
    ``multi_line=False`` reads files without such fields, and splits large ones.

    Only the first rows are read ahead. Files with the same header are then read
    together, so the data is read once and never shuffled.
    """
    files = spark.read.text(path if isinstance(path, str) else list(path)).inputFiles()
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda file: file_header(spark, file, sep), files))
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file, header in zip(files, headers, strict=True):
        if header:
            lacking = [name for name in columns if name not in header]
            if lacking:
                raise ValueError(f"{file} has no column {lacking[0]}")
            layouts[tuple(header)].append(spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file)).toString())

    def read(header: tuple[str, ...], same: list[str]) -> DataFrame:
        rows = (
            spark.read.schema(", ".join(f"_{i} string" for i in range(len(header))))
            .option("sep", sep)
            .option("header", True)
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(same)
        )
        return rows.select(*(F.col(f"_{header.index(name)}").alias(name) for name in columns))

    tables = [read(header, same) for header, same in layouts.items()]
    return reduce(DataFrame.unionAll, tables) if tables else spark.createDataFrame([], ", ".join(f"{name} string" for name in columns))
