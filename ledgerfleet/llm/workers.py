"""What tasks share: the package on the executors, stored intermediate tables, and texts as byte arrays."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once per application.

    Task functions are then importable where the package is not installed, and
    keep their per-process caches (tokenizers, lookup tables) between tasks.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped or PACKAGE.suffix == ".zip" or not PACKAGE.is_dir():
        return
    folder = tempfile.mkdtemp(prefix="package-")
    archive = shutil.make_archive(f"{folder}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for intermediate data under the checkpoint folder that all executors share.

    Sessions that name no checkpoint folder keep it in the warehouse.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    It cuts the lineage, survives lost executors, and tells Spark the true
    size, so later joins broadcast the table only when it is small.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Intermediate tables of one run in a new shared folder, each dropped once nothing reads it any more.

    Jobs of many rounds so keep only the tables of the latest ones on disk.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = shared_folder(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as the table ``name`` and read back; a name is used once."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that this run stored; no table read later may depend on them."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


# At most so many numbers share a word of 64 bits in a filter, until it has FILTER_WORDS.
NUMBERS_A_WORD = 2
FILTER_WORDS = 2**18


def filter_words(numbers: int) -> int:
    """How many words a filter for so many numbers has: a power of two."""
    return min(FILTER_WORDS, max(64, 1 << (-(-numbers // NUMBERS_A_WORD)).bit_length()))


def may_be_among(number: Column, wanted: DataFrame) -> Column:
    """Whether a whole number is among those of ``wanted`` (one column); now and then true for another.

    A join behind this filter shuffles little of a large table. The filter is a set of bits,
    32 or more for each number, but at most 2**24 (2 MB): beyond half a million numbers, more
    and more others pass. It goes through the driver and into every stage that applies it,
    so few numbers get a small one. ``wanted`` is read twice and should be cheap to read.
    """
    size = filter_words(wanted.count())

    def place(value: Column) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(value), F.lit(size * 64))
        return (slot / 64).cast("int"), (slot % 64).cast("int")

    word, bit = place(F.col(wanted.columns[0]))
    filled = wanted.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    every = wanted.sparkSession.range(size).select(F.col("id").cast("int").alias("word")).join(filled, "word", "left")
    ordered = F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    words = every.agg(F.transform(ordered, lambda entry: entry["bits"])).scalar()
    word, bit = place(number)
    return F.getbit(F.get(words, word), bit) == 1


def likely_among(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among the whole numbers of ``wanted`` (one column), and a few others."""
    return rows.filter(may_be_among(F.col(column), wanted))


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows that equal none of ``dropped`` in its columns, which are never null.

    Only rows that may be among the dropped ones are shuffled, not the whole table.
    """
    key = F.xxhash64(*dropped.columns)
    doubtful = may_be_among(key, dropped.select(key.alias("key")))
    return rows.filter(~doubtful).unionByName(rows.filter(doubtful).join(dropped, dropped.columns, "left_anti"))


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task works on few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            release_memory()
            yield batch.slice(start, rows)


def release_memory() -> None:
    """Return what Arrow holds of freed memory to the system: worker processes outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets between them; a null is an empty text."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if not len(filled) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(filled.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
