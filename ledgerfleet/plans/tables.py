"""Input tables of a data folder, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfleet import sources
from ledgerfleet.streaming.feed import FeedSource


def table_path(data_dir: str, name: str) -> str:
    """Location of the table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_ledger_table(spark, table_path(data_dir, "loan_ledger"))


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loans: blank lines dropped, numbers parsed."""
    return sources.typed_loans(raw_ledger(spark, data_dir))


def seasoned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loans of the older portfolio, whose outcomes are known."""
    return sources.typed_loans(sources.read_ledger_table(spark, table_path(data_dir, "seasoned_loans")))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_trip_records(spark, table_path(data_dir, "trip_records"))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with file year, pickup date and ISO week."""
    return sources.with_trip_calendar(raw_trips(spark, data_dir))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered vendor code."""
    return sources.vendor_registry(sources.read_vendor_table(spark, table_path(data_dir, "vendor_registry")))


def payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real payment code."""
    return sources.payment_methods(sources.read_payment_table(spark, table_path(data_dir, "payment_codes")))


def feed_path(data_dir: str) -> str:
    return table_path(data_dir, "trip_feed")


def _feed_source(data_dir: str, name: str, offset: str) -> FeedSource:
    """The feed table ``name``, which may be one file or a folder of files.

    A stream takes the path of a single file only when it is written as a pattern, hence the braces.
    """
    return FeedSource(folder=f"{data_dir.rstrip('/')}/{name}.{{parquet}}", offset=offset)


def feed_source(data_dir: str) -> FeedSource:
    """The feed files of a data folder: the ``trip_feed`` table's file(s)."""
    return _feed_source(data_dir, "trip_feed", "feed_offset")


def feed_files_source(data_dir: str) -> FeedSource:
    """The lines that were delivered as files: the ``trip_feed_files`` table's file(s)."""
    return _feed_source(data_dir, "trip_feed_files", "line_id")
