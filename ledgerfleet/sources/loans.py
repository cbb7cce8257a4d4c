"""Loan ledger readers and the typed loans table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfleet.functions import is_missing, missing_as_null, parse_decimal
from ledgerfleet.sources.delimited import read_delimited
from ledgerfleet.sources.schemas import (
    LEDGER_FIELDS,
    LEDGER_NUMERIC_FIELDS,
    LEDGER_SCHEMA,
    LEDGER_TEXT_FIELDS,
)


def read_ledger_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw ledger stored as a Parquet table, every field as text."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def read_ledger_csv(
    spark: SparkSession, path: str | Sequence[str], sep: str = ";", multi_line: bool = True
) -> DataFrame:
    """The raw ledger as delimited text files with a header line each.

    Columns are found by their names, so files may order them differently and
    hold others. Every field is read as text, surrounding spaces kept; an empty
    field is NULL. Raises ``ValueError`` when a file lacks a column.
    """
    rows = read_delimited(spark, path, LEDGER_SCHEMA.fieldNames(), sep)
    return rows.withColumn("row_index", F.col("row_index").try_cast("long"))


def blank_row(raw: DataFrame) -> "F.Column":
    """True when every field other than ``row_index`` is missing."""
    cond = None
    for name in LEDGER_FIELDS:
        term = is_missing(F.col(name))
        cond = term if cond is None else cond & term
    return cond


def typed_loans(raw: DataFrame) -> DataFrame:
    """Drop blank lines and parse the raw ledger into typed loans.

    The nine numeric fields become doubles through ``parse_decimal``; the
    four text fields keep their value, with missing tokens turned into NULL.
    Repeated contracts are kept: each row is a loan.
    """
    return raw.filter(~blank_row(raw)).select(
        "row_index",
        *[parse_decimal(F.col(n)).alias(n) for n in LEDGER_NUMERIC_FIELDS],
        *[missing_as_null(F.col(n)).alias(n) for n in LEDGER_TEXT_FIELDS],
    )
