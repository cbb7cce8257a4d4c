"""Vendor and payment lookups.

Both are dimension tables of a few dozen to a few thousand rows. They are
reduced to one row per key here, so that joining them to trips can never
repeat a trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfleet.sources.schemas import PAYMENT_CODES_SCHEMA, VENDOR_REGISTRY_SCHEMA


def read_vendor_table(spark: SparkSession, path: str) -> DataFrame:
    """The vendor lookup stored as Parquet, every column text."""
    return spark.read.schema(VENDOR_REGISTRY_SCHEMA).parquet(path)


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """The vendor lookup as a comma-separated file with a header.

    Columns are found by their names and read as text (a zip code stays
    text). Spark's CSV reader strips a UTF-8 byte-order mark and accepts CRLF
    line ends.
    """
    return spark.read.option("header", True).csv(path).select(*VENDOR_REGISTRY_SCHEMA.fieldNames())


def vendor_registry(vendors: DataFrame) -> DataFrame:
    """One row per vendor code, compared exactly (case and spaces significant).

    ``vendor_name`` is the smallest non-null name of the code in binary order
    (NULL if none); ``registry_rows`` counts the lookup rows of the code.
    """
    return vendors.groupBy("vendor_id").agg(
        F.min("name").alias("vendor_name"),
        F.count(F.lit(1)).alias("registry_rows"),
    )


def read_payment_table(spark: SparkSession, path: str) -> DataFrame:
    """The payment lookup stored as Parquet."""
    return spark.read.schema(PAYMENT_CODES_SCHEMA).parquet(path)


def read_payment_csv(spark: SparkSession, path: str) -> DataFrame:
    """The payment lookup as a comma-separated file with a header, columns found by their names."""
    return spark.read.option("header", True).csv(path).select(*PAYMENT_CODES_SCHEMA.fieldNames())


def payment_methods(codes: DataFrame) -> DataFrame:
    """The real code-to-method rows of the payment lookup.

    Drops a repeated header row (code ``payment_type``) and numeric filler
    codes. Codes stay as written, trailing spaces and case included.
    """
    code = F.col("payment_type")
    return codes.filter((code != "payment_type") & ~code.rlike(r"^[0-9]+\z")).select(
        "payment_type", F.col("payment_lookup").alias("payment_method")
    )
